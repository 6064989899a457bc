"""Codecs of the two topics, as Spark expressions usable in batch and streaming plans.

Raw topic: one unkeyed JSON object per reading with the seven feed fields,
its time written ``YYYY-MM-DD HH:MM:SS`` (UTC).  Aggregate topic: one JSON
object per hourly window, ``{"datetime":{"start","end"},"mean_tmp",
"max_tmp","min_tmp"}``, keyed by the window start.

Decoding never fails a query: a value that is NULL, empty, not valid UTF-8
or not one complete JSON object decodes to NULL in every field, and a field
that does not convert becomes NULL on its own.  Fields are first read as
text (so no typed conversion can invalidate a whole record) and then
converted with ``try_`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.measures import packed_tenths
from stationflow.schemas import FEED_COLUMNS

_CORRUPT = "_corrupt"
_FEED_TEXT_SCHEMA = ", ".join(f"{c} string" for c in FEED_COLUMNS) + f", {_CORRUPT} string"
_HOURLY_TEXT_SCHEMA = (f"datetime struct<start: string, end: string>, mean_tmp string, "
                       f"max_tmp string, min_tmp string, {_CORRUPT} string")
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_FEED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Time format of readings on the raw topic.
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _json_object(value: Column, schema: str) -> Column:
    """Parse a binary message value as one JSON object of text fields; NULL when it is not one."""
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    parsed = F.from_json(text, schema, _STRICT | {"columnNameOfCorruptRecord": _CORRUPT})
    # Parsing stops after the first object; as an array, a value with more than one, or with trailing text, shows.
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", _STRICT)) == 1
    return F.when(parsed.isNotNull() & parsed[_CORRUPT].isNull() & alone & text.rlike(r"\}\s*$"), parsed)


def _number(name: str) -> Column:
    """A field as a double if the message has it as a JSON number, not as text."""
    written = F.col("value").cast("string").rlike(rf'"{name}"\s*:\s*-?[0-9]')
    return F.when(written, F.col(f"j.{name}").try_cast("double"))


def _instant(text: Column) -> Column:
    """A full date and time as an instant; a time of day alone would be taken as today's."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}"), text.try_cast("timestamp"))


def parse_feed_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SS`` as a UTC instant; NULL otherwise."""
    normal = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(_FEED_TIME), F.try_to_timestamp(normal, F.lit(FEED_TIME_FORMAT)))


def decode_readings(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Raw-topic records to the ``keep`` columns and the seven typed feed fields."""
    j = _json_object(F.col("value"), _FEED_TEXT_SCHEMA).alias("j")
    fields = []
    for c in FEED_COLUMNS:
        raw = F.col(f"j.{c}")
        if c == "DATE":
            value = parse_feed_time(raw)
        elif c == "SOURCE":
            value = raw.try_cast("int")
        else:
            value = raw
        fields.append(value.alias(c))
    return records.select(*keep, j).select(*keep, *fields)


def clean_readings(decoded: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Readings with a usable temperature, decoded exactly as the batch cleaning does.

    Adds ``temperature`` (degrees) and ``tmp_tenths`` (its exact integer
    tenths, which streaming aggregates sum).
    """
    t = packed_tenths("TMP")
    return (decoded.where(t.isNotNull())
            .select(*keep, "STATION", "DATE", (t / 10).alias("temperature"), t.alias("tmp_tenths")))


def reading_json() -> Column:
    """A reading's compact JSON text: feed fields in order, NULL fields omitted, SOURCE a number."""
    return F.to_json(F.struct(*FEED_COLUMNS), {"timestampFormat": FEED_TIME_FORMAT})


def encode_hourly(windows: DataFrame) -> DataFrame:
    """One aggregate message per window, keyed by the window start."""
    value = F.to_json(F.struct(
        F.col("datetime"), F.col("mean_tmp"), F.col("max_tmp"), F.col("min_tmp")))
    key = F.date_format(F.col("datetime.start"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return windows.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))


def decode_hourly(records: DataFrame) -> DataFrame:
    """Aggregate-topic records to partition, offset, window bounds and the three measures.

    Bounds honour any UTC offset written in the text; every version of every
    window is kept.
    """
    j = _json_object(F.col("value"), _HOURLY_TEXT_SCHEMA).alias("j")
    return records.select("partition", "offset", "value", j).select(
        "partition", "offset",
        _instant(F.col("j.datetime.start")).alias("reported_hour"),
        _instant(F.col("j.datetime.end")).alias("window_end"),
        *[_number(name).alias(name) for name in ("mean_tmp", "max_tmp", "min_tmp")],
    )
