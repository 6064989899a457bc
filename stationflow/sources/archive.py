"""Archive CSV files as landed lines: scanning, quarantining and ingesting them.

Archive files ``YEAR/STATION.csv`` land in a landing folder as line records
(path, landed_at, line_no, line); a path can land again later as a longer
version.  Every field is double-quoted, with an embedded quote doubled, and
an empty field (``""`` or nothing) is NULL.  Files differ in how many
trailing columns they carry, so fields bind by position to the 16 core
columns and the rest is ignored.

A line is well-formed when, after removing one trailing carriage return, its
double quotes balance, it splits at commas outside quotes into at least 16
fields, and its second field is a valid ``YYYY-MM-DDTHH:MM:SS`` time (UTC).
Line 1 is the header.  Every other line is either a reading, blank, or a
reject, so no line is silently lost.

Parsing runs entirely in Spark expressions, each linear in the length of the
line, so it stays in the JVM and spreads over all tasks; a file with many
lines is just many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.schemas import CORE_COLUMNS

# A field after its comma: text in quotes, of which the inside is kept, or any text, with the commas between quotes.
_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|$)|((?:[^",]++|"[^"]*+")*+))'
# Stands between the fields after that; a code point that no text may hold.
_SEPARATOR = "\uffff"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_STRICT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
HEADER_LINE_NO = 1


def _text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _split(text: Column) -> Column:
    """The fields of a line as a list, after an empty first element.

    The whole line is rewritten at once, which is much faster than to unquote
    one field after the other.
    """
    separated = F.regexp_replace(F.concat(F.lit(","), text), _FIELD, f"{_SEPARATOR}$1$2")
    return F.split(F.replace(separated, F.lit('""'), F.lit('"')), _SEPARATOR)


def _core_field(name: str) -> Column:
    return F.nullif(F.col("_fields")[CORE_COLUMNS.index(name) + 1], F.lit(""))


def _valid_time(text: Column) -> Column:
    return text.rlike(_STRICT_TIME) & F.try_to_timestamp(text, F.lit(_TIME_FORMAT)).isNotNull()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (all fields as text) and ``_kind``.

    ``_kind`` is ``header``, ``blank``, ``reading`` or ``reject``.
    """
    text = _text(F.col("line"))
    # Exploding the one list of fields keeps filters on them above it, so that a line is split once.
    staged = lines.select("*", F.explode(F.array(_split(text))).alias("_fields"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    well_formed = ((quotes % 2 == 0) & (F.size("_fields") > len(CORE_COLUMNS))
                   & F.coalesce(_valid_time(_core_field("DATE")), F.lit(False)))
    kind = (F.when(F.col("line_no") == HEADER_LINE_NO, "header")
            .when(text == "", "blank")
            .when(well_formed, "reading")
            .otherwise("reject"))
    return staged.withColumn("_kind", kind)


def _bind_core() -> list[Column]:
    out = []
    for name in CORE_COLUMNS:
        raw = _core_field(name)
        if name == "DATE":
            value = F.try_to_timestamp(raw, F.lit(_TIME_FORMAT))
        elif name == "SOURCE":
            value = raw.try_cast("int")
        elif name in ("LATITUDE", "LONGITUDE"):
            value = F.when(raw.rlike(_NUMBER), raw.try_cast("double"))
        else:
            value = raw
        out.append(value.alias(name))
    return out


def readings_of(classified: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """Typed readings of the well-formed lines: the ``keep`` columns and the 16 core columns."""
    return (classified.where(F.col("_kind") == "reading")
            .select(*keep, *_bind_core()))


def rejects_of(classified: DataFrame) -> DataFrame:
    """Lines that are neither header, blank nor well-formed, copied unchanged."""
    return classified.where(F.col("_kind") == "reject").select("path", "landed_at", "line_no", "line")


def current_versions(lines: DataFrame) -> DataFrame:
    """For each path only its latest landed version (the folder's current files).

    The version table has one row per path, so it is small next to the lines;
    the semi-join lets the adaptive planner broadcast it when it is, and
    keep a shuffle join (with skew splitting) when it is not.
    """
    latest = lines.groupBy("path").agg(F.max("landed_at").alias("landed_at"))
    return lines.join(latest, ["path", "landed_at"], "left_semi")


def scan_archive(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Typed readings of the current archive files; rejected lines go to the quarantine.

    The quarantine is written first (one pass over the lines) and the
    readings are returned lazily, so a caller that writes them makes the
    second pass; no intermediate copy of all lines is stored.
    """
    classified = classify_lines(current_versions(lines))
    if quarantine_path is not None:
        rejects_of(classified).write.mode("overwrite").parquet(quarantine_path)
    return readings_of(classified)


def quarantine_rejects(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the rejected lines of the current files to the quarantine and read them back."""
    rejects = rejects_of(classify_lines(current_versions(lines)))
    rejects.write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.schema(rejects.schema).parquet(quarantine_path)
