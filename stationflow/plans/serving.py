"""Views over both layers: archive results where they exist, live ones elsewhere, and a check of the stored hours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.measures import packed_tenths
from stationflow.streaming.hourly import hourly_stats
from stationflow.streaming.messages import decode_readings
from stationflow.streaming.upsert import latest_per_hour

BATCH, SPEED = "batch", "speed"
#: Up to this many degrees a stored measure counts as equal to the expected one.
TOLERANCE = 0.001
MEASURES = ["mean_tmp", "min_tmp", "max_tmp"]


def station_days(obs: DataFrame, feed_records: DataFrame) -> DataFrame:
    """One daily temperature series per station over the archive and the live readings.

    A station's day that the archive has any usable reading of is taken from
    the archive alone.  Both layers meet in one aggregation that keeps their
    sums apart, so no join is needed and a busy station is reduced before the
    shuffle.
    """
    live = decode_readings(feed_records, keep=())
    layers = [rows.select("STATION", F.to_date("DATE").alias("date"), packed_tenths("TMP").alias("tenths"),
                          F.lit(layer).alias("layer"))
              for rows, layer in ((obs, BATCH), (live.where(F.col("STATION").isNotNull()), SPEED))]
    readings = layers[0].unionByName(layers[1])
    measures = []
    for layer in (BATCH, SPEED):
        tenths = F.when(F.col("layer") == layer, F.col("tenths"))
        measures.append(F.struct(
            F.lit(layer).alias("layer"), F.count(tenths).alias("n_readings"),
            (F.sum(tenths) / (F.count(tenths) * 10)).alias("mean_tmp"),
            (F.min(tenths) / 10).alias("min_tmp"), (F.max(tenths) / 10).alias("max_tmp")).alias(layer))
    days = readings.groupBy("STATION", "date").agg(*measures)
    served = F.when(F.col(f"{BATCH}.n_readings") > 0, F.col(BATCH)).otherwise(F.col(SPEED))
    return (days.where(F.col("date").isNotNull()).select("STATION", "date", served.alias("served"))
            .where("served.n_readings > 0").select("STATION", "date", "served.*"))


def audit_hourly_table(feed_records: DataFrame, stored: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Every hour of the stored table and of the raw topic, with what the readings give and what is stored.

    ``status`` is ``missing`` for an hour that is not stored, ``no readings``
    for one that nothing on the topic explains, ``same`` if all measures agree
    within ``tolerance`` degrees, otherwise ``different``; a NaN agrees with
    nothing.  Of an hour stored twice the later row counts.
    """
    readings = decode_readings(feed_records, keep=()).select("DATE", packed_tenths("TMP").alias("tmp_tenths"))
    expected = hourly_stats(readings).select(
        F.col("datetime.start").alias("reported_hour"),
        *[F.col(m).cast("float").alias(f"expected_{m}") for m in MEASURES])
    kept = latest_per_hour(stored).select("reported_hour", *[F.col(m).alias(f"stored_{m}") for m in MEASURES])
    joined = (expected.withColumn("_expected", F.lit(True))
              .join(kept.withColumn("_stored", F.lit(True)), "reported_hour", "full_outer"))

    def agrees(measure: str):
        one, other = (F.col(f"{side}_{measure}").cast("double") for side in ("expected", "stored"))
        return F.coalesce(~F.isnan(other) & (F.abs(one - other) <= tolerance), F.lit(False))

    status = (F.when(F.col("_stored").isNull(), "missing").when(F.col("_expected").isNull(), "no readings")
              .when(reduce(lambda a, b: a & b, [agrees(m) for m in MEASURES]), "same").otherwise("different"))
    return joined.select("reported_hour", status.alias("status"),
                         *[f"{side}_{m}" for side in ("expected", "stored") for m in MEASURES])
