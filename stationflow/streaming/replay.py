"""Replaying archived readings through the raw topic in event-time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.sequence import with_sequence_number
from stationflow.schemas import FEED_COLUMNS
from stationflow.streaming.messages import reading_json


def replay_messages(readings: DataFrame, order: Sequence[str]) -> DataFrame:
    """One raw-topic message per reading: its place ``seq`` in the given order, from 1, and its JSON text."""
    ordered = with_sequence_number(readings.select(*FEED_COLUMNS), [F.col(c).asc_nulls_last() for c in order])
    return ordered.select("seq", reading_json().alias("value"))


def publish_replay(messages: DataFrame, topic, batch_id: int = 0) -> None:
    """Publish replay messages, unkeyed, so that ``seq`` rises with the offset in every partition of the topic."""
    records = messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"), "seq")
    topic.write_batch(records, batch_id, position="seq")
