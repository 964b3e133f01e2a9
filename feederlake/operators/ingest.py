"""Readings ingest: first-arrival de-duplication, idempotent append and counters.

The readings table is keyed by (meter_id, meter_ts).  The first arrival of a key
wins however late it came; later resends, even with other values, are dropped,
and keys already stored are never replaced.  De-duplication is one shuffle on the
key; ``row_number() = 1`` plans as a window group limit, so each map task already
keeps one row per key before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import READING_COLUMNS

KEY = ["meter_id", "meter_ts"]


def first_arrivals(normalized: DataFrame) -> DataFrame:
    """One canonical reading per (meter_id, meter_ts): the smallest (seq, entry) wins."""
    return numbered_arrivals(normalized).select(*READING_COLUMNS)


def numbered_arrivals(normalized: DataFrame) -> DataFrame:
    """``first_arrivals`` with the seq and entry of each reading, so that batches which
    arrive in any order can be merged by the same rule."""
    w = Window.partitionBy(*KEY).orderBy(F.col("seq").asc(), F.col("entry").asc())
    return (normalized.where(F.col("reason").isNull() if "reason" in normalized.columns else F.lit(True))
            .select("seq", "entry", *READING_COLUMNS)
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def routed(normalized: DataFrame) -> DataFrame:
    """Entries that name a meter, also where their values can't be used."""
    return normalized.where(F.col("meter_id").isNotNull() & (
        F.col("reason").isNull() | F.col("reason").isin("unknown_shape", "bad_value")))


def with_event_date(readings: DataFrame) -> DataFrame:
    """Add the ``meter_date`` partition column (UTC date of the device time)."""
    return readings.withColumn("meter_date", F.to_date(F.col("meter_ts")))


def unseen(new: DataFrame, existing: DataFrame | None, key: list[str] = KEY, date: str = "meter_date") -> DataFrame:
    """Rows of ``new`` whose key is not stored yet.  Only the stored dates that ``new``
    touches are read; a batch touches few, one value per day."""
    if existing is None:
        return new
    dates = [row[date] for row in new.select(date).distinct().collect()]
    keys = existing.where(F.col(date).isin(dates)).select(*key, date)
    return new.join(keys, on=[*key, date], how="left_anti")


def is_subscribed(topic: Column, vendor_topic: str) -> Column:
    """Whether the ingest subscribes to a topic: ``meters/<meter>/data``,
    ``gw/<gateway>/data``, ``gw/<gateway>/<meter>/data`` or the vendor's."""
    return (topic == vendor_topic) | topic.rlike(r"^(meters/[^/]*|gw/[^/]*(/[^/]*)?)/data\z")


def ingest_stats(messages: DataFrame, stored: DataFrame, rejected: DataFrame,
                 vendor_topic: str = "feedvendor/uplink") -> DataFrame:
    """One row of health counters for an ingest run.

    received counts the messages on topics that the ingest subscribes to, bad JSON
    included, inserted the rows stored, bad_payloads the dead letters of received
    messages, and last_received_ts the latest arrival among stored rows.
    """
    received = is_subscribed(F.col("topic"), vendor_topic)
    ts_null = F.lit(None).cast("timestamp")
    counts = (
        messages.select(F.when(received, 1).otherwise(0).alias("r"), F.lit(0).alias("i"),
                        F.lit(0).alias("b"), ts_null.alias("ts"))
        .unionByName(stored.select(F.lit(0).alias("r"), F.lit(1).alias("i"), F.lit(0).alias("b"),
                                   F.col("received_ts").alias("ts")))
        .unionByName(rejected.where(received).select(F.lit(0).alias("r"), F.lit(0).alias("i"), F.lit(1).alias("b"),
                                                     ts_null.alias("ts")))
    )
    return counts.agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("received"),
        F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("inserted"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bad_payloads"),
        F.max("ts").alias("last_received_ts"),
    )
