"""Time-bucket rollups of the readings table and their incremental maintenance.

* ``rollup_15min``: per meter and UTC 15-minute bucket, counts, means of the
  electrical measures, register maxima, latency and buffered count;
* ``uptime_rollup_15min``: per meter and bucket, readings with current flowing
  and with voltage present, and the energy register range;
* ``rollup_daily``: per meter and UTC day, unweighted means of bucket means.

Both 15-minute rollups come from one aggregation (``rollups_15min``) when a plan
needs both.  Aggregations are hash aggregates with map-side partial
aggregation, so the shuffle carries one partial row per (meter, bucket) and map
task instead of raw readings; a meter that sends a third of all readings still
spreads over many buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds
from ..functions.numeric import bucket_15min, seconds_between

BUFFERED_AFTER_S = 60
MEAN_MEASURES = ["voltage_l1", "voltage_l2", "voltage_l3", "current_l1", "current_l2", "current_l3",
                 "frequency", "power_factor", "active_power"]
MAX_REGISTERS = ["active_energy", "reactive_energy", "apparent_energy"]
ROLLUP_15_COLUMNS = ["meter_id", "bucket", "received_count",
                     *[f"avg_{m}" for m in MEAN_MEASURES], *[f"max_{m}" for m in MAX_REGISTERS],
                     "avg_latency_s", "max_latency_s", "buffered_count"]
UPTIME_COLUMNS = ["meter_id", "bucket", "total_count", "current_on_count", "voltage_on_count",
                  "energy_min", "energy_max"]


def latency_s(df_received: Column | None = None) -> Column:
    """Delivery latency in seconds with fractions (negative when the clock runs ahead)."""
    return seconds_between(F.col("received_ts"), F.col("meter_ts"))


def max_phase(prefix: str) -> Column:
    """Greatest non-null of the three phases (NULL when all are null)."""
    return F.greatest(F.col(f"{prefix}_l1"), F.col(f"{prefix}_l2"), F.col(f"{prefix}_l3"))


def _rollup_aggs() -> list[Column]:
    lat = latency_s()
    return [
        F.count(F.lit(1)).alias("received_count"),
        *[F.avg(m).alias(f"avg_{m}") for m in MEAN_MEASURES],
        *[F.max(m).alias(f"max_{m}") for m in MAX_REGISTERS],
        F.avg(lat).alias("avg_latency_s"),
        F.max(lat).alias("max_latency_s"),
        F.count_if(lat > BUFFERED_AFTER_S).cast("long").alias("buffered_count"),
    ]


def _uptime_aggs(cfg: Thresholds) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(max_phase("current") > cfg.current_flow_threshold).cast("long").alias("current_on_count"),
        F.count_if(max_phase("voltage") > cfg.voltage_present_threshold).cast("long").alias("voltage_on_count"),
        F.min("active_energy").alias("energy_min"),
        F.max("active_energy").alias("energy_max"),
    ]


def rollup_15min(readings: DataFrame) -> DataFrame:
    """Per (meter_id, 15-minute bucket) with at least one reading."""
    return (readings.groupBy("meter_id", bucket_15min(F.col("meter_ts")).alias("bucket"))
            .agg(*_rollup_aggs())
            .withColumn("received_count", F.col("received_count").cast("long")))


def uptime_rollup_15min(readings: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Per (meter_id, 15-minute bucket): readings with current and voltage, energy range."""
    return (readings.groupBy("meter_id", bucket_15min(F.col("meter_ts")).alias("bucket"))
            .agg(*_uptime_aggs(cfg))
            .withColumn("total_count", F.col("total_count").cast("long")))


def rollups_15min(readings: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Both 15-minute rollups from one pass: the columns of ``rollup_15min`` and of
    ``uptime_rollup_15min`` side by side."""
    return (readings.groupBy("meter_id", bucket_15min(F.col("meter_ts")).alias("bucket"))
            .agg(*_rollup_aggs(), *_uptime_aggs(cfg))
            .withColumn("received_count", F.col("received_count").cast("long"))
            .withColumn("total_count", F.col("total_count").cast("long")))


def partial_rollups(readings: DataFrame, cfg: Thresholds = DEFAULT) -> DataFrame:
    """What both 15-minute rollups need to know of some readings: sums, counts and extremes
    per meter and bucket.  Partial rollups of disjoint readings can be merged."""
    lat = latency_s()
    return (readings.groupBy("meter_id", bucket_15min(F.col("meter_ts")).alias("bucket"))
            .agg(*[f(m).alias(f"{kind}_{m}") for m in MEAN_MEASURES for kind, f in (("sum", F.sum), ("n", F.count))],
                 *[F.max(m).alias(f"max_{m}") for m in MAX_REGISTERS], F.sum(lat).alias("sum_latency_s"),
                 F.max(lat).alias("max_latency_s"), F.count_if(lat > BUFFERED_AFTER_S).alias("n_buffered"),
                 *[c.alias(f"{kind}_uptime_{i}") for i, (kind, c) in enumerate(zip(_UPTIME_MERGES, _uptime_aggs(cfg)))]))


_UPTIME_MERGES = ["n", "n", "n", "min", "max"]
_MERGES = {"sum": F.sum, "n": F.sum, "min": F.min, "max": F.max}


def merge_partial_rollups(partials: DataFrame) -> DataFrame:
    """One partial rollup per meter and bucket from several."""
    return partials.groupBy("meter_id", "bucket").agg(
        *[_MERGES[c.split("_", 1)[0]](c).alias(c) for c in partials.columns if c.split("_", 1)[0] in _MERGES])


def finished_rollups(partials: DataFrame) -> DataFrame:
    """The columns of ``rollups_15min`` from merged partial rollups."""
    total = F.col("n_uptime_0")
    mean = lambda name, n: F.try_divide(F.col(f"sum_{name}"), n).alias(f"avg_{name}")
    uptime = [F.col(f"{kind}_uptime_{i}").alias(name) for i, (kind, name) in enumerate(zip(_UPTIME_MERGES, UPTIME_COLUMNS[2:]))]
    return partials.select(
        "meter_id", "bucket", total.alias("received_count"), *[mean(m, F.col(f"n_{m}")) for m in MEAN_MEASURES],
        *[f"max_{m}" for m in MAX_REGISTERS], mean("latency_s", total), "max_latency_s",
        F.col("n_buffered").alias("buffered_count"), *uptime)


DAILY_MEANS = ["avg_voltage_l1", "avg_voltage_l2", "avg_voltage_l3", "avg_frequency",
               "avg_power_factor", "avg_active_power", "avg_latency_s"]
DAILY_COLUMNS = ["meter_id", "day", "received_count", *DAILY_MEANS[:-1], "max_active_energy", "avg_latency_s",
                 "buffered_count"]


def rollup_daily(r15: DataFrame) -> DataFrame:
    """Per (meter_id, UTC day) from 15-minute rows: summed counts, unweighted means of
    the bucket means (NULL bucket means skipped) and the greatest energy maximum."""
    return (r15.groupBy("meter_id", F.to_date("bucket").alias("day"))
            .agg(F.sum("received_count").cast("long").alias("received_count"),
                 *[F.avg(c).alias(c) for c in DAILY_MEANS[:-1]],
                 F.max("max_active_energy").alias("max_active_energy"),
                 F.avg("avg_latency_s").alias("avg_latency_s"),
                 F.sum("buffered_count").cast("long").alias("buffered_count")))


# --------------------------------------------------------------------------- maintenance
def refresh_window(as_of: dt.datetime, start_offset: dt.timedelta,
                   end_offset: dt.timedelta) -> tuple[dt.datetime, dt.datetime]:
    return as_of - start_offset, as_of - end_offset


def refresh_rollup(stored: DataFrame, recomputed: DataFrame, bucket_col: str, lo, hi) -> DataFrame:
    """Stored rollup rows outside [lo, hi) kept as they are, rows inside replaced by
    ``recomputed`` (already aggregated from the current readings).  Buckets inside
    the window with no readings any more disappear."""
    b = F.col(bucket_col)
    inside = (b >= F.lit(lo)) & (b < F.lit(hi))
    return stored.where(~inside).unionByName(recomputed.where(inside))


def realtime_rollup(stored: DataFrame, live: DataFrame, cutoff, bucket_col: str = "bucket") -> DataFrame:
    """Stored buckets before ``cutoff`` plus buckets at or after it computed live."""
    c = F.lit(cutoff)
    return stored.where(F.col(bucket_col) < c).unionByName(live.where(F.col(bucket_col) >= c))
