"""Feeder monitoring: live status, data acquisition rate (DAR), gaps, uptime, stats.

Conventions
-----------
* ``as_of`` replaces "now": readings that arrived after it are invisible
  (``visible``).  Days and buckets are UTC.
* ``iv`` is a meter's ``expected_interval_s``; a 15-minute bucket expects
  ``900 div iv`` readings and a day ``86400 div iv`` (integer division, so a
  7-second meter expects 128 per bucket and one slower than 900 s expects 0,
  which gives a NULL DAR instead of a division by zero).
* Ratios are rounded half away from zero with integer arithmetic.

The registry is a dimension table; joins to it are equi-joins that adaptive
execution broadcasts when its measured size allows, and that otherwise stay
shuffle joins.  Fact-side work (rollups, latest reading) is aggregated before
any join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..config import DEFAULT, Thresholds
from ..functions.numeric import half_up, int_div, ratio_half_up, seconds_between
from ..functions.ordering import number_rows
from .rollups import max_phase

BUCKET_S = 900
DAY_S = 86400
STATUS_MEASURES = ["voltage_l1", "voltage_l2", "voltage_l3", "current_l1", "current_l2", "current_l3",
                   "active_power", "active_energy"]


def ts_lit(value: dt.datetime | str) -> Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC of a day, whatever time zone the process runs in."""
    return dt.datetime.combine(day, dt.time(), tzinfo=dt.UTC)


def date_lit(value: dt.date | str) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def visible(readings: DataFrame, as_of) -> DataFrame:
    """Readings that had arrived by ``as_of``."""
    return readings.where(F.col("received_ts") <= ts_lit(as_of))


def live_registry(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("status") != "decommissioned")


# --------------------------------------------------------------------------- status
def latest_readings(readings: DataFrame) -> DataFrame:
    """Each meter's reading of greatest ``meter_ts`` (a future-dated row stays latest).

    ``row_number() = 1`` plans as a window group limit that keeps one row per meter
    in every map task before the shuffle, so a meter with a third of all rows costs
    no more than any other.  At scale this table is maintained and passed in.
    """
    w = Window.partitionBy("meter_id").orderBy(F.col("meter_ts").desc())
    return (readings.select("meter_id", "meter_ts", "received_ts", *STATUS_MEASURES)
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r"))


def meter_status(registry: DataFrame, latest: DataFrame, as_of) -> DataFrame:
    """Every meter not decommissioned with its latest reading and connectivity.

    ``online`` when that reading arrived at most 3 x iv seconds before ``as_of``;
    ``never_reported`` without any reading; otherwise ``offline``.  Registry
    columns used by the reports are carried along.
    """
    live = live_registry(registry)
    j = live.join(latest.withColumnRenamed("meter_ts", "last_reading_at")
                  .withColumnRenamed("received_ts", "last_received_at"), "meter_id", "left")
    age = seconds_between(ts_lit(as_of), F.col("last_received_at"))
    connectivity = (F.when(F.col("last_reading_at").isNull(), "never_reported")
                    .when(age <= F.col("expected_interval_s") * 3, "online")
                    .otherwise("offline"))
    return j.select(
        "meter_id", "feeder_name", "disco", F.col("status").alias("onboarding_status"),
        "expected_interval_s", connectivity.alias("connectivity"), "last_reading_at", "last_received_at",
        *STATUS_MEASURES, "station", "mother_feeder", "category", "state", "voltage_class",
        "nominal_voltage", "power_unit", "energy_unit")


STATUS_COLUMNS = ["meter_id", "feeder_name", "disco", "onboarding_status", "expected_interval_s",
                  "connectivity", "last_reading_at", "last_received_at", *STATUS_MEASURES]


def _for_disco(df: DataFrame, disco: str | None) -> DataFrame:
    return df if disco is None or disco == "all" else df.where(F.col("disco") == disco)


def filter_status(status: DataFrame, which: str = "all", disco: str | None = None) -> DataFrame:
    """Status rows by connectivity: 'all', 'online' or 'offline' (never reported included)."""
    s = _for_disco(status, disco)
    if which == "online":
        s = s.where(F.col("connectivity") == "online")
    elif which == "offline":
        s = s.where(F.col("connectivity").isin("offline", "never_reported"))
    s = number_rows(s, [F.col("feeder_name").asc_nulls_last(), F.col("meter_id").asc()])
    return s.select("position", "meter_id", "feeder_name", "disco", "connectivity", "last_reading_at")


def connectivity_counts(status: DataFrame, disco: str | None = None) -> DataFrame:
    """Total, online, offline and never-reported meters; one row, zeros kept."""
    s = _for_disco(status, disco)
    c = F.col("connectivity")
    return s.agg(F.count(F.lit(1)).cast("long").alias("total"),
                 F.count_if(c == "online").cast("long").alias("online"),
                 F.count_if(c == "offline").cast("long").alias("offline"),
                 F.count_if(c == "never_reported").cast("long").alias("never_reported"))


# --------------------------------------------------------------------------- DAR
def _dar(received: Column, expected: Column) -> Column:
    """min(100, 100 x received / expected) half-up to 2 dp; NULL when expected is 0."""
    pct = ratio_half_up(received, expected, 2, precision=12, factor=100)
    # least() skips NULLs, so the zero-expected case is decided before capping.
    return F.when(expected > 0, F.least(pct, F.lit(100).cast("decimal(12,2)"))).cast(DecimalType(5, 2))


def _due_per_day(interval: Column) -> Column:
    return int_div(F.lit(DAY_S), interval).cast("int")


def daily_dar_pct(received: Column, interval: Column) -> Column:
    """DAR of a day's readings against a full day at the meter's interval."""
    return _dar(received, _due_per_day(interval))


def dar_15min(r15: DataFrame, registry: DataFrame) -> DataFrame:
    """DAR per meter and 15-minute bucket for registered meters not decommissioned."""
    reg = live_registry(registry).select("meter_id", "feeder_name", "expected_interval_s")
    j = r15.join(reg, "meter_id")
    expected = int_div(F.lit(BUCKET_S), F.col("expected_interval_s")).cast("int")
    return j.select("meter_id", "feeder_name", "bucket", "received_count",
                    expected.alias("expected_count"), _dar(F.col("received_count"), expected).alias("dar_pct"),
                    "buffered_count", half_up(F.col("avg_latency_s"), 2).alias("avg_latency_s"))


def dar_daily(r15: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily DAR per meter against a full day (the current day included); days
    without readings have no row.  Latency is the plain mean of bucket means."""
    day = (r15.groupBy("meter_id", F.to_date("bucket").alias("day"))
           .agg(F.sum("received_count").cast("long").alias("received_count"),
                F.sum("buffered_count").cast("long").alias("buffered_count"),
                F.avg("avg_latency_s").alias("avg_latency_s")))
    reg = live_registry(registry).select("meter_id", "feeder_name", "expected_interval_s")
    j = day.join(reg, "meter_id")
    interval = F.col("expected_interval_s")
    return j.select("meter_id", "feeder_name", "day", "received_count", _due_per_day(interval).alias("expected_count"),
                    daily_dar_pct(F.col("received_count"), interval).alias("dar_pct"), "buffered_count",
                    half_up(F.col("avg_latency_s"), 2).alias("avg_latency_s"))


def mean_half_up(col: Column, in_scale: int, out_scale: int, precision: int) -> Column:
    """Exact mean of a DECIMAL column with ``in_scale`` places, half-up to ``out_scale``."""
    unscaled = (col * F.lit(10 ** in_scale)).cast("long")
    return ratio_half_up(F.sum(unscaled), F.count(col) * F.lit(10 ** in_scale), out_scale, precision)


def dar_range(dar: DataFrame, day: dt.date, days: int = 7) -> DataFrame:
    """Daily DAR rows of the last ``days`` dates up to ``day`` (clamped to 1..366)
    with each meter's mean over them (a NULL DAR counts as 0, silent days are skipped)."""
    days = max(1, min(366, int(days)))
    lo = day - dt.timedelta(days=days - 1)
    rows = dar.where((F.col("day") >= date_lit(lo)) & (F.col("day") <= date_lit(day)))
    zero = F.coalesce(F.col("dar_pct"), F.lit(0).cast("decimal(5,2)"))
    means = rows.groupBy("meter_id").agg(mean_half_up(zero, 2, 2, 5).alias("avg_dar_pct"))
    return rows.join(means, "meter_id").select("meter_id", "day", "dar_pct", "avg_dar_pct")


# --------------------------------------------------------------------------- gap fill
def _bucket_grid(registry: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    n = int((end - start).total_seconds() // BUCKET_S)
    n = n + (1 if (end - start).total_seconds() % BUCKET_S else 0)
    starts = F.sequence(F.lit(0), F.lit(max(n - 1, 0)))
    g = registry.select("meter_id", "expected_interval_s", F.explode(starts).alias("k"))
    if n <= 0:
        g = g.where(F.lit(False))
    return g.withColumn("bucket", F.timestamp_seconds(F.unix_seconds(ts_lit(start)) + F.col("k") * BUCKET_S))


def missing_buckets(registry: DataFrame, readings: DataFrame, start: dt.datetime,
                    end: dt.datetime) -> DataFrame:
    """Every 15-minute bucket of [start, end) in which a registered meter (any status)
    sent fewer readings than expected, empty buckets included."""
    from ..functions.numeric import bucket_15min
    counts = (readings.where((F.col("meter_ts") >= ts_lit(start)) & (F.col("meter_ts") < ts_lit(end)))
              .groupBy("meter_id", bucket_15min(F.col("meter_ts")).alias("bucket"))
              .agg(F.count(F.lit(1)).cast("long").alias("received_count")))
    grid = _bucket_grid(registry, start, end)
    j = grid.join(counts, ["meter_id", "bucket"], "left")
    received = F.coalesce(F.col("received_count"), F.lit(0).cast("long"))
    expected = int_div(F.lit(BUCKET_S), F.col("expected_interval_s")).cast("int")
    return (j.select("meter_id", "bucket", received.alias("received_count"), expected.alias("expected_count"))
            .where(F.col("received_count") < F.col("expected_count"))
            .withColumn("missing_count", (F.col("expected_count") - F.col("received_count")).cast("long")))


def meter_days(meters: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every meter x every day of [first, last] (an explode of a literal day list)."""
    days = F.sequence(date_lit(first), date_lit(last)) if last >= first else F.array().cast("array<date>")
    return meters.select("*", F.explode(days).alias("day"))


def reading_gaps(registry: DataFrame, readings: DataFrame, first: dt.date, last: dt.date,
                 as_of: dt.datetime) -> DataFrame:
    """Silences longer than 2 x iv per meter and day, with the day's midnight and the
    earlier of next midnight and ``as_of`` as edge points.  Days after ``as_of``
    give nothing; a silent day is one gap of the whole day."""
    last = min(last, as_of.date())
    reg = registry.select("meter_id", "expected_interval_s")
    grid = meter_days(reg, first, last)
    midnight = F.col("day").cast("timestamp")
    day_end = F.least(F.date_add("day", 1).cast("timestamp"), ts_lit(as_of))
    edges = (grid.select("meter_id", "day", midnight.alias("ts"))
             .unionByName(grid.select("meter_id", "day", day_end.alias("ts"))))
    pts = (readings.where((F.col("meter_ts") >= ts_lit(day_start(first)))
                          & (F.col("meter_ts") < ts_lit(day_start(last + dt.timedelta(days=1)))))
           .select("meter_id", F.to_date("meter_ts").alias("day"), F.col("meter_ts").alias("ts"))
           .join(reg.select("meter_id"), "meter_id", "left_semi"))
    points = edges.unionByName(pts)
    w = Window.partitionBy("meter_id", "day").orderBy("ts")
    steps = points.withColumn("gap_start", F.lag("ts").over(w)).where(F.col("gap_start").isNotNull())
    steps = steps.join(reg, "meter_id")
    length = seconds_between(F.col("ts"), F.col("gap_start"))
    return (steps.where(length > F.col("expected_interval_s") * 2)
            .select("meter_id", "day", "gap_start", F.col("ts").alias("gap_end"),
                    F.round(length, 0).cast("long").alias("duration_s")))


def gap_summary(registry: DataFrame, gaps: DataFrame, first: dt.date, last: dt.date,
                as_of: dt.datetime) -> DataFrame:
    """Per registered meter and day up to ``as_of``: number of gaps and their seconds."""
    last = min(last, as_of.date())
    grid = meter_days(registry.select("meter_id"), first, last)
    agg = gaps.groupBy("meter_id", "day").agg(F.count(F.lit(1)).cast("long").alias("gap_count"),
                                              F.sum("duration_s").cast("long").alias("total_gap_s"))
    return (grid.join(agg, ["meter_id", "day"], "left")
            .select("meter_id", "day", F.coalesce("gap_count", F.lit(0).cast("long")).alias("gap_count"),
                    F.coalesce("total_gap_s", F.lit(0).cast("long")).alias("total_gap_s")))


# --------------------------------------------------------------------------- uptime and stats
def uptime_breakdown(registry: DataFrame, readings: DataFrame, day: dt.date,
                     cfg: Thresholds = DEFAULT) -> DataFrame:
    """Seconds in service, out of service, without supply and unaccounted per meter for
    one day, with the uncapped sample-based DAR (100 x samples x iv / 86400)."""
    lo = day_start(day)
    hi = lo + dt.timedelta(days=1)
    v, i = max_phase("voltage"), max_phase("current")
    vt, it = cfg.voltage_present_threshold, cfg.current_flow_threshold
    counts = (readings.where((F.col("meter_ts") >= ts_lit(lo)) & (F.col("meter_ts") < ts_lit(hi)))
              .groupBy("meter_id")
              .agg(F.count(F.lit(1)).alias("samples"),
                   F.count_if((v > vt) & (i > it)).alias("n_in"),
                   F.count_if((v > vt) & (i.isNull() | (i <= it))).alias("n_out"),
                   F.count_if(v.isNull() | (v <= vt)).alias("n_none")))
    j = registry.select("meter_id", "expected_interval_s").join(counts, "meter_id", "left")
    iv = F.col("expected_interval_s").cast("long")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    in_s, out_s, none_s = z("n_in") * iv, z("n_out") * iv, z("n_none") * iv
    return j.select(
        "meter_id", z("samples").alias("samples"), "expected_interval_s",
        in_s.alias("in_service_s"), out_s.alias("out_of_service_s"), none_s.alias("no_supply_s"),
        F.greatest(F.lit(0).cast("long"), F.lit(DAY_S) - in_s - out_s - none_s).alias("unaccounted_s"),
        ratio_half_up(z("samples") * iv, F.lit(DAY_S), 2, precision=10, factor=100).alias("dar_pct"))


def stats_24h(registry: DataFrame, readings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per registered meter: readings with meter_ts after as_of - 24 h (future rows
    included), first and last of them and mean latency at 2 dp."""
    since = as_of - dt.timedelta(hours=24)
    agg = (readings.where(F.col("meter_ts") > ts_lit(since)).groupBy("meter_id")
           .agg(F.count(F.lit(1)).cast("long").alias("readings_24h"),
                F.min("meter_ts").alias("first_reading_24h"), F.max("meter_ts").alias("last_reading_24h"),
                F.avg(seconds_between(F.col("received_ts"), F.col("meter_ts"))).alias("lat")))
    j = registry.select("meter_id").join(agg, "meter_id", "left")
    return j.select("meter_id", F.coalesce("readings_24h", F.lit(0).cast("long")).alias("readings_24h"),
                    "first_reading_24h", "last_reading_24h", half_up(F.col("lat"), 2).alias("avg_latency_s"))


def meter_detail(registry: DataFrame, status: DataFrame, stats: DataFrame) -> DataFrame:
    """Registry row of every meter with its live status (none when decommissioned)
    and 24-hour statistics."""
    return (registry.select("meter_id", "feeder_name", "status", "disco", "expected_interval_s")
            .join(status.select("meter_id", "connectivity", "last_reading_at"), "meter_id", "left")
            .join(stats.select("meter_id", "readings_24h", "avg_latency_s"), "meter_id", "left"))


def fleet_overview(status: DataFrame, dar: DataFrame, day: dt.date, disco: str | None = None) -> DataFrame:
    """Status rows with today's DAR, received and buffered counts (0 when absent),
    numbered by feeder name (nulls last) then meter id."""
    today = dar.where(F.col("day") == date_lit(day)).select(
        "meter_id", F.col("dar_pct").alias("_dar"), F.col("received_count").alias("_rec"),
        F.col("buffered_count").alias("_buf"))
    s = _for_disco(status, disco).join(today, "meter_id", "left")
    s = s.select("meter_id", "feeder_name", "disco", "connectivity", "onboarding_status", "last_reading_at",
                 "active_power",
                 F.coalesce("_dar", F.lit(0).cast("decimal(5,2)")).alias("dar_today"),
                 F.coalesce("_rec", F.lit(0).cast("long")).alias("received_today"),
                 F.coalesce("_buf", F.lit(0).cast("long")).alias("buffered_today"))
    s = number_rows(s, [F.col("feeder_name").asc_nulls_last(), F.col("meter_id").asc()])
    return s.select("position", "meter_id", "feeder_name", "disco", "connectivity", "onboarding_status",
                    "last_reading_at", "active_power", "dar_today", "received_today", "buffered_today")


def fleet_totals(overview: DataFrame) -> DataFrame:
    """Headline counts and the mean of today's DAR over feeders that reported today."""
    c = F.col("connectivity")
    reported = F.col("received_today") > 0
    dar_cents = F.when(reported, (F.col("dar_today") * 100).cast("long"))
    mean = ratio_half_up(F.sum(dar_cents), F.count(dar_cents) * 100, 2, precision=5)
    return overview.agg(
        F.count(F.lit(1)).cast("long").alias("feeders"),
        F.count_if(c == "online").cast("long").alias("online"),
        F.count_if(c == "offline").cast("long").alias("offline"),
        F.count_if(c == "never_reported").cast("long").alias("never_reported"),
        F.coalesce(mean, F.lit(0).cast("decimal(5,2)")).alias("fleet_avg_dar_today"))


# --------------------------------------------------------------------------- pages, quantiles, charts
def readings_page(readings: DataFrame, day: dt.date, page: int = 1, limit: int = 100,
                  order: str = "asc") -> DataFrame:
    """One page of each meter's readings of ``day`` in time order, with totals."""
    limit = max(1, min(1000, int(limit)))
    page = max(1, int(page))
    lo = day_start(day)
    hi = lo + dt.timedelta(days=1)
    ts_order = F.col("meter_ts").desc() if order == "desc" else F.col("meter_ts").asc()
    w = Window.partitionBy("meter_id").orderBy(ts_order)
    r = (readings.where((F.col("meter_ts") >= ts_lit(lo)) & (F.col("meter_ts") < ts_lit(hi)))
         .select("meter_id", "meter_ts", "received_ts", "active_power", "voltage_l1"))
    totals = r.groupBy("meter_id").agg(F.count(F.lit(1)).cast("long").alias("total_rows"))
    first, last = (page - 1) * limit + 1, page * limit
    numbered = (r.withColumn("row_number", F.row_number().over(w).cast("long"))
                .where((F.col("row_number") >= first) & (F.col("row_number") <= last)))
    return (numbered.join(totals, "meter_id")
            .select("meter_id", "row_number", "meter_ts", "received_ts",
                    half_up(seconds_between(F.col("received_ts"), F.col("meter_ts")), 1).alias("latency_s"),
                    "active_power", "voltage_l1", "total_rows",
                    F.greatest(F.lit(1).cast("long"), F.ceil(F.col("total_rows") / F.lit(limit)).cast("long"))
                    .alias("total_pages")))


def latency_quantiles_daily(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 delivery latency per gateway and UTC day.

    ``percentile_approx`` keeps a mergeable sketch per group, so each map task ships
    one small sketch per (gateway, day); a gateway carrying a tenth of all traffic
    is merged from partial sketches instead of sorted in one task.  Relative rank
    error is at most 1/accuracy.
    """
    lat = seconds_between(F.col("received_ts"), F.col("meter_ts"))
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    return (readings.groupBy("controller_id", F.to_date("meter_ts").alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("readings"), q.alias("q"), F.max(lat).alias("max_latency_s"))
            .select("controller_id", "day", "readings", F.col("q")[0].alias("p50_latency_s"),
                    F.col("q")[1].alias("p95_latency_s"), F.col("q")[2].alias("p99_latency_s"), "max_latency_s"))


def chart_series(r15: DataFrame, day: dt.date) -> DataFrame:
    """A day of 15-minute means, rounded half-up for charting."""
    lo = day_start(day)
    hi = lo + dt.timedelta(days=1)
    r = r15.where((F.col("bucket") >= ts_lit(lo)) & (F.col("bucket") < ts_lit(hi)))
    spec = [("voltage_l1", 1), ("voltage_l2", 1), ("voltage_l3", 1), ("current_l1", 2), ("current_l2", 2),
            ("current_l3", 2), ("frequency", 2), ("power_factor", 3), ("active_power", 1)]
    return r.select("meter_id", "bucket", "received_count",
                    *[half_up(F.col(f"avg_{m}"), s).alias(m) for m, s in spec])


def normalize_units(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Power in kW and energy in kWh for readings of registered meters."""
    reg = registry.select("meter_id", "power_unit", "energy_unit")
    j = readings.select("meter_id", "meter_ts", "active_power", "active_energy").join(reg, "meter_id")
    return j.select("meter_id", "meter_ts",
                    F.when(F.col("power_unit") == "W", F.col("active_power") / 1000)
                    .otherwise(F.col("active_power")).alias("active_power_kw"),
                    F.when(F.col("energy_unit") == "Wh", F.col("active_energy") / 1000)
                    .otherwise(F.col("active_energy")).alias("active_energy_kwh"))


def current_uptime_hours(cur_on: Column, iv: Column, scale: int = 1) -> Column:
    """least(24, cur_on x iv / 3600) half-up to ``scale`` places."""
    h = ratio_half_up(cur_on.cast("long") * iv.cast("long"), F.lit(3600), scale, precision=20)
    return F.least(h, F.lit(24).cast(f"decimal(20,{scale})"))


def meter_health_daily(status_registry: DataFrame, dar: DataFrame, uptime15: DataFrame,
                       gaps_summary: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One health row per live meter and day: DAR, buffering, current uptime hours,
    gaps and consumption (in kWh per the meter's energy unit)."""
    reg = live_registry(status_registry).select("meter_id", "expected_interval_s", "energy_unit")
    grid = meter_days(reg, first, last)
    daily = (uptime15.groupBy("meter_id", F.to_date("bucket").alias("day"))
             .agg(F.sum("current_on_count").alias("cur_on"), F.max("energy_max").alias("mx"),
                  F.min("energy_min").alias("mn")))
    d = dar.select("meter_id", "day", "dar_pct", "received_count", "buffered_count")
    j = (grid.join(d, ["meter_id", "day"], "left").join(daily, ["meter_id", "day"], "left")
         .join(gaps_summary, ["meter_id", "day"], "left"))
    kwh = F.when(F.col("energy_unit") == "Wh", (F.col("mx") - F.col("mn")) / 1000).otherwise(F.col("mx") - F.col("mn"))
    return j.select(
        "meter_id", "day", F.coalesce("dar_pct", F.lit(0).cast("decimal(5,2)")).alias("dar_pct"),
        F.coalesce("received_count", F.lit(0).cast("long")).alias("received_count"),
        F.coalesce("buffered_count", F.lit(0).cast("long")).alias("buffered_count"),
        current_uptime_hours(F.coalesce("cur_on", F.lit(0)), F.col("expected_interval_s")).cast("decimal(5,1)")
        .alias("current_uptime_h"),
        F.coalesce("gap_count", F.lit(0).cast("long")).alias("gap_count"),
        F.coalesce("total_gap_s", F.lit(0).cast("long")).alias("total_gap_s"),
        F.coalesce(half_up(kwh, 3, 20), F.lit(0).cast("decimal(20,3)")).alias("consumption_kwh"))
