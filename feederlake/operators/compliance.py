"""Regulator reports: live tiles, DAR compliance counts, per-company tables,
per-feeder compliance and the day-by-day report matrices.

Every report starts from ``meter_status`` rows (decommissioned meters out, every
other status in) at one ``as_of``, joins per-meter facts that were aggregated
first (daily DAR, daily uptime sums) and aggregates once.  Pivots use an explicit
day list, so their columns never depend on the data.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..config import DEFAULT, Thresholds
from ..functions.numeric import half_up, ratio_half_up
from ..functions.ordering import number_rows
from .monitoring import _for_disco, current_uptime_hours, daily_dar_pct, date_lit, day_start, live_registry, meter_days, ts_lit
from .rollups import max_phase


def _on_day(df: DataFrame, col: str, day: dt.date) -> DataFrame:
    lo = day_start(day)
    return df.where((F.col(col) >= ts_lit(lo)) & (F.col(col) < ts_lit(lo + dt.timedelta(days=1))))


def daily_uptime(uptime15: DataFrame, day: dt.date) -> DataFrame:
    """Per meter for one day: summed current-on and voltage-on counts and the energy
    register range (greatest maximum, least minimum)."""
    return (_on_day(uptime15, "bucket", day).groupBy("meter_id")
            .agg(F.sum("current_on_count").alias("cur_on"), F.sum("voltage_on_count").alias("volt_on"),
                 F.max("energy_max").alias("mx"), F.min("energy_min").alias("mn")))


def _kwh(unit: Column) -> Column:
    rng = F.col("mx") - F.col("mn")
    return F.when(unit == "Wh", rng / 1000).otherwise(rng)


# --------------------------------------------------------------------------- tiles
def _tile_aggs(cfg: Thresholds) -> list[Column]:
    """Total feeders and, among online ones, with current, with voltage, with voltage
    inside nominal +/- tolerance (exact decimals, ends included), and total kW."""
    online = F.col("connectivity") == "online"
    v, i = max_phase("voltage"), max_phase("current")
    has_v = v > cfg.voltage_present_threshold
    tol = Decimal(str(cfg.voltage_tolerance_pct)) / Decimal(100)
    nominal = F.col("nominal_voltage")
    v_dec = v.cast("decimal(30,10)")
    in_band = nominal.isNull() | ((v_dec >= nominal * F.lit(Decimal(1) - tol))
                                  & (v_dec <= nominal * F.lit(Decimal(1) + tol)))
    kw = F.when(F.col("power_unit") == "W", F.col("active_power") / 1000).otherwise(F.col("active_power"))
    return [
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(online & (i > cfg.current_flow_threshold)).cast("long").alias("current_online"),
        F.count_if(online & has_v).cast("long").alias("voltage_online"),
        F.count_if(online & has_v & in_band).cast("long").alias("voltage_compliant"),
        F.coalesce(F.sum(F.when(online, kw)), F.lit(0.0)).alias("total_kw")]


def live_tiles(status: DataFrame, cfg: Thresholds = DEFAULT, disco: str | None = None) -> DataFrame:
    """One row with the live tiles of the fleet, or of one company."""
    return _for_disco(status, disco).agg(*_tile_aggs(cfg))


def _dar_on(dar: DataFrame, day: dt.date, name: str) -> DataFrame:
    return dar.where(F.col("day") == date_lit(day)).select("meter_id", F.col("dar_pct").alias(name))


def dar_compliant_count(status: DataFrame, dar: DataFrame, day: dt.date, cfg: Thresholds = DEFAULT,
                        disco: str | None = None) -> DataFrame:
    """Feeders whose DAR on ``day`` reaches the compliance threshold."""
    s = _for_disco(status, disco).select("meter_id").join(_dar_on(dar, day, "d"), "meter_id", "left")
    return s.agg(F.count_if(F.col("d") >= cfg.dar_compliance_pct).cast("long").alias("compliant"))


def consumption_today(status: DataFrame, uptime15: DataFrame, day: dt.date,
                      disco: str | None = None) -> DataFrame:
    """Sum over live feeders of the day's register range in kWh (0 when none)."""
    s = _for_disco(status, disco).select("meter_id", "energy_unit").join(daily_uptime(uptime15, day), "meter_id")
    return s.where(F.col("mx").isNotNull()).agg(
        F.coalesce(F.sum(_kwh(F.col("energy_unit"))), F.lit(0.0)).alias("kwh"))


def two_day_noncompliance(status: DataFrame, dar: DataFrame, day: dt.date, cfg: Thresholds = DEFAULT,
                          disco: str | None = None) -> DataFrame:
    """Feeders with DAR rows on both of the two completed days before ``day``, both
    below the threshold (a silent day breaks the streak)."""
    t = cfg.dar_compliance_pct
    s = (_for_disco(status, disco).select("meter_id")
         .join(_dar_on(dar, day - dt.timedelta(days=1), "d1"), "meter_id")
         .join(_dar_on(dar, day - dt.timedelta(days=2), "d2"), "meter_id"))
    return s.agg(F.count_if((F.col("d1") < t) & (F.col("d2") < t)).cast("long").alias("n"))


def _mean_dar(dar: DataFrame, lo: dt.date, hi: dt.date, name: str) -> DataFrame:
    return (dar.where((F.col("day") >= date_lit(lo)) & (F.col("day") <= date_lit(hi)))
            .groupBy("meter_id").agg(F.avg("dar_pct").alias(name)))


def seven_day_compliance(status: DataFrame, dar: DataFrame, day: dt.date, cfg: Thresholds = DEFAULT,
                         disco: str | None = None) -> DataFrame:
    """Feeders whose mean DAR over the seven completed days before ``day`` reaches the
    threshold (silent days and NULL values skipped)."""
    m = _mean_dar(dar, day - dt.timedelta(days=7), day - dt.timedelta(days=1), "m")
    s = _for_disco(status, disco).select("meter_id").join(m, "meter_id")
    return s.agg(F.count_if(F.col("m") >= cfg.dar_compliance_pct).cast("long").alias("n"))


def _dar_history(dar: DataFrame, days: dict[str, dt.date], mean_first: dt.date, mean_last: dt.date) -> DataFrame:
    """Per meter, from one pass over the daily rows: the DAR of each named day and the
    mean over [mean_first, mean_last] as ``mean_dar``."""
    first, last = min(mean_first, *days.values()), max(mean_last, *days.values())
    day, value = F.col("day"), F.col("dar_pct")
    in_mean = (day >= date_lit(mean_first)) & (day <= date_lit(mean_last))
    return (dar.where((day >= date_lit(first)) & (day <= date_lit(last))).groupBy("meter_id")
            .agg(*[F.max(F.when(day == date_lit(d), value)).alias(name) for name, d in days.items()],
                 F.avg(F.when(in_mean, value)).alias("mean_dar")))


def regulator_summary(status: DataFrame, dar: DataFrame, uptime15: DataFrame, day: dt.date,
                      cfg: Thresholds = DEFAULT, disco: str | None = None) -> DataFrame:
    """All dashboard tiles in one row: per-meter facts are joined onto the status rows
    and aggregated once, so every tile sees the same snapshot."""
    t = cfg.dar_compliance_pct
    before = [day - dt.timedelta(days=n) for n in range(8)]
    history = _dar_history(dar, {"d0": day, "d1": before[1], "d2": before[2]}, before[7], before[1])
    facts = (_for_disco(status, disco).join(history, "meter_id", "left")
             .join(daily_uptime(uptime15, day).select("meter_id", "mx", "mn"), "meter_id", "left"))
    both = facts.agg(
        *_tile_aggs(cfg),
        F.count_if(F.col("d0") >= t).cast("long").alias("compliant"),
        F.coalesce(F.sum(F.when(F.col("mx").isNotNull(), _kwh(F.col("energy_unit")))), F.lit(0.0)).alias("kwh"),
        F.count_if((F.col("d1") < t) & (F.col("d2") < t)).cast("long").alias("two_day"),
        F.count_if(F.col("mean_dar") >= t).cast("long").alias("seven_day"))
    return both.select(
        F.col("total").alias("total_feeders"), "compliant",
        (F.col("total") - F.col("compliant")).alias("non_compliant"),
        "current_online", (F.col("total") - F.col("current_online")).alias("current_offline"),
        "voltage_online", (F.col("total") - F.col("voltage_online")).alias("voltage_offline"),
        "voltage_compliant", (F.col("voltage_online") - F.col("voltage_compliant")).alias("voltage_non_compliant"),
        half_up(F.col("total_kw") / 1000, 2, 20).alias("total_power_mw"),
        half_up(F.col("kwh"), 1, 20).alias("consumption_today_kwh"),
        F.col("two_day").alias("two_day_noncompliance"), F.col("seven_day").alias("seven_day_compliant"))


# --------------------------------------------------------------------------- per-company tables
def disco_summary(status: DataFrame, dar: DataFrame, day: dt.date, cfg: Thresholds = DEFAULT) -> DataFrame:
    """Per non-NULL company: feeders, percent compliant on ``day`` and the day before,
    feeders below threshold on both, and the mean of each meter's mean DAR over the
    seven days ending on ``day``."""
    t = cfg.dar_compliance_pct
    history = _dar_history(dar, {"x1": day, "x0": day - dt.timedelta(days=1)}, day - dt.timedelta(days=6), day)
    s = (status.where(F.col("disco").isNotNull()).select("meter_id", "disco")
         .join(history, "meter_id", "left"))
    agg = s.groupBy("disco").agg(
        F.count(F.lit(1)).alias("feeders"),
        F.count_if(F.col("x1") >= t).alias("c1"), F.count_if(F.col("x0") >= t).alias("c0"),
        F.count_if((F.col("x1") < t) & (F.col("x0") < t)).cast("long").alias("two_day_nc"),
        F.avg("mean_dar").alias("ma"))
    return agg.select(
        "disco", F.col("feeders").cast("long").alias("feeders"),
        ratio_half_up(F.col("c1"), F.col("feeders"), 1, 4, factor=100).alias("compliant_pct_d1"),
        ratio_half_up(F.col("c0"), F.col("feeders"), 1, 4, factor=100).alias("compliant_pct_d0"),
        "two_day_nc", F.round(F.col("ma"), 1).cast(DecimalType(4, 1)).alias("seven_day_ma"))


def _name(col: str = "feeder_name") -> Column:
    return F.when(F.col(col).isNull() | (F.col(col) == ""), F.col("meter_id")).otherwise(F.col(col))


def _label(col: str) -> Column:
    return F.when(F.col(col).isNull() | (F.col(col) == ""), F.lit("N/A")).otherwise(F.col(col)).alias(col)


def feeder_facts(status: DataFrame, dar: DataFrame, uptime15: DataFrame, day: dt.date,
                 cfg: Thresholds = DEFAULT) -> DataFrame:
    """Status rows with the day's uptime hours, compliance, DAR and energy range."""
    j = (status.join(daily_uptime(uptime15, day), "meter_id", "left")
         .join(_dar_on(dar, day, "dar_day"), "meter_id", "left"))
    iv = F.col("expected_interval_s")
    cur = F.coalesce(F.col("cur_on"), F.lit(0))
    volt = F.coalesce(F.col("volt_on"), F.lit(0))
    return j.select(
        "*",
        current_uptime_hours(cur, iv).cast(DecimalType(3, 1)).alias("current_uptime_h"),
        current_uptime_hours(volt, iv).cast(DecimalType(3, 1)).alias("voltage_uptime_h"),
        _compliance_pct(cur, iv).alias("compliance_pct"),
        _dar_1dp(F.col("dar_day")).alias("dar_1dp"),
        F.coalesce(_kwh(F.col("energy_unit")), F.lit(0.0)).alias("kwh"),
    ).withColumn("status", _met(F.col("compliance_pct"), cfg))


def _compliance_pct(current_on: Column, interval: Column) -> Column:
    """Hours with current / 24 x 100 = readings with current x interval / 864, at most 100."""
    return F.least(ratio_half_up(current_on.cast("long") * interval.cast("long"), F.lit(864), 1, 20),
                   F.lit(100).cast("decimal(20,1)")).cast(DecimalType(4, 1))


def _dar_1dp(dar_pct: Column) -> Column:
    return F.round(F.coalesce(dar_pct, F.lit(0).cast("decimal(5,2)")), 1).cast(DecimalType(4, 1))


def _met(compliance: Column, cfg: Thresholds) -> Column:
    return F.when(compliance >= cfg.compliance_met_pct, "Met").otherwise("Not Met")


def restated_compliance(readings: DataFrame, registry: DataFrame, publish_hour: int = 6,
                        cfg: Thresholds = DEFAULT) -> DataFrame:
    """Published feeder figures that readings arriving later have changed, per meter and day.

    A day's report is published at ``publish_hour`` of the next day, from the readings that
    had arrived by then.  One aggregation counts those beside all readings, so each day is
    read once.  Only meters and days whose DAR or compliance differs are returned; nothing
    arrived in time counts as 0 and 'Not Met'.
    """
    day = F.to_date("meter_ts")
    published_at = F.date_add(day, 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(publish_hour))
    in_time = F.col("received_ts") <= published_at
    flows = max_phase("current") > cfg.current_flow_threshold
    counts = readings.groupBy("meter_id", day.alias("day")).agg(
        F.count_if(in_time).alias("published"), F.count(F.lit(1)).alias("restated"),
        F.count_if(in_time & flows).alias("published_on"), F.count_if(flows).alias("restated_on"))
    meters = live_registry(registry).select("meter_id", "disco", "expected_interval_s")
    interval = F.col("expected_interval_s")
    figures = counts.join(meters, "meter_id").withColumns({
        f"{when}_{name}": figure for when in ("published", "restated") for name, figure in (
            ("dar_pct", _dar_1dp(daily_dar_pct(F.col(when), interval))),
            ("compliance_pct", _compliance_pct(F.col(f"{when}_on"), interval)))})
    differs = (F.col("published_dar_pct") != F.col("restated_dar_pct")) \
        | (F.col("published_compliance_pct") != F.col("restated_compliance_pct"))
    return figures.where(differs).select(
        "meter_id", "day", "disco", "published_dar_pct", "restated_dar_pct", "published_compliance_pct",
        "restated_compliance_pct", *[_met(F.col(f"{when}_compliance_pct"), cfg).alias(f"{when}_status")
                                     for when in ("published", "restated")])


def feeder_compliance(status: DataFrame, dar: DataFrame, uptime15: DataFrame, day: dt.date,
                      cfg: Thresholds = DEFAULT) -> DataFrame:
    """Per feeder for one day: uptime hours, DAR, compliance percent, Met / Not Met."""
    f = feeder_facts(status, dar, uptime15, day, cfg)
    return f.select("meter_id", _name().alias("feeder"), "disco", F.col("dar_1dp").alias("dar_pct"),
                    "current_uptime_h", "voltage_uptime_h", "compliance_pct", "status")


def disco_compliance(feeders: DataFrame) -> DataFrame:
    """Per company (NULL as 'Unassigned'): feeders, Met count and means of the
    rounded compliance and DAR values, half-up to 1 dp."""
    g = F.coalesce(F.col("disco"), F.lit("Unassigned")).alias("disco")

    def mean1(c):
        tenths = (F.col(c) * 10).cast("long")
        return ratio_half_up(F.sum(tenths), F.count(F.col(c)) * 10, 1, 4)

    return feeders.groupBy(g).agg(
        F.count(F.lit(1)).cast("long").alias("feeders"),
        F.count_if(F.col("status") == "Met").cast("long").alias("met"),
        mean1("compliance_pct").alias("avg_compliance_pct"), mean1("dar_pct").alias("avg_dar_pct"))


def number_report_rows(df: DataFrame) -> DataFrame:
    """Serial 1..n by company (NULLs last), feeder name (NULLs last), then meter id."""
    return number_rows(df, [F.col("disco").asc_nulls_last(), F.col("feeder_name").asc_nulls_last(),
                            F.col("meter_id").asc()], name="serial")


def daily_compliance_report(status: DataFrame, dar: DataFrame, uptime15: DataFrame, day: dt.date,
                            cfg: Thresholds = DEFAULT) -> DataFrame:
    """The regulator's numbered daily report: uptime, DAR, power, consumption, status."""
    f = number_report_rows(feeder_facts(status, dar, uptime15, day, cfg))
    return f.select(
        "serial", "meter_id", _label("disco"), _name().alias("name"), _label("station"), _label("mother_feeder"),
        "current_uptime_h", "voltage_uptime_h", F.col("dar_1dp").alias("dar_pct"),
        half_up(F.col("kwh") / 24 / 1000, 2, 20).alias("power_mw"),
        F.round(F.col("kwh"), 0).cast("long").alias("consumption_kwh"), "compliance_pct", "status")


def day_columns(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def day_name(d: dt.date) -> str:
    return f"d_{d:%Y_%m_%d}"


def _pivot(values: DataFrame, value: str, days: list[dt.date], default: Column) -> DataFrame:
    """One column per day from (meter_id, day, value) rows, ``default`` where absent."""
    aggs = [F.max(F.when(F.col("day") == date_lit(d), F.col(value))).alias(day_name(d)) for d in days]
    wide = values.groupBy("meter_id").agg(*aggs) if days else values.select("meter_id").distinct()
    return wide, [F.coalesce(F.col(day_name(d)), default).alias(day_name(d)) for d in days]


def dar_matrix(status: DataFrame, dar: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per feeder and one column per day holding that day's DAR (1 dp, 0 when absent)."""
    days = day_columns(first, last)
    vals = (dar.where((F.col("day") >= date_lit(first)) & (F.col("day") <= date_lit(last)))
            .select("meter_id", "day", F.round("dar_pct", 1).cast(DecimalType(4, 1)).alias("v")))
    wide, cols = _pivot(vals, "v", days, F.lit(0).cast(DecimalType(4, 1)))
    f = number_report_rows(status.join(wide, "meter_id", "left"))
    return f.select("serial", "meter_id", _label("disco"), _name().alias("name"), _label("station"),
                    _label("category"), _label("state"), _label("voltage_class"), *cols)


def month_days(month: dt.date, as_of: dt.datetime) -> list[dt.date]:
    first = month.replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    last = min(nxt - dt.timedelta(days=1), as_of.date())
    return day_columns(first, last) if last >= first else []


def month_to_date_matrix(status: DataFrame, uptime15: DataFrame, month: dt.date, as_of: dt.datetime) -> DataFrame:
    """One row per feeder and one column per day of the month so far holding whole
    hours with current flowing (at most 24, 0 when absent)."""
    days = month_days(month, as_of)
    vals = uptime15
    if days:
        lo = day_start(days[0])
        hi = day_start(days[-1] + dt.timedelta(days=1))
        vals = uptime15.where((F.col("bucket") >= ts_lit(lo)) & (F.col("bucket") < ts_lit(hi)))
    per_day = (vals.groupBy("meter_id", F.to_date("bucket").alias("day"))
               .agg(F.sum("current_on_count").alias("cur_on")))
    iv = status.select("meter_id", "expected_interval_s")
    hours = per_day.join(iv, "meter_id").select(
        "meter_id", "day", current_uptime_hours(F.col("cur_on"), F.col("expected_interval_s"), 0)
        .cast("int").alias("h"))
    wide, cols = _pivot(hours, "h", days, F.lit(0))
    f = number_report_rows(status.join(wide, "meter_id", "left"))
    return f.select("serial", "meter_id", _name().alias("name"), _label("category"), _label("mother_feeder"),
                    _label("disco"), *cols)


def dar_trend_by_disco(status: DataFrame, dar: DataFrame, first: dt.date, last: dt.date,
                       cfg: Thresholds = DEFAULT) -> DataFrame:
    """Per non-NULL company and day: feeders, feeders reporting, compliant ones and
    the mean DAR of those reporting (2 dp, NULL when none)."""
    s = status.where(F.col("disco").isNotNull()).select("meter_id", "disco")
    grid = meter_days(s, first, last)
    d = dar.select("meter_id", "day", "dar_pct")
    j = grid.join(d, ["meter_id", "day"], "left")
    has = F.col("dar_pct").isNotNull()
    cents = (F.col("dar_pct") * 100).cast("long")
    return j.groupBy("disco", "day").agg(
        F.count(F.lit(1)).cast("long").alias("feeders"),
        F.count(F.col("dar_pct")).cast("long").alias("reporting"),
        F.count_if(has & (F.col("dar_pct") >= cfg.dar_compliance_pct)).cast("long").alias("compliant"),
        ratio_half_up(F.sum(cents), F.count(F.col("dar_pct")) * 100, 2, 5).alias("mean_dar_pct"))
