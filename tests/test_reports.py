"""Hand-computed monitoring, compliance and prepaid cases on small built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from feederlake.operators import compliance as R
from feederlake.operators import monitoring as MON
from feederlake.operators import prepaid as P
from feederlake.operators import rollups as RU
from feederlake.sources.tables import READINGS, SCHEMAS

UTC = dt.timezone.utc
DAY = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def registry(spark, meters):
    """meters: list of (meter_id, iv, status)"""
    rows = []
    for mid, iv, status in meters:
        rows.append({"meter_id": mid, "feeder_name": f"F-{mid}", "expected_interval_s": iv, "status": status,
                     "power_unit": "kW", "energy_unit": "kWh", "onboarded_at": T0, "metadata": {},
                     "nominal_voltage": Decimal("230.000"), "disco": "D1"})
    return spark.createDataFrame(rows, SCHEMAS["feeder_meters"])


def readings(spark, rows):
    """rows: (meter_id, meter_ts, latency_s, voltage, current, energy)"""
    data = []
    for mid, ts, lat, v, i, e in rows:
        data.append({"meter_id": mid, "meter_ts": ts, "received_ts": ts + dt.timedelta(seconds=lat),
                     "voltage_l1": v, "current_l1": i, "active_energy": e})
    return spark.createDataFrame(data, READINGS)


def series(mid, n, step_s=15, start=T0, lat=1.0, v=230.0, i=5.0):
    return [(mid, start + dt.timedelta(seconds=k * step_s), lat, v, i, float(k)) for k in range(n)]


def test_dar_boundaries_and_odd_intervals(spark):
    reg = registry(spark, [("A", 15, "active"), ("B", 15, "active"), ("C", 7, "active"), ("D", 1800, "active")])
    # 5,472 and 5,471 readings inside one day (steps of 15 s fit 5,760 per day)
    rows = series("A", 5472) + series("B", 5471) + series("C", 1) + series("D", 1)
    r15 = RU.rollup_15min(readings(spark, rows))
    d = {r.meter_id: r for r in MON.dar_daily(r15, reg).collect()}
    assert d["A"].dar_pct == Decimal("95.00") and d["B"].dar_pct == Decimal("94.98")
    b = {r.meter_id: r for r in MON.dar_15min(r15, reg).where(F.col("bucket") == F.lit(T0)).collect()}
    assert b["C"].expected_count == 128 and b["D"].expected_count == 0 and b["D"].dar_pct is None


def test_over_reporting_is_capped_in_dar_but_not_in_uptime(spark):
    reg = registry(spark, [("A", 15, "active")])
    rows = series("A", 6000, step_s=14)
    r = readings(spark, rows)
    assert MON.dar_daily(RU.rollup_15min(r), reg).collect()[0].dar_pct == Decimal("100.00")
    u = MON.uptime_breakdown(reg, r, DAY).collect()[0]
    assert u.dar_pct == Decimal("104.17") and u.unaccounted_s == 0


def test_buffered_and_online_boundaries(spark):
    reg = registry(spark, [("A", 15, "active"), ("B", 15, "active"), ("N", 15, "inactive")])
    rows = [("A", T0, 60.0, 230.0, 1.0, 1.0), ("A", T0 + dt.timedelta(seconds=1), 60.001, 230.0, 1.0, 1.0)]
    r15 = RU.rollup_15min(readings(spark, rows)).collect()
    assert r15[0].buffered_count == 1
    as_of = T0 + dt.timedelta(minutes=5)
    late = [("A", as_of - dt.timedelta(seconds=46), 1.0, 230.0, 1.0, 1.0),
            ("B", as_of - dt.timedelta(seconds=47), 1.0, 230.0, 1.0, 1.0)]
    r = readings(spark, late)
    st = {x.meter_id: x.connectivity for x in MON.meter_status(reg, MON.latest_readings(r), as_of).collect()}
    assert st == {"A": "online", "B": "offline", "N": "never_reported"}


def test_gaps_boundary_and_silent_day(spark):
    reg = registry(spark, [("A", 15, "active"), ("S", 15, "active")])
    start = T0 + dt.timedelta(hours=1)
    rows = [("A", start, 1.0, 230.0, 1.0, 1.0), ("A", start + dt.timedelta(seconds=30), 1.0, 230.0, 1.0, 1.0),
            ("A", start + dt.timedelta(seconds=61), 1.0, 230.0, 1.0, 1.0)]
    as_of = T0 + dt.timedelta(days=2)
    gaps = MON.reading_gaps(reg, readings(spark, rows), DAY, DAY, as_of)
    a = sorted((g.gap_start, g.gap_end) for g in gaps.where(F.col("meter_id") == "A").collect())
    naive = start.replace(tzinfo=None)
    assert (naive + dt.timedelta(seconds=30), naive + dt.timedelta(seconds=61)) in a
    assert (naive, naive + dt.timedelta(seconds=30)) not in a
    s = gaps.where(F.col("meter_id") == "S").collect()
    assert len(s) == 1 and s[0].duration_s == 86400
    mb = MON.missing_buckets(reg, readings(spark, rows), T0, T0 + dt.timedelta(days=1))
    assert mb.where(F.col("meter_id") == "S").count() == 96


def test_daily_latency_is_mean_of_bucket_means(spark):
    reg = registry(spark, [("A", 15, "active")])
    rows = [("A", T0, 10.0, 230.0, 1.0, 1.0)] + [
        ("A", T0 + dt.timedelta(minutes=15, seconds=k), 2.0, 230.0, 1.0, 1.0) for k in range(3)]
    d = MON.dar_daily(RU.rollup_15min(readings(spark, rows)), reg).collect()[0]
    assert d.avg_latency_s == Decimal("6.00")


def test_voltage_band_and_met_rounding(spark):
    reg = registry(spark, [("A", 15, "active"), ("B", 15, "active"), ("C", 15, "active")])
    as_of = T0 + dt.timedelta(hours=23)
    rows = [("A", as_of - dt.timedelta(seconds=5), 1.0, 207.0, 1.0, 1.0),
            ("B", as_of - dt.timedelta(seconds=5), 1.0, 253.0, 1.0, 1.0),
            ("C", as_of - dt.timedelta(seconds=5), 1.0, 253.1, 1.0, 1.0)]
    r = readings(spark, rows)
    status = MON.meter_status(reg, MON.latest_readings(r), as_of)
    tiles = R.live_tiles(status).collect()[0]
    assert tiles.voltage_online == 3 and tiles.voltage_compliant == 2
    # 5,470 readings with current: 94.97 % of the day rounds to 95.0, which is Met
    rows = series("A", 5470)
    r = readings(spark, rows)
    status = MON.meter_status(reg, MON.latest_readings(r), as_of)
    up = RU.uptime_rollup_15min(r)
    dar = MON.dar_daily(RU.rollup_15min(r), reg)
    f = {x.meter_id: x for x in R.feeder_compliance(status, dar, up, DAY).collect()}
    assert f["A"].compliance_pct == Decimal("95.0") and f["A"].status == "Met"
    assert f["B"].status == "Not Met" and f["B"].dar_pct == Decimal("0.0")


def test_register_reset_inflates_consumption(spark):
    reg = registry(spark, [("A", 15, "active")])
    rows = [("A", T0 + dt.timedelta(minutes=k), 1.0, 230.0, 1.0, e) for k, e in enumerate([1000.0, 1010.0, 5.0])]
    r = readings(spark, rows)
    status = MON.meter_status(reg, MON.latest_readings(r), T0 + dt.timedelta(hours=1))
    assert R.consumption_today(status, RU.uptime_rollup_15min(r), DAY).collect()[0].kwh == 1005.0


def _prepaid(spark):
    meters = spark.createDataFrame([("S1", 7, Decimal("68.00"), Decimal("0.000"), "active", None, T0)],
                                   SCHEMAS["prepaid_meters"])
    return meters


def test_purchase_pricing(spark):
    meters = _prepaid(spark)
    req = spark.createDataFrame([(1, 7, "S1", Decimal("2000.00"), "1" * 20, T0), (2, 7, "S1", Decimal("99.00"), "2" * 20, T0),
                                 (3, 8, "S1", Decimal("500.00"), "3" * 20, T0)], SCHEMAS["purchase_requests"])
    out = {r.request_id: r for r in P.price_purchases(req, meters).collect()}
    assert out[1].outcome == "paid" and out[1].kwh == Decimal("29.412")
    assert out[2].outcome == "below_minimum" and out[3].outcome == "not_owned"


def test_credit_applies_once_and_balance_replay(spark):
    meters = _prepaid(spark)
    token = "12345678901234567890"
    ledger = spark.createDataFrame([(100, "S1", 7, Decimal("340.00"), Decimal("5.000"), token, "paid", None, None,
                                     T0, None)], SCHEMAS["credit_ledger"])
    attempts = spark.createDataFrame([
        (1, "redeem", 7, "S1", "1234-5678-9012-3456-7890", None, T0 + dt.timedelta(minutes=2)),
        (2, "ack", None, "S1", None, 100, T0 + dt.timedelta(minutes=3)),
        (3, "redeem", 7, "S1", "123", None, T0 + dt.timedelta(minutes=4)),
        (4, "redeem", 9, "S1", token, None, T0 + dt.timedelta(minutes=5))], SCHEMAS["token_attempts"])
    d = {r.attempt_id: r for r in P.credit_attempts(attempts, ledger, meters).collect()}
    assert d[1].outcome == "applied" and d[1].kwh_added == Decimal("5.000") and d[1].txn_id == 100
    assert d[2].outcome == "not_found" and d[3].outcome == "malformed" and d[4].outcome == "not_owned"
    reports = spark.createDataFrame([
        ("S1", T0, T0 + dt.timedelta(minutes=1), None, None, None, Decimal("10.000")),
        ("S1", T0, T0 + dt.timedelta(minutes=6), None, None, None, Decimal("10.000"))], SCHEMAS["device_reports"])
    acc = P.accepted_reports(reports, meters)
    credits = P.applied_credits(P.credit_attempts(attempts, ledger, meters))
    # report 10 at +1 min, credit 5 at +2 min, resend of the report at +6 min -> 10
    assert P.prepaid_balances(meters, acc, credits).collect()[0].balance_kwh == Decimal("10.000")
    only_first = acc.where(F.col("received_ts") < F.lit(T0 + dt.timedelta(minutes=5)))
    assert P.prepaid_balances(meters, only_first, credits).collect()[0].balance_kwh == Decimal("15.000")


def test_recent_transactions_token_groups(spark):
    ledger = spark.createDataFrame([(1, "S1", 7, Decimal("1.00"), Decimal("1.000"), "12345678901234567890", "paid",
                                     None, None, T0, None)], SCHEMAS["credit_ledger"])
    assert P.recent_transactions(ledger).collect()[0].token_display == "1234-5678-9012-3456-7890"
