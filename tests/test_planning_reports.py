"""Interruptions, unit checks, registry history, restated reports, credit books and the load
forecast on small built rows."""

import datetime as dt
import random
from decimal import Decimal

from feederlake.operators import compliance as R
from feederlake.operators import forecast as FC
from feederlake.operators import prepaid as P
from feederlake.operators import registry as REG
from feederlake.sources.tables import READINGS, SCHEMAS

START = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
DAY = START.date()


def at(**offset):
    return START + dt.timedelta(**offset)


def readings(spark, *records):
    """records: dictionaries; those without received_ts arrived at once"""
    return spark.createDataFrame([{"received_ts": r["meter_ts"], **r} for r in records], READINGS)


def meters(spark, *records):
    base = {"expected_interval_s": 900, "status": "active", "energy_unit": "kWh", "power_unit": "kW",
            "onboarded_at": START, "metadata": {}}
    return spark.createDataFrame([base | r for r in records], SCHEMAS["feeder_meters"])


def utc(ts):
    return None if ts is None else ts.astimezone(dt.UTC)


def test_history_numbers_versions_and_starts_anew_after_a_purge(spark):
    reg = meters(spark, {"meter_id": "A", "feeder_name": "old", "disco": "D1"}, {"meter_id": "B"})
    steps = [("set_status", {"new_status": "inactive"}), ("set_status", {"new_status": "broken"}),
             ("onboard", {"feeder_name": "new", "controller_id": "G"}), ("onboard", {}), ("purge", {}), ("purge", {}),
             ("onboard", {"feeder_name": "again", "expected_interval_s": 60}), ("decommission", {})]
    changes = spark.createDataFrame([{"change_id": n, "changed_at": at(hours=n), "meter_id": "A", "action": a, **more}
                                     for n, (a, more) in enumerate(steps, 1)], SCHEMAS["meter_changes"])
    history = REG.registry_history(reg, changes)
    found = sorted((r[0], r[1], r[2], utc(r[3]), utc(r[4]), *r[5:]) for r in history.collect())
    assert found == [
        ("A", 1, None, START, at(hours=1), "active", 900, "old", "D1", None),
        ("A", 2, 1, at(hours=1), at(hours=3), "inactive", 900, "old", "D1", None),
        ("A", 3, 3, at(hours=3), at(hours=5), "active", 15, "new", "D1", "G"),
        ("A", 4, 7, at(hours=7), at(hours=8), "active", 60, "again", None, None),
        ("A", 5, 8, at(hours=8), None, "decommissioned", 60, "again", None, None),
        ("B", 1, None, START, None, "active", 900, None, None, None)]
    columns = ["meter_id", "status", "expected_interval_s", "feeder_name", "disco", "controller_id"]
    current = history.where("valid_to is null").select(columns)
    replayed, _ = REG.replay_changes(reg, changes)
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, replayed.select(columns).collect()))


def test_only_figures_changed_by_late_readings_are_restated(spark):
    def sent(meter, n, late=0, received=None):
        return [{"meter_id": meter, "meter_ts": at(minutes=15 * i), "current_l1": 1.0,
                 "received_ts": (received or at(days=1, hours=7)) if i >= n - late else at(minutes=15 * i)} for i in range(n)]

    r = readings(spark, *sent("late", 96, 48), *sent("on time", 96, 48, at(days=1, hours=6)), *sent("silent", 24, 24),
                 *sent("gone", 96, 48))
    reg = meters(spark, {"meter_id": "late", "disco": "D"}, {"meter_id": "on time"}, {"meter_id": "silent"},
                 {"meter_id": "gone", "status": "decommissioned"})
    half, full, none, quarter = (Decimal(f"{n}.0") for n in (50, 100, 0, 25))
    assert sorted(tuple(row) for row in R.restated_compliance(r, reg).collect()) == [
        ("late", DAY, "D", half, full, half, full, "Not Met", "Met"),
        ("silent", DAY, None, none, quarter, none, quarter, "Not Met", "Not Met")]


def test_books_carry_what_is_owed_over_quiet_days(spark):
    # The transactions and the customer are made up for this test.
    rows = [("paid", 1, 0, None, 10), ("applied", 1, 0, 2, 5), ("applied", None, 1, None, 7), ("failed", 1, 0, 0, 99),
            ("applied", 1, 3, 2, 1), ("paid", 1, 9, None, 50)]
    ledger = spark.createDataFrame([
        {"txn_id": n, "meter_serial": "S", "customer_id": c, "amount_naira": Decimal(kwh * 10), "kwh": Decimal(kwh), "token": str(n),
         "status": status, "created_at": at(days=made), "applied_at": None if applied is None else at(days=applied)}
        for n, (status, c, made, applied, kwh) in enumerate(rows)], SCHEMAS["credit_ledger"])
    customers = spark.createDataFrame([(1, "D")], "customer_id long, disco string")
    books = P.close_credit_books(ledger, customers, DAY + dt.timedelta(days=3))
    found = {(r.disco, (r.day - DAY).days): tuple(map(int, r[2:])) for r in books.collect()}
    assert found == {("D", 0): (150, 15, 0, 15), ("D", 1): (0, 0, 0, 15), ("D", 2): (0, 0, 6, 9), ("D", 3): (10, 1, 0, 10),
                     (None, 0): (0, 0, 0, 0), (None, 1): (70, 7, 7, 0), (None, 2): (0, 0, 0, 0), (None, 3): (0, 0, 0, 0)}
    assert P.close_credit_books(ledger.limit(0), customers, DAY).collect() == []


def test_forecast_ignores_one_outage_and_what_arrives_too_late(spark):
    day = DAY + dt.timedelta(days=7)
    profile = [{"meter_id": "A", "meter_ts": at(days=d, hours=h), "active_power": 0.0 if d == 6 else 100.0 + h}
               for d in range(7) for h in range(0, 24, 2)]
    late = [{"meter_id": "B", "meter_ts": at(days=6), "received_ts": at(days=7), "active_power": 1.0}]
    today = readings(spark, *[{"meter_id": "A", "meter_ts": at(days=7, hours=h), "active_power": 100.0 + h} for h in range(0, 24, 2)])
    hourly = FC.hourly_load(readings(spark, *profile, *late), day)
    forecast = FC.forecast_feeder_load(hourly, day)
    found = {(r.meter_id, utc(r.hour).hour): r.forecast_power for r in forecast.collect()}
    usual = found["A", 1]  # the median hour, for hours that no day has
    assert found == {("A", h): usual if h % 2 else 100.0 + h for h in range(24)} and 100 < usual < 122
    assert FC.forecast_error(forecast, today).first() == (1, 0.0)
    assert FC.forecast_error(FC.repeated_load(hourly, day), today).first() == (1, 1.0)
