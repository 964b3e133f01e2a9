"""Jobs that change stored tables: what they write, and that a second run changes nothing."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feederlake.operators import compliance as R
from feederlake.operators import prepaid as P
from feederlake.operators.ingest import is_subscribed, with_event_date
from feederlake.plans.jobs import (PrepaidReportJob, RollupTables, compact_readings, purge_meters,
                                   update_prepaid_registry)
from feederlake.plans.store import TableStore
from feederlake.sources.tables import READINGS, SCHEMAS

START = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)
CREDITS = "txn_id long, meter_serial string, applied_at timestamp, kwh_added decimal(12,3)"


def at(days=0, minutes=0):
    return START + dt.timedelta(days=days, minutes=minutes)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def table(spark, name, *records):
    schema = READINGS if name == "readings" else SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in records], schema)


def reading(meter, ts, late=dt.timedelta(seconds=1), energy=None):
    return {"meter_id": meter, "meter_ts": ts, "received_ts": ts + late, "active_energy": energy}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_purge_removes_a_meter_from_every_table_and_keeps_the_rest(spark, store):
    readings = with_event_date(table(spark, "readings", reading("A", at(0)), reading("A", at(1)), reading("B", at(1))))
    store.append(readings, "readings", ["meter_date"])
    events = spark.createDataFrame([("A", at(0)), ("B", at(0))], "meter_id string, event_ts timestamp")
    store.append(events.withColumn("event_date", F.to_date("event_ts")), "meter_events", ["event_date"])
    meter = {"expected_interval_s": 15, "status": "active", "power_unit": "kW", "energy_unit": "kWh",
             "onboarded_at": START, "metadata": {}}
    registry = table(spark, "feeder_meters", meter | {"meter_id": "A"}, meter | {"meter_id": "B"})
    changes = table(spark, "meter_changes", *[{"change_id": n, "changed_at": START, "action": "purge", "meter_id": m}
                                              for n, m in enumerate("AAX")])
    assert rows(purge_meters(store, registry, changes)) == [
        (0, "A", "purged", 2, 1), (1, "A", "not_found", None, None), (2, "X", "not_found", None, None)]
    for name in ("readings", "meter_events", "registry"):
        assert [r.meter_id for r in store.read(name).collect()] == ["B"], name


def test_report_job_gives_the_same_in_any_batches_and_when_a_batch_runs_again(spark, tmp_path):
    meters = table(spark, "prepaid_meters", {
        "meter_serial": "S", "tariff_naira_kwh": Decimal(68), "balance_kwh": Decimal(1), "status": "active",
        "registered_at": START})
    report = lambda minute, balance, serial="S": {
        "meter_serial": serial, "ts": at(0, minute), "received_ts": at(0, minute),
        "balance_kwh": None if balance is None else Decimal(balance)}
    reports = [report(5, 7), report(1, 9), report(8, None), report(2, 3, "unknown")]
    credits = spark.createDataFrame([(1, "S", at(0, 3), Decimal(100)), (2, "S", at(0, 6), Decimal(10))], CREDITS)
    results = []
    for split in ([reports], [reports[:1], reports[1:], reports[1:]]):
        job = PrepaidReportJob(TableStore(spark, str(tmp_path / str(len(split)))), meters, credits)
        for n, part in enumerate(split):
            job.run(table(spark, "device_reports", *part), min(n, 1))
        state = job.store.read("prepaid_meters").select("balance_kwh", F.unix_seconds("last_seen_at"))
        assert rows(state) == [(Decimal(17), int(at(0, 8).timestamp()))]
        assert [r.reason for r in job.store.read("refused_reports").collect()] == ["unknown_meter"]
        results.append(rows(job.readings()))
    assert results[0] == results[1] and len(results[0]) == 3


def test_refresh_replaces_only_its_window(spark, store):
    late = dt.timedelta(days=6)
    readings = with_event_date(table(
        spark, "readings", reading("A", at(0)), reading("A", at(0, 1), late), reading("A", at(5)),
        reading("A", at(5, 1), dt.timedelta(hours=20))))
    reports = table(spark, "device_reports")
    known = lambda t: readings.where(F.col("received_ts") <= F.lit(t))
    tables = RollupTables(store)
    tables.build(known(at(5, 5)), reports)
    counts = lambda: rows(store.read("rollup_15min").select(F.to_date("bucket"), "received_count"))
    before, after = dt.date(2026, 3, 1), dt.date(2026, 3, 6)
    assert counts() == [(before, 1), (after, 1)]
    for _ in range(2):
        tables.refresh(at(7), known(at(7)), reports)
        assert counts() == [(before, 1), (after, 2)]


def test_compaction_keeps_rows_and_rewrites_a_date_once(spark, store):
    old = [reading("A", at(0, n), energy=float(n)) for n in range(4)]
    for part in (old[:2], old[2:] + [reading("A", at(9))]):
        store.append(with_event_date(table(spark, "readings", *part)), "readings", ["meter_date"])
    before = rows(store.read("readings"))
    assert compact_readings(store, at(9)) == ["meter_date=2026-03-01"]
    assert rows(store.read("readings")) == before
    assert compact_readings(store, at(9)) == []


def test_regulator_history_from_daily_dar(spark):
    """A fails on both days before; B's mean reaches the threshold; C was silent a day ago."""
    day = dt.date(2026, 3, 8)
    dar = spark.createDataFrame(
        [(m, day - dt.timedelta(days=ago), Decimal(value)) for m, ago, value in [
            ("A", 0, 96), ("A", 1, 90), ("A", 2, 94), ("B", 0, 10), ("B", 1, 100), ("B", 7, 90), ("B", 8, 0),
            ("C", 2, 50)]], "meter_id string, day date, dar_pct decimal(5,2)")
    status = spark.createDataFrame([(m, "D") for m in "ABC"], "meter_id string, disco string")
    for count, expected in [(R.dar_compliant_count, 1), (R.two_day_noncompliance, 1), (R.seven_day_compliance, 1)]:
        assert count(status, dar, day).collect()[0][0] == expected, count.__name__
    row = R.disco_summary(status, dar, day).collect()[0]
    # Means over seven days: A 93.33, B 55, C 50.
    assert (row.compliant_pct_d1, row.two_day_nc, row.seven_day_ma) == (Decimal("33.3"), 0, Decimal("66.1"))


def test_purchases_are_added_once_with_new_ids(spark):
    ledger = table(spark, "credit_ledger", {
        "txn_id": 5, "meter_serial": "S", "amount_naira": Decimal(100), "kwh": Decimal(1), "token": "t",
        "status": "paid", "created_at": START})
    priced = spark.createDataFrame(
        [(1, "S", 7, Decimal(680), "paid", Decimal(10), "u", START), (2, "S", 7, None, "below_minimum", None, "v", START)],
        "request_id long, meter_serial string, customer_id long, amount_naira decimal(12,2), outcome string, "
        "kwh decimal(12,3), token string, requested_at timestamp")
    once = P.add_purchases(ledger, priced)
    assert [(r.txn_id, r.token) for r in once.orderBy("txn_id").collect()] == [(5, "t"), (6, "u")]
    assert P.add_purchases(once, priced).count() == 2


def test_balance_that_reports_and_credits_do_not_explain(spark):
    report = lambda serial, minute, energy, balance: {
        "meter_serial": serial, "ts": at(0, minute), "received_ts": at(1), "energy_kwh": energy and Decimal(energy),
        "balance_kwh": Decimal(balance)}
    readings = table(spark, "device_reports", report("S", 0, 100, 50), report("S", 9, 130, 45), report("S", 10, None, 1),
                     report("one", 0, 5, 5))
    credit = lambda minute, status="applied": {
        "txn_id": 1, "meter_serial": "S", "amount_naira": Decimal(1), "kwh": Decimal(20), "token": "t", "status": status,
        "created_at": START, "applied_at": minute if minute is None else at(0, minute)}
    ledger = table(spark, "credit_ledger", credit(0), credit(9), credit(10), credit(None), credit(5, "paid"))
    found = P.reconcile_balances(readings, ledger).select("meter_serial", "used_kwh", "credited_kwh", "unexplained_kwh")
    assert rows(found) == [("S", 30, 20, 5), ("one", 0, 0, 0)]


def test_prepaid_registry_stages_build_on_each_other(spark, store):
    """A serial that staff register is linked by a sign-up, and its report then counts."""
    change = lambda n, **fields: {"change_id": n, "changed_at": at(n), "meter_serial": "new"} | fields
    signup = lambda n, phone, serial: {"signup_id": n, "full_name": "N", "phone": phone, "meter_serial": serial,
                                       "signed_up_at": START}
    tables = {
        "prepaid_meters": table(spark, "prepaid_meters", {
            "meter_serial": "old", "customer_id": 90, "tariff_naira_kwh": Decimal(50), "balance_kwh": Decimal(1),
            "status": "active", "registered_at": START}),
        "prepaid_changes": table(spark, "prepaid_changes", change(1), change(2, new_status="suspended")),
        "portal_signups": table(spark, "portal_signups", signup(1, "1", "new"), signup(2, "2", "new"), signup(3, "1", "old"),
                                signup(4, "1", "gone")),
        "prepaid_customers": table(spark, "prepaid_customers", {
            "customer_id": 7, "full_name": "C", "phone": "9", "created_at": START}),
        "device_reports": table(spark, "device_reports", {
            "meter_serial": "new", "ts": at(3), "received_ts": at(3), "balance_kwh": Decimal(12)}),
        "credit_ledger": table(spark, "credit_ledger"), "token_attempts": table(spark, "token_attempts")}
    for _ in range(2):
        meters = update_prepaid_registry(store, tables)
        assert rows(meters.select("meter_serial", "customer_id", "balance_kwh", "tariff_naira_kwh")) == [
            ("new", 91, 12, 68), ("old", 90, 1, 50)]
        assert rows(store.read("prepaid_customers").select("customer_id", "phone")) == [(7, "9"), (91, "1")]
        assert rows(store.read("refused_signups").select("signup_id", "reason")) == [
            (2, "meter_linked"), (3, "meter_linked"), (4, "meter_not_found")]
        assert [r.change_id for r in store.read("refused_changes").collect()] == [2]


def test_counters_leave_out_topics_that_the_ingest_does_not_read(spark):
    topics = ["meters/A/data", "gw/C/data", "gw/C/A/data", "feedvendor/uplink", "gw/C/status", "gw/C/A/B/data",
              "meters/data", "gw/C/data\n"]
    df = spark.createDataFrame([(t,) for t in topics], "topic string")
    assert [r.topic for r in df.where(is_subscribed(F.col("topic"), "feedvendor/uplink")).collect()] == topics[:4]


def test_sign_ups_match_a_replay_in_order(spark):
    """Few meters and phones for many sign-ups, so that refusals free what others wait for."""
    rng = random.Random(3)
    meters = table(spark, "prepaid_meters", *[
        {"meter_serial": f"S{n}", "customer_id": 1 if n == 0 else None, "tariff_naira_kwh": Decimal(1),
         "balance_kwh": Decimal(0), "status": "active", "registered_at": START} for n in range(12)])
    customers = table(spark, "prepaid_customers", {"customer_id": 1, "full_name": "C", "phone": "p0", "created_at": START})
    signups = [(n, rng.choice(["N", "N", "N", "", None]), f"p{rng.randrange(9)}", f"S{rng.randrange(14)}")
               for n in range(60)]
    linked, phones, expected = {"S0"}, {"p0"}, []
    for n, name, phone, serial in signups:
        outcome = ("missing_field" if not name else "meter_not_found" if serial in ("S12", "S13")
                   else "meter_linked" if serial in linked else "phone_in_use" if phone in phones else "linked")
        if outcome == "linked":
            linked.add(serial)
            phones.add(phone)
        expected.append((n, outcome))
    batch = table(spark, "portal_signups", *[
        {"signup_id": n, "full_name": name, "phone": phone, "meter_serial": serial, "signed_up_at": START}
        for n, name, phone, serial in signups])
    outcomes, new = P.link_customers(batch, customers, meters)
    assert sorted(map(tuple, outcomes.select("signup_id", "outcome").collect())) == expected
    assert new.count() == len(linked) - 1


@pytest.mark.parametrize("at_once", [100_000, 3_000])
def test_a_chain_of_sign_ups_takes_few_rounds(spark, monkeypatch, at_once):
    """Each sign-up shares its phone with the one before and its meter with the one after, or the reverse."""
    n_signups, replays, replay = 10_000, [], P._accepted_in_order
    monkeypatch.setattr(P, "REPLAYED_AT_ONCE", at_once)
    monkeypatch.setattr(P, "_accepted_in_order", lambda *of: replays.append(of) or replay(*of))
    n = F.col("id").cast("int")
    signups = spark.range(n_signups).select(
        F.col("id").alias("signup_id"), F.lit("N").alias("full_name"), ((n + 1) / 2).cast("int").cast("string").alias("phone"),
        F.concat(F.lit("S"), (n / 2).cast("int")).alias("meter_serial"),
        *[F.lit(None).cast("string").alias(c) for c in ("email", "address", "disco")], F.lit(START).alias("signed_up_at"))
    meters = signups.select("meter_serial").distinct().withColumn("customer_id", F.lit(None).cast("long"))
    outcomes, _ = P.link_customers(signups, table(spark, "prepaid_customers"), meters)
    expected = [(i, "meter_linked" if i % 2 else "linked") for i in range(n_signups)]
    assert sorted(map(tuple, outcomes.select("signup_id", "outcome").collect())) == expected
    assert 1 <= len(replays) <= 6
