"""Stored tables that grow with new message files equal those built from all files at once."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feederlake.operators import ingest as I
from feederlake.operators import rollups as RU
from feederlake.plans import growing
from feederlake.plans import queries as q
from feederlake.plans.growing import ReadingTables
from feederlake.plans.jobs import IngestJob
from feederlake.plans.store import TableStore
from feederlake.sources import messages as M
from feederlake.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 5, tzinfo=dt.UTC)


def message(seq, meter, minute, volts, gateway=None, received=None):
    """A made-up reading, as its meter would publish it."""
    at = START + dt.timedelta(minutes=minute)
    topic = f"gw/{gateway}/{meter}/data" if gateway else f"meters/{meter}/data"
    return (seq, topic, json.dumps({"timestamp": at.isoformat(), "voltage_l1": volts, "active_energy": seq}),
            received or at + dt.timedelta(seconds=seq))


FILES = [
    [message(5, "A", 0, 230), message(6, "A", 20, 231, "G1"), message(7, "B", 1500, 229)],
    # A late first arrival of A's first reading, a resend, a new meter and a new day.
    [message(1, "A", 0, 111, "G0"), message(8, "A", 20, 999), message(9, "C", 5, 240), message(10, "A", 3000, 228)],
    [message(11, "B", 1501, 230), (12, "meters/A/data", "{broken", START)],
]


def rows(df):
    return sorted(map(str, df.collect()))


def add_file(spark, folder, part):
    spark.createDataFrame(FILES[part], SCHEMAS["meter_messages"]).coalesce(1).write.mode("append") \
        .parquet(f"{folder}/meter_messages.parquet")


@pytest.fixture
def registry(spark, tmp_path):
    meter = {"meter_id": "A", "expected_interval_s": 60, "status": "active", "power_unit": "kW", "energy_unit": "kWh",
             "onboarded_at": START, "metadata": {}}
    schema = SCHEMAS["feeder_meters"]
    return spark.createDataFrame([tuple(meter.get(name) for name in schema.fieldNames())], schema)


def test_a_new_file_is_parsed_alone_and_reports_equal_a_full_build(spark, tmp_path, registry, monkeypatch):
    parsed = []
    normalize = M.normalize
    monkeypatch.setattr(growing.M, "normalize", lambda messages, *a: parsed.append(messages.count()) or normalize(messages, *a))
    grown, whole = str(tmp_path / "grown"), str(tmp_path / "whole")
    for folder in (grown, whole):
        registry.write.parquet(f"{folder}/feeder_meters.parquet")
    reports = [q.rollup_15min, q.rollup_daily, q.dar_daily, q.meter_status, q.auto_register_meters, q.tag_controllers]
    for part in range(3):
        add_file(spark, grown, part)
        for report in reports:
            report(spark, grown).collect()
    assert parsed == [3, 4, 2]
    for part in (2, 0, 1):
        add_file(spark, whole, part)
    for report in reports:
        assert rows(report(spark, grown)) == rows(report(spark, whole)), report.__name__
    assert parsed == [3, 4, 2, 9]


def test_only_touched_dates_are_computed_again(spark, tmp_path):
    tables = ReadingTables(TableStore(spark, str(tmp_path)))
    computed = []

    def build(days):
        computed.append(days)
        return tables.readings(days).groupBy("meter_date").count()

    for part, expected in enumerate([["2026-03-05", "2026-03-06"], ["2026-03-05", "2026-03-07"], ["2026-03-06"]]):
        tables.add(spark.createDataFrame(FILES[part], SCHEMAS["meter_messages"]), f"{part}")
        tables.by_date("counts", "meter_date", build)
        assert [days for days in computed if days] == [expected]
        computed.clear()
    assert rows(ReadingTables(tables.store).resume().by_date("counts", "meter_date", build)) == [
        f"Row(meter_date=datetime.date(2026, 3, {day}), count={n})" for day, n in ((5, 3), (6, 2), (7, 1))]


def test_ingest_gives_the_same_readings_in_any_order_of_batches(spark, tmp_path, registry):
    every = spark.createDataFrame(sum(FILES, []), SCHEMAS["meter_messages"])
    expected = rows(I.with_event_date(I.first_arrivals(M.normalize(every))))
    for order in ((0, 1, 2), (2, 1, 0, 1)):
        job = IngestJob(TableStore(spark, str(tmp_path / f"store{len(order)}")))
        inserted = []
        for part in order:
            stats = job.run(spark.createDataFrame(FILES[part], SCHEMAS["meter_messages"]), registry)
            inserted.append(stats.first().inserted)
        assert rows(job.readings()) == expected
        assert sum(inserted) == len(expected) == 6
        assert [row.seq for row in job.dead_letters().collect()] == [12]


def test_log_of_changed_buckets(spark, tmp_path):
    tables = ReadingTables(TableStore(spark, str(tmp_path)))
    batch = lambda part: spark.createDataFrame(FILES[part], SCHEMAS["meter_messages"])
    tables.add(batch(0), "0")
    tables.add(batch(1), "1")
    log = tables.add_and_log(batch(2), "2").select("meter_id", "previous_count", "received_count", "avg_voltage_l1")
    assert rows(log) == ["Row(meter_id='B', previous_count=1, received_count=2, avg_voltage_l1=229.5)"]
    assert tables.add_and_log(batch(2), "2").where(F.col("received_count") > F.col("previous_count")).count() == 0
    assert rows(tables.rollups().drop("bucket_date")) == rows(RU.rollups_15min(tables.readings()))
