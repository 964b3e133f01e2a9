"""Plan checks: reports stay JVM-side and never pair rows without a key."""

import datetime as dt
import os

from feederlake.plans import queries as q

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_report_plans_have_no_pairing_or_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in ["regulator_summary", "disco_summary", "meter_health_daily", "missing_buckets", "reading_gaps",
                 "dar_matrix", "acknowledge_credits", "prepaid_balances"]:
        plan = getattr(q, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        for op in FORBIDDEN:
            assert op not in plan, f"{name}: {op}"


def test_a_day_report_reads_only_its_date(spark, data_dir):
    page = q.readings_page(spark, os.path.join(data_dir, "sf0.001"), day=dt.date(2026, 3, 4), meter_id="M")
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(meter_date" in plan and "2026-03-04" in plan
    assert "EqualTo(meter_id,M)" in plan


def test_a_later_session_reads_the_stored_readings(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    count = q.Inputs(spark, root).readings.count()
    shared = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    spark.sparkContext.setCheckpointDir(shared)  # gives this context a new folder, as a new session has
    monkeypatch.setattr(q.M, "normalize", None)
    assert q.Inputs(spark, root).readings.count() == count > 0
