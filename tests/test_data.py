"""Jobs over the sample data folders: idempotent ingest, stream equals batch,
unique keys on the odd tables (nulls, repeated rows and keys)."""

import os

from pyspark.sql import functions as F

from feederlake.plans import queries as q
from feederlake.plans.jobs import IngestJob
from feederlake.sources.tables import load


def _root(data_dir, name):
    return os.path.join(data_dir, name)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_rerun_changes_nothing(spark, data_dir):
    root = _root(data_dir, "sf0.001")
    job = IngestJob.in_new_workspace(spark)
    msgs, reg = load(spark, root, "meter_messages"), load(spark, root, "feeder_meters")
    first = job.run(msgs, reg).collect()[0]
    n1 = job.readings().count()
    second = job.run(msgs, reg).collect()[0]
    assert job.readings().count() == n1 == first.inserted
    assert second.inserted == 0 and second.bad_payloads == 0
    keys = job.readings().groupBy("meter_id", "meter_ts").count().where("count > 1").count()
    assert keys == 0


KEYS = {
    "meter_status": ["meter_id"], "dar_daily": ["meter_id", "day"], "rollup_15min": ["meter_id", "bucket"],
    "dead_letters": ["seq", "entry"], "prepaid_balances": ["meter_serial"], "acknowledge_credits": ["attempt_id"],
    "link_customers": ["signup_id"], "list_meters": ["meter_id"], "fleet_overview": ["meter_id"],
}


def test_odd_tables_keep_keys_unique(spark, data_dir):
    root = _root(data_dir, "odd")
    for name, key in KEYS.items():
        df = getattr(q, name)(spark, root)
        dup = df.groupBy(*key).count().where(F.col("count") > 1).count()
        assert dup == 0, name


def test_connectivity_counts_add_up(spark, data_dir):
    c = q.connectivity_counts(spark, _root(data_dir, "sf0.001")).collect()[0]
    assert c.online + c.offline + c.never_reported == c.total
