"""Streams over several files and batches give what the batch operators give."""

import datetime as dt
import json

from pyspark.sql import functions as F
from feederlake.operators.ingest import with_event_date
from feederlake.operators.monitoring import day_start
from feederlake.plans.jobs import IngestJob
from feederlake.plans.store import TableStore
from feederlake.sources.tables import READINGS, SCHEMAS

START = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)


def readings(spark):
    """Made-up readings of eight days, some of them held back for two or five days."""
    rows = spark.range(800).select(
        F.concat(F.lit("m"), F.col("id") % 5).alias("meter_id"),
        F.timestamp_seconds(F.lit(int(START.timestamp())) + F.col("id") * 860).alias("meter_ts"), "id",
        (F.col("id") % 4 * 100).cast("double").alias("voltage_l1"), F.col("id").cast("double").alias("active_energy"))
    delay = F.when(F.col("id") % 7 == 0, 2 * 86400).when(F.col("id") % 11 == 0, 5 * 86400).otherwise(1)
    rows = rows.withColumn("received_ts", F.timestamp_seconds(F.unix_seconds("meter_ts") + delay))
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in READINGS.fields])


def message(seq, payload):
    return (seq, "meters/M1/data", payload, START + dt.timedelta(hours=seq))


def test_ingest_survives_a_first_batch_of_rejects_and_a_lost_registry_write(spark, tmp_path):
    batch = lambda *rows: spark.createDataFrame(rows, SCHEMAS["meter_messages"])
    good = json.dumps({"timestamp": "2026-03-01T00:00:00Z", "voltage_l1": 230}) + "\n"
    loose = json.dumps({"timestamp": "2024", "voltage_l1": 230})
    job = IngestJob(TableStore(spark, str(tmp_path / "store")))
    registry = spark.read.schema(SCHEMAS["feeder_meters"]).parquet(_empty(spark, tmp_path))
    job.run(batch(message(1, "{broken"), message(2, loose)), registry)
    assert job.readings().count() == 0
    job.run(batch(message(3, good)))
    job.store.write_snapshot(registry, "registry")  # as if the run had ended before it wrote the registry
    job.run(batch(message(3, good)))
    assert job.readings().count() == 1
    assert [r.meter_id for r in job.registry().collect()] == ["M1"]


def test_ingest_of_a_batch_leaves_earlier_batches_as_they_are(spark, tmp_path):
    """Made-up messages of one day in three batches, of which the last holds a resend."""
    sent = [message(seq, json.dumps({"timestamp": f"2026-03-01T0{hour}:00:00Z", "voltage_l1": seq}))
            for seq, hour in ((1, 1), (2, 2), (3, 1), (4, 3))]
    job = IngestJob(TableStore(spark, str(tmp_path / "store")))
    counts = [job.run(spark.createDataFrame(batch, SCHEMAS["meter_messages"])).first().inserted
              for batch in (sent[:1], sent[1:2], sent[2:])]
    assert counts == [1, 1, 1]
    assert len(job.store.parts("readings")) == 3, "readings are merged when they are read, not once per batch"
    assert sorted(row.voltage_l1 for row in job.readings().collect()) == [1.0, 2.0, 4.0]


def _empty(spark, tmp_path):
    path = str(tmp_path / "registry")
    spark.createDataFrame([], SCHEMAS["feeder_meters"]).write.parquet(path)
    return path


def test_day_bounds_are_utc():
    assert day_start(dt.date(2026, 3, 1)) == START
