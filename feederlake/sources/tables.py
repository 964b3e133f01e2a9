"""Explicit schemas of the raw input tables and a loader that uses them.

Tables are read with the schema given here (no inference), so a changed file
fails early and the scan only materialises the columns a plan selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType, DoubleType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampType,
)

from ..config import configure

S, L, I, D, T = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType()
META = MapType(StringType(), StringType())


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in cols])


REGISTRY_FIELDS = [
    ("feeder_name", S, True), ("business_unit", S, True), ("location", S, True),
    ("latitude", D, True), ("longitude", D, True), ("controller_id", S, True),
    ("disco", S, True), ("station", S, True), ("mother_feeder", S, True),
    ("category", S, True), ("state", S, True), ("voltage_class", S, True),
    ("nominal_voltage", DecimalType(12, 3), True), ("onboarded_by", S, True),
    ("cert_serial", S, True),
]

SCHEMAS: dict[str, StructType] = {
    "meter_messages": _schema(("seq", L, False), ("topic", S, False), ("payload", S, False),
                              ("received_ts", T, False)),
    "feeder_meters": _schema(
        ("meter_id", S, False), *REGISTRY_FIELDS,
        ("expected_interval_s", I, False), ("status", S, False), ("power_unit", S, False),
        ("energy_unit", S, False), ("onboarded_at", T, False), ("cert_expires_at", T, True),
        ("metadata", META, False)),
    "meter_changes": _schema(
        ("change_id", L, False), ("changed_at", T, False), ("action", S, False),
        ("meter_id", S, False), *REGISTRY_FIELDS, ("expected_interval_s", I, True),
        ("metadata", META, True), ("new_status", S, True)),
    "broker_hooks": _schema(("event", S, True), ("clientid", S, True), ("reason", S, True),
                            ("node", S, True), ("received_ts", T, False)),
    "prepaid_customers": _schema(("customer_id", L, False), ("full_name", S, False),
                                 ("phone", S, False), ("email", S, True), ("address", S, True),
                                 ("disco", S, True), ("created_at", T, False)),
    "prepaid_meters": _schema(("meter_serial", S, False), ("customer_id", L, True),
                              ("tariff_naira_kwh", DecimalType(10, 2), False),
                              ("balance_kwh", DecimalType(12, 3), False), ("status", S, False),
                              ("last_seen_at", T, True), ("registered_at", T, False)),
    "device_reports": _schema(("meter_serial", S, False), ("ts", T, True), ("received_ts", T, False),
                              ("energy_kwh", DecimalType(14, 3), True), ("power_w", D, True),
                              ("voltage", D, True), ("balance_kwh", DecimalType(12, 3), True)),
    "credit_ledger": _schema(("txn_id", L, False), ("meter_serial", S, False),
                             ("customer_id", L, True), ("amount_naira", DecimalType(12, 2), False),
                             ("kwh", DecimalType(12, 3), False), ("token", S, False),
                             ("status", S, False), ("provider", S, True), ("provider_ref", S, True),
                             ("created_at", T, False), ("applied_at", T, True)),
    "purchase_requests": _schema(("request_id", L, False), ("customer_id", L, False),
                                 ("meter_serial", S, False), ("amount_naira", DecimalType(12, 2), True),
                                 ("token", S, False), ("requested_at", T, False)),
    "token_attempts": _schema(("attempt_id", L, False), ("kind", S, False), ("customer_id", L, True),
                              ("meter_serial", S, False), ("token_text", S, True), ("txn_id", L, True),
                              ("attempted_at", T, False)),
    "prepaid_changes": _schema(("change_id", L, False), ("meter_serial", S, False),
                               ("tariff_naira_kwh", DecimalType(10, 2), True), ("new_status", S, True),
                               ("changed_at", T, False)),
    "portal_signups": _schema(("signup_id", L, False), ("full_name", S, True), ("phone", S, True),
                              ("email", S, True), ("address", S, True), ("disco", S, True),
                              ("meter_serial", S, True), ("signed_up_at", T, False)),
}

# Canonical readings table (one row per meter and device time).
READINGS = _schema(
    ("meter_id", S, False), ("meter_ts", T, False), ("received_ts", T, False), ("controller_id", S, True),
    ("voltage_l1", D, True), ("voltage_l2", D, True), ("voltage_l3", D, True),
    ("current_l1", D, True), ("current_l2", D, True), ("current_l3", D, True),
    ("frequency", D, True), ("power_factor", D, True), ("active_power", D, True),
    ("reactive_power", D, True), ("apparent_power", D, True), ("active_energy", D, True),
    ("reactive_energy", D, True), ("apparent_energy", D, True), ("status", I, True),
    ("exti_trigger", I, True), ("payver", I, True),
)
READING_COLUMNS = [f.name for f in READINGS.fields]
MEASURES = READING_COLUMNS[4:]


def table_path(root: str, name: str) -> str:
    """Location of a raw table under a data folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def input_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of a table's files, through the Hadoop FileSystem API."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found
            if not f.getPath().getName().startswith(("_", "."))]


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    configure(spark)
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
