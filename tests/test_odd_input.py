"""Odd input that once went wrong: text after a JSON document, null tokens, intervals of zero."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feederlake.functions.numeric import plain_number
from feederlake.operators import monitoring as MON
from feederlake.operators import prepaid as P
from feederlake.sources import messages as M
from feederlake.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)


def rejected(spark, topic, payload):
    message = spark.createDataFrame([(1, topic, payload, START)], SCHEMAS["meter_messages"])
    return [(row.entry, row.reason, row.excerpt) for row in M.dead_letters(message).collect()]


@pytest.mark.parametrize("payload", ['{"voltage_l1":1}{"x":2}', '{"voltage_l1":1} junk}', '{"voltage_l1":1}],[{"x":2}',
                                     '{"voltage_l1":1},{"x":2}', ""])
def test_text_after_a_document_is_bad_json(spark, payload):
    assert rejected(spark, "meters/M1/data", payload) == [(-1, "bad_json", payload)]


def test_rejected_batch_entries_are_quoted_as_sent(spark):
    lost = '{ "voltage_l1": 1.50,\t"a": [1, "]"] }'
    good = json.dumps({"DevEUI": "M1", "voltage_l1": 1})
    for payload in (f' [{good} , {lost}]\n', f'{{"data": [], "meters" : [{good},{lost} ], "x": null}}'):
        assert rejected(spark, "gw/G1/data", payload) == [(1, "entry_missing_id", lost)]


def test_element_text_takes_the_last_of_repeated_keys():
    assert M.element_text('{"data":[1],"data":[ 2.0 , 3e1 ]}', "data", 1) == "3e1"


def test_a_missing_token_is_malformed(spark):
    meters = spark.createDataFrame([("S", 7, Decimal(68), Decimal(0), "active", None, START)], SCHEMAS["prepaid_meters"])
    attempts = spark.createDataFrame([(1, "redeem", 7, "S", None, None, START)], SCHEMAS["token_attempts"])
    ledger = spark.createDataFrame([], SCHEMAS["credit_ledger"])
    assert [row.outcome for row in P.credit_attempts(attempts, ledger, meters).collect()] == ["malformed"]


def test_a_new_serial_is_registered_at_its_first_change(spark):
    day = dt.timedelta(days=1)
    changes = spark.createDataFrame([(1, "new", None, None, START + day), (2, "new", None, None, START)],
                                    SCHEMAS["prepaid_changes"])
    merged = P.merge_prepaid_meters(spark.createDataFrame([], SCHEMAS["prepaid_meters"]), changes)
    assert merged.select(F.unix_seconds("registered_at")).first()[0] == (START + day).timestamp()


def test_an_interval_of_zero_has_no_rate_and_spares_the_others(spark):
    registry = spark.createDataFrame([("A", "a", 0, "active"), ("B", "b", 900, "active")],
                                     "meter_id string, feeder_name string, expected_interval_s int, status string")
    rollup = spark.createDataFrame([(m, START, 96, 0, 1.0) for m in "AB"],
                                   "meter_id string, bucket timestamp, received_count long, buffered_count long, avg_latency_s double")
    assert {row.meter_id: row.dar_pct for row in MON.dar_daily(rollup, registry).collect()} == {"A": None, "B": Decimal(100)}


def test_large_numbers_are_written_without_an_exponent(spark):
    values = [12500000.0, 10000000.0, 1234567890.125, 230.5, 0.0001, None]
    found = spark.createDataFrame([(v,) for v in values], "x double").select(plain_number("x").alias("t")).collect()
    assert [row.t for row in found] == ["12500000.0", "10000000.0", "1234567890.125", "230.5", "0.0001", None]
