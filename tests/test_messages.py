"""Routing, classification and normalisation of hand-built messages.

The payloads are made up for the tests; they follow the three vendor formats."""

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from feederlake.functions import variant as V
from feederlake.operators import ingest as I
from feederlake.sources import messages as M

ARRIVAL = dt.datetime(2024, 1, 1, 10, 0, 5, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    data = [(i + 1, t, p, ARRIVAL) for i, (t, p) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, topic string, payload string, received_ts timestamp")


CASES = [
    ("meters/M1/data", '{"timestamp":"2024-01-01T10:00:00Z","voltage_l1":"231.5","current_l1":"","Payver":2}'),
    ("gw/G1/data", '{"DevEUI":"M2","time":"2024-01-01T11:00:00+01:00","data":{"V_L12":410,"EXTI_Trigger":" true "}}'),
    ("gw/G1/M3/data", '{"ts":1704103200,"params":{"Active Power kW1":10.5,"Active Power kW3":4.25,'
                      '"True Power Factor PH1":0.9,"True Power Factor PH2":0.8}}'),
    ("gw/G2/data", '{"ts":5,"data":{"Current1":3}}'),
    ("gw/G1/data", '{"ts":1704103200000,"meters":[{"id":"M4","data":{"Current1":1}},'
                   '{"serial":"M5","voltage_l1":230},{"voltage_l1":1}]}'),
    ("feedvendor/uplink", '{"data":{"A_L1":2}}'),
    ("meters/M6/data", '{"data":{}}'),
    ("meters/M7/data", '{"hello":1}'),
    ("meters/M8/data", '{oops'),
    ("$SYS/brokers/x/uptime", '{"uptime_s": 1}'),
]


def test_formats_and_rejections(spark):
    n = M.normalize(_messages(spark, CASES)).collect()
    by = {(r.seq, r.entry): r for r in n}
    assert by[(1, 0)].format == "A" and by[(1, 0)].voltage_l1 == 231.5 and by[(1, 0)].current_l1 is None
    assert by[(1, 0)].payver == 2 and by[(1, 0)].meter_ts == dt.datetime(2024, 1, 1, 10, 0)
    assert by[(2, 0)].format == "B" and by[(2, 0)].meter_id == "M2" and by[(2, 0)].controller_id == "G1"
    assert by[(2, 0)].exti_trigger == 1 and by[(2, 0)].meter_ts == dt.datetime(2024, 1, 1, 10, 0)
    c = by[(3, 0)]
    assert c.format == "C" and c.meter_id == "M3" and c.active_power == 14.75 and c.power_factor == 0.85
    assert c.meter_ts == dt.datetime(2024, 1, 1, 10, 0)
    bad_clock = by[(4, 0)]
    assert bad_clock.meter_id == "G2" and bad_clock.meter_ts == dt.datetime(2024, 1, 1, 10, 0, 5)
    assert by[(5, 0)].meter_id == "M4" and by[(5, 0)].meter_ts == dt.datetime(2024, 1, 1, 10, 0)
    assert by[(5, 1)].meter_id == "M5" and by[(5, 1)].meter_ts == dt.datetime(2024, 1, 1, 10, 0, 5)
    assert by[(5, 2)].reason == "entry_missing_id"
    assert by[(6, -1)].reason == "missing_devEUI"
    empty = by[(7, 0)]
    assert empty.format == "B" and empty.reason is None and empty.voltage_l1 is None
    assert by[(8, 0)].reason == "unknown_shape"
    assert by[(9, -1)].reason == "bad_json"
    assert not any(r.seq == 10 for r in n), "other topics are ignored"


def test_dead_letter_excerpt_of_batch_entry_keeps_text(spark):
    dead = {(r.seq, r.entry): r for r in M.dead_letters(_messages(spark, CASES)).collect()}
    assert dead[(5, 2)].excerpt == '{"voltage_l1":1}'
    assert dead[(9, -1)].excerpt == "{oops"
    assert set(r.reason for r in dead.values()) == {"entry_missing_id", "missing_devEUI", "unknown_shape", "bad_json"}


def test_number_and_flag_rules(spark):
    rows = [("meters/M1/data", '{"timestamp":"2024-01-01T10:00:00Z","voltage_l1":%s,"exti_trigger":%s}' % (v, f))
            for v, f in [('" 12 "', '"TRUE"'), ('"0x10"', '"1"'), ('"NaN"', "1"), ("true", "true"), ('""', "0"),
                         ('"Infinity"', "null"), ("1e400", '" true "'), ("-2.5", "false")]]
    got = [(r.voltage_l1, r.exti_trigger) for r in
           M.normalize(_messages(spark, rows)).orderBy("seq").collect()]
    assert got == [(12.0, 1), (None, 0), (None, 1), (1.0, 1), (None, 0), (None, 0), (None, 1), (-2.5, 0)]


def test_bad_values_are_dead_letters(spark):
    rows = [("meters/M1/data", '{"timestamp":"not a time","voltage_l1":1}'),
            ("meters/M1/data", '{"timestamp":"2024-01-01T10:00:00Z","status":1.5}'),
            ("meters/M1/data", '{"timestamp":"2024-01-01T10:00:00Z","status":"2","payver":"3"}')]
    got = [(r.reason, r.status) for r in M.normalize(_messages(spark, rows)).orderBy("seq").collect()]
    assert got == [("bad_value", None), ("bad_value", None), (None, 2)]


def test_first_arrival_wins_however_late(spark):
    rows = [("meters/M1/data", '{"timestamp":"2024-01-01T10:00:00Z","voltage_l1":1}'),
            ("meters/M1/data", '{"timestamp":"2024-01-01T10:00:00Z","voltage_l1":2}'),
            ("meters/m1/data", '{"timestamp":"2024-01-01T10:00:00Z","voltage_l1":3}')]
    r = I.first_arrivals(M.normalize(_messages(spark, rows))).orderBy("meter_id").collect()
    assert [(x.meter_id, x.voltage_l1) for x in r] == [("M1", 1.0), ("m1", 3.0)]


def test_the_members_of_an_object_are_read_together(spark):
    """Reading each of the many keys on its own took most of the time of the ingest."""
    setting = "spark.sql.debug.maxToStringFields"
    spark.conf.set(setting, "10000")
    plan = M.normalize_flat(_messages(spark, CASES))._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset(setting)
    assert 0 < plan.count("variant_get(") < 150


def test_live_feed_keeps_resends(spark):
    rows = [("meters/M1/data", '{"timestamp":"2024-01-01T10:00:00Z","voltage_l1":1}'),
            ("meters/M1/data", '{"timestamp":"2024-01-01T10:00:00Z","voltage_l1":2}')]
    env = M.live_envelopes(M.normalize(_messages(spark, rows))).collect()
    assert len(env) == 2 and all(e.type == "reading" for e in env)
    assert '"voltage_l1":2.0' in env[1].data


def test_numbers_follow_the_number_rule(spark):
    body = '{"a":1.5,"b":" 2e1 ","c":true,"d":"true","e":null,"f":"NaN","g":{"a":1},"h":false,"A":7}'
    v, keys = F.parse_json(F.col("body")), F.array(*map(F.lit, "abcdefghAx"))
    rows = spark.createDataFrame([(body,), ("[1]",)], "body string").select(V.numbers(v, keys).alias("n")).collect()
    assert rows[0].n == [1.5, 20.0, 1.0, None, None, None, None, 0.0, 7.0, None]
    assert not any(rows[1].n or [])


def test_generated_methods_are_short_enough_to_be_compiled(spark):
    shown = io.StringIO()
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows its code only once it has run
    try:
        with contextlib.redirect_stdout(shown):
            M.normalize(_messages(spark, CASES)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer ones


def test_the_data_of_a_message_is_not_copied_to_find_its_envelope(spark):
    plan = M.parse(_messages(spark, CASES))._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(ts,VariantType" in plan and "StructField(data,VariantType" not in plan


def test_messages_of_one_row_group_are_parsed_by_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        entries = M.normalize(_messages(spark, CASES * 20).coalesce(1))
        assert entries.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_every_core_gets_several_tasks_of_the_parse(spark):
    entries = M.normalize(_messages(spark, CASES * 20).coalesce(1))
    assert entries.select(F.spark_partition_id()).distinct().count() > 2 * spark.sparkContext.defaultParallelism
