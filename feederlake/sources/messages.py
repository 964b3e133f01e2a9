"""Inbound meter messages: routing, payload classification and normalisation.

A message is (seq, topic, payload, received_ts).  Its topic names the meter and
the gateway (controller) that published it:

* ``meters/<meter>/data``            one reading, no gateway;
* ``gw/<controller>/<meter>/<x>``    one reading through a gateway;
* ``gw/<controller>/<x>``            a batch (a bare array, or an array under
                                     ``meters``, ``params`` or ``data``), or one
                                     reading whose meter is named in the body,
                                     else the gateway itself;
* the vendor topic (``feedvendor/uplink`` by default): one reading, meter and
  gateway both named by ``DevEUI``.

Other topics (broker status and the like) are ignored.  Each routed entry is then
classified as one of three payload formats and mapped to the canonical reading
columns:

* A, flat: ``timestamp``, ``voltage_l1`` ... at top level;
* B, nested: vendor keys (``V_L12``, ``A_L1``, ``Active_energy_Tot`` ...) under ``data``;
* C, per-phase: ``Voltage V12``, ``Current1``, ``Active Power kW1``,
  ``True Power Factor PH1`` ... under ``data`` with an epoch ``ts``.

The payload is parsed once per message into a VARIANT and every later step
reads typed paths from it, so the whole pipeline is a handful of narrow
projections and one ``posexplode``.  The only shuffle comes first and deals the
messages out evenly, however few row groups hold them.  Rejected messages and
entries keep a ``reason`` and become dead letters; only these are quoted by a Python
helper, since the parsed form has lost how a value was written.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import variant as V
from ..sources.tables import MEASURES

VENDOR_TOPIC = "feedvendor/uplink"
EXCERPT_CHARS = 4000

# Meter-id keys in order of preference (the first non-empty one names the meter).
BATCH_ID_KEYS = ["DevEUI", "device_id", "deviceId", "meter_id", "meterId", "id", "serial"]
# Keys whose presence under ``data`` marks the per-phase format C.
PER_PHASE_MARKERS = ["Current1", "Active Power kW1", "Voltage V23", "True Power Factor PH1"]
# Clock guard of format C: epochs below 1e12 are seconds; times before
# 2020-01-01T00:00Z or more than one day after arrival are replaced by arrival.
EPOCH_SECONDS_BELOW = 1e12
# Spark also casts "2024" and "T10:00"; a device time needs a full date.
FULL_TIME = r"^\d{4}-\d{1,2}-\d{1,2}([T ]|$)"
EARLIEST_PLAUSIBLE_MS = 1577836800000
MAX_CLOCK_LEAD_MS = 86400000

# Field map of the nested format B: canonical column -> key under ``data``.
NESTED_KEYS = {
    "voltage_l1": "V_L12", "voltage_l2": "V_L23", "voltage_l3": "V_L31",
    "current_l1": "A_L1", "current_l2": "A_L2", "current_l3": "A_L3",
    "frequency": "Frequency_Avg", "power_factor": "Power_Factor_Avg",
    "active_power": "Active_Power_Inst", "reactive_power": "Reactive_Power_Inst",
    "apparent_power": "Apparent_Power_Inst", "active_energy": "Active_energy_Tot",
    "reactive_energy": "Reactive_energy_Tot", "apparent_energy": "Apparent_Energy_Tot",
    "status": "Status",
}
# Field map of the per-phase format C: canonical column -> keys tried in order.
PER_PHASE_KEYS = {
    "voltage_l1": ["Voltage V12"], "voltage_l2": ["Voltage V23"], "voltage_l3": ["Voltage V31"],
    "current_l1": ["Current1"], "current_l2": ["Current2"], "current_l3": ["Current3"],
    "frequency": ["Frequency", "FREQUENCY", "Frequency Hz"],
    "reactive_power": ["Reactive Power kVAr"], "apparent_power": ["Apparent Power kVA"],
    "active_energy": ["Active Energy kWh", "Energy kWh"],
    "reactive_energy": ["Reactive Energy kVArh"], "apparent_energy": ["Apparent Energy kVAh"],
    "status": ["Status"],
}
PHASE_POWER_KEYS = ["Active Power kW1", "Active Power kW2", "Active Power kW3"]
PHASE_PF_KEYS = ["True Power Factor PH1", "True Power Factor PH2", "True Power Factor PH3"]

DOUBLE_MEASURES = [m for m in MEASURES if m not in ("status", "exti_trigger", "payver")]

# The members that are read of a message's body, of an entry and of its data object.
_BATCH_KEYS = ["meters", "params", "data"]
_ENVELOPE_KEYS = ["ts", "time", "DevEUI"]
_ENTRY_KEYS = [*BATCH_ID_KEYS, "ts", "time", "timestamp", "data", "params", "payload", "voltage_l1", "active_power",
               "EXTI_Trigger", "exti_trigger", "Payver", "payver"]
_DATA_KEYS = [*PER_PHASE_MARKERS, "ts", "time", "timestamp", "EXTI_Trigger", "Payver"]
_PHASE_KEYS = [*[key for keys in PER_PHASE_KEYS.values() for key in keys], *PHASE_POWER_KEYS, *PHASE_PF_KEYS, "Active Power kW"]


# --------------------------------------------------------------------------- routing
def _add(df: DataFrame, *cols: Column) -> DataFrame:
    return df.select("*", *cols)


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from inlining this plan's computed columns into later
    filters and projections.

    Filters on derived columns (``reason``, ``format``) would otherwise be pushed
    down by substituting each column with its full definition, which repeats the
    payload decoding many times over.  Rows pass through a one-element ``inline``
    (a generator), which filters cannot cross; the cost is one small array per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _parse_tasks(spark: SparkSession) -> int:
    """Several tasks per core, so that no core idles long at the end.  Left to itself, Spark joins
    the partitions by their bytes, which are few for the work, into hardly more than one per core."""
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def parse(messages: DataFrame, vendor_topic: str = VENDOR_TOPIC) -> DataFrame:
    """Message level: topic shape, parsed body, batch array and message-level rejection."""
    parts = F.split(F.col("topic"), "/", -1)
    n = F.size(parts)
    head = F.get(parts, 0)
    route = (
        F.when(F.col("topic") == vendor_topic, "vendor")
        .when((head == "meters") & (n == 3), "meter")
        .when((head == "gw") & (n == 4), "gw_meter")
        .when((head == "gw") & (n == 3), "gw")
    )
    m = (messages.select("seq", "topic", "payload", "received_ts", route.alias("route"), parts.alias("parts"))
         .where(F.col("route").isNotNull())
         # Parsing takes far longer than reading, and one task reads a whole row group.
         # Ranges keep the tasks, and so their rows, in order of arrival.
         .repartitionByRange(_parse_tasks(messages.sparkSession), "seq"))
    # The JSON parser tolerates text after a complete document.  Between brackets and before
    # another element, the payload must be exactly one document.
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("\n,0]")))
    m = _add(m, V.as_array(framed).alias("framed"))
    m = _add(m, F.when(F.size("framed") == 2, F.get("framed", F.lit(0))).alias("body")).drop("framed")
    in_gw = F.col("route") == "gw"
    # Members are copied out of the body, so only those that a route reads are asked for.
    enveloped = F.when(in_gw | (F.col("route") == "vendor"), F.col("body"))
    holders = [None, *_BATCH_KEYS]
    m = _add(m, V.members(enveloped, _ENVELOPE_KEYS).alias("env"),
             *[F.when(in_gw, V.as_array(F.col("body"), key)).alias(f"arr{i}") for i, key in enumerate(holders)])
    arrays = [F.col(f"arr{i}") for i in range(len(holders))]
    batch_src = F.coalesce(*[F.when(a.isNotNull(), i) for i, a in enumerate(arrays)])
    env_ts = F.when(in_gw, V.first_given(V.member(F.col("env"), "ts"), V.member(F.col("env"), "time")))
    reason = (F.when(F.col("body").isNull(), "bad_json")
              .when((F.col("route") == "vendor") & ~V.truthy(V.member(F.col("env"), "DevEUI")), "missing_devEUI"))
    return m.select("seq", "topic", "payload", "received_ts", "route", "parts", "body", batch_src.alias("batch_src"),
                    env_ts.alias("env_ts"), reason.alias("msg_reason"), F.coalesce(*arrays).alias("batch"))


def _entries(messages: DataFrame, vendor_topic: str) -> DataFrame:
    """One row per routed entry (and one row with entry -1 per rejected message).

    Columns: seq, entry, topic, payload, received_ts, route, is_batch, batch_src,
    meter_id, controller_id, b (the entry's object), e (its members that any format
    uses), top_ts (the entry's own ``ts``, or for a batch entry without a time of its
    own the envelope's), d (its data object) and reason.
    """
    p = parse(messages, vendor_topic)
    null_variant = F.lit(None).cast("variant")
    elements = (
        F.when(F.col("msg_reason").isNotNull(), F.array(null_variant))
        .when(F.col("batch").isNotNull(), F.col("batch"))
        .otherwise(F.array(F.col("body")))
    )
    x = p.select("seq", "topic", "payload", "received_ts", "route", "parts", "batch_src",
                 "env_ts", "msg_reason", F.col("batch").isNotNull().alias("is_batch"),
                 F.posexplode(elements).alias("pos", "b"))
    x = _add(x, V.members(F.col("b"), _ENTRY_KEYS).alias("e"))
    e, parts, route = F.col("e"), F.col("parts"), F.col("route")
    data = V.member(e, "data")
    x = _add(x, F.when(route.isin("gw", "vendor"), V.given_text(V.member(e, BATCH_ID_KEYS[0]))).alias("dev"))
    inner = F.when(~F.col("is_batch"), V.given_text(V.get(data, "DevEUI")))
    named = F.coalesce(F.col("dev"), inner, *[V.given_text(V.member(e, key)) for key in BATCH_ID_KEYS[1:]],
                       F.when(~F.col("is_batch"), F.get(parts, 1)))
    meter_id = (
        F.when(route == "meter", F.get(parts, 1))
        .when(route == "gw_meter", F.get(parts, 2))
        .when(route == "vendor", F.col("dev"))
        .otherwise(named)
    )
    ok = F.col("msg_reason").isNull()
    controller_id = F.when(ok, F.when(route.isin("gw", "gw_meter"), F.get(parts, 1))
                           .when(route == "vendor", F.col("dev")))
    times = [*[V.member(e, key) for key in ("ts", "time", "timestamp")], V.get(data, "ts"), V.get(data, "timestamp")]
    own_time = reduce(or_, [V.truthy(t) for t in times])
    top_ts = F.when(F.col("is_batch") & ~own_time, F.col("env_ts")).otherwise(V.member(e, "ts"))
    d = (
        F.when(V.is_container(data), data)
        .when(V.truthy(data), data)
        .when(V.is_object(V.member(e, "params")), V.member(e, "params"))
        .when(V.is_container(V.member(e, "payload")), V.member(e, "payload"))
        .otherwise(data)
    )
    x = x.select(
        "seq", F.when(ok, F.col("pos")).otherwise(F.lit(-1)).alias("entry"), "topic", "payload",
        "received_ts", "route", "is_batch", "batch_src", "b", "e",
        F.when(ok, meter_id).alias("meter_id"), controller_id.alias("controller_id"),
        top_ts.alias("top_ts"), d.alias("d"), "msg_reason")
    reason = F.coalesce(F.col("msg_reason"),
                        F.when(F.col("is_batch") & F.col("meter_id").isNull(), F.lit("entry_missing_id")))
    return _add(x, reason.alias("reason")).drop("msg_reason")


def route_messages(messages: DataFrame, vendor_topic: str = VENDOR_TOPIC) -> DataFrame:
    """Routed reading entries: (seq, entry, meter_id, controller_id, received_ts)."""
    return (fence(_entries(messages, vendor_topic)).where(F.col("reason").isNull())
            .select("seq", F.col("entry").cast("int").alias("entry"), "meter_id", "controller_id",
                    "received_ts"))


# --------------------------------------------------------------------------- classification
def _classified(messages: DataFrame, vendor_topic: str) -> DataFrame:
    """Every entry with the members ``ds`` of its data object and its ``format``: C when the data
    is an object with a per-phase key, B when it is any object or array, A when the entry
    looks flat, else 'unknown'.  Rejected entries have none and keep their reason."""
    x = _add(fence(_entries(messages, vendor_topic)), V.members(F.col("d"), _DATA_KEYS).alias("ds"))
    e, ds = F.col("e"), F.col("ds")
    fmt = (
        F.when(F.col("reason").isNotNull(), F.lit(None).cast("string"))
        .when(F.coalesce(*[V.member(ds, key) for key in PER_PHASE_MARKERS]).isNotNull(), "C")
        .when(ds.isNotNull(), "B")
        .when(V.is_array(F.col("d")), "B")
        .when(V.member(e, "voltage_l1").isNotNull() | V.member(e, "active_power").isNotNull(), "A")
        .when(V.truthy(V.member(e, "timestamp")), "A")
        .otherwise("unknown")
    )
    return _add(x, fmt.alias("format"))


def classify_payloads(messages: DataFrame, vendor_topic: str = VENDOR_TOPIC) -> DataFrame:
    """Format ('A', 'B', 'C' or 'unknown') of every routed entry."""
    return (fence(_classified(messages, vendor_topic)).where(F.col("reason").isNull())
            .select("seq", F.col("entry").cast("int").alias("entry"), "meter_id", "format"))


# --------------------------------------------------------------------------- normalisation
def _measure_keys() -> Column:
    """The keys of an entry's measures in its format, as ``_measures`` expects them."""
    flat = DOUBLE_MEASURES + ["status"]
    keys = {"A": flat, "B": [NESTED_KEYS[m] for m in flat], "C": _PHASE_KEYS}
    return F.coalesce(*[F.when(F.col("format") == fmt, F.array(*map(F.lit, names))) for fmt, names in keys.items()])


def _measures() -> dict[str, Column]:
    """The canonical measures of an entry, from ``numbers``, the values of its ``_measure_keys``."""
    def phases(keys: list[str]) -> list[Column]:
        return [F.get("numbers", F.lit(_PHASE_KEYS.index(key))) for key in keys]

    values = {}
    for place, m in enumerate(DOUBLE_MEASURES + ["status"]):
        if m == "power_factor":
            per_phase = F.round(_mean_present(phases(PHASE_PF_KEYS)), 3)
        elif m == "active_power":
            per_phase = F.coalesce(F.round(_sum_present(phases(PHASE_POWER_KEYS)), 2), *phases(["Active Power kW"]))
        else:
            per_phase = F.coalesce(*phases(PER_PHASE_KEYS[m]))
        values[m] = F.when(F.col("format") == "C", per_phase).otherwise(F.get("numbers", F.lit(place)))
    return values


def _sum_present(cols: list[Column]) -> Column:
    """Sum of the non-null values, NULL when all are null."""
    return F.when(F.coalesce(*cols).isNotNull(), reduce(add, [F.coalesce(c, F.lit(0.0)) for c in cols]))


def _mean_present(cols: list[Column]) -> Column:
    return _sum_present(cols) / reduce(add, [c.isNotNull().cast("int") for c in cols])


def _is_integer(x: Column) -> Column:
    return x.isNull() | ((x == F.floor(x)) & (F.abs(x) <= 2147483647))


def normalize(messages: DataFrame, vendor_topic: str = VENDOR_TOPIC) -> DataFrame:
    """All entries with canonical reading columns and a rejection ``reason``.

    ``reason`` is NULL for a reading; otherwise one of ``bad_json``,
    ``missing_devEUI``, ``entry_missing_id``, ``unknown_shape`` or ``bad_value``
    (unparseable time text, or a status / payver that is not an integer).
    """
    c = fence(_classified(messages, vendor_topic))
    keep = ["seq", "entry", "topic", "payload", "received_ts", "route", "is_batch", "batch_src",
            "meter_id", "controller_id", "format", "reason"]
    fmt, b, e, d, ds = (F.col(name) for name in ("format", "b", "e", "d", "ds"))
    flag = (F.when(fmt == "A", V.first_present(V.member(e, "EXTI_Trigger"), V.member(e, "exti_trigger")))
            .when(fmt == "B", V.member(ds, "EXTI_Trigger")))
    version = (F.when(fmt == "A", V.first_present(V.member(e, "Payver"), V.member(e, "payver")))
               .otherwise(V.member(ds, "Payver")))
    # Time candidates, the first one given wins.
    chosen = (F.when(fmt == "A", V.given_text(V.member(e, "timestamp")))
              .when(fmt == "B", F.coalesce(*[V.given_text(t) for t in (
                  V.member(ds, "timestamp"), V.member(ds, "time"), V.member(e, "time"))]))
              .when(fmt == "C", F.coalesce(*[V.given_text(t) for t in (V.member(ds, "timestamp"), V.member(e, "time"))])))
    fac = c.select(
        *keep,
        V.numbers(F.when(fmt == "A", b).when(fmt.isin("B", "C"), d), _measure_keys()).alias("numbers"),
        F.when(fmt == "C", F.coalesce(V.number(F.col("top_ts")), V.number(V.member(ds, "ts")))).alias("t"),
        chosen.alias("chosen_text"), V.flag(flag).alias("exti_trigger"),
        F.coalesce(V.number(version), F.lit(0.0)).alias("payver"))
    vals = _measures() | {"exti_trigger": F.col("exti_trigger"), "payver": F.col("payver")}
    # Per-phase epoch: top-level ts, else data.ts; 0 means "not given"; below 1e12 it is
    # seconds; implausible clocks fall back to arrival time.
    t_ms = F.when(F.col("t") < EPOCH_SECONDS_BELOW, F.col("t") * 1000).otherwise(F.col("t"))
    received_ms = F.unix_millis(F.col("received_ts"))
    out = fac.select(*keep, "t", "chosen_text", *[vals[m].alias(m) for m in MEASURES])
    epoch_ts = F.when(
        (fmt == "C") & F.col("t").isNotNull() & (F.col("t") != 0),
        F.when((t_ms < EARLIEST_PLAUSIBLE_MS) | (t_ms > received_ms + MAX_CLOCK_LEAD_MS),
               F.col("received_ts"))
        .otherwise(F.timestamp_millis(F.floor(t_ms).cast("long"))),
    )
    time_text = F.trim(F.col("chosen_text"))
    meter_ts = F.coalesce(
        epoch_ts,
        F.when(time_text.rlike(FULL_TIME), time_text.try_cast("timestamp")),
        F.when(time_text.isNull(), F.col("received_ts")),
    )
    out = out.select(*keep, meter_ts.alias("meter_ts"), *MEASURES)
    bad_value = (F.col("meter_ts").isNull() | ~_is_integer(F.col("status"))
                 | ~_is_integer(F.col("payver")))
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("format") == "unknown", F.lit("unknown_shape")),
        F.when(bad_value, F.lit("bad_value")),
    )
    ok = F.col("reason").isNull()
    return fence(out.withColumn("reason", reason)
                 .withColumn("status", F.when(ok, F.col("status").cast("int")))
                 .withColumn("payver", F.when(ok, F.col("payver").cast("int")))
                 .withColumn("exti_trigger", F.col("exti_trigger").cast("int")))


NORMALIZED_COLUMNS = ["seq", "entry", "meter_id", "controller_id", "meter_ts", "received_ts", *MEASURES]


def normalized_readings(messages: DataFrame, vendor_topic: str = VENDOR_TOPIC,
                        fmt: str | None = None) -> DataFrame:
    """Normalised reading rows (before de-duplication), optionally of one format."""
    n = normalize(messages, vendor_topic).where(F.col("reason").isNull())
    if fmt is not None:
        n = n.where(F.col("format") == fmt)
    return n.select(F.col("seq"), F.col("entry").cast("int").alias("entry"), *NORMALIZED_COLUMNS[2:])


def normalize_flat(messages: DataFrame, vendor_topic: str = VENDOR_TOPIC) -> DataFrame:
    """Format A (flat keys at top level) entries as canonical readings."""
    return normalized_readings(messages, vendor_topic, "A")


def normalize_nested(messages: DataFrame, vendor_topic: str = VENDOR_TOPIC) -> DataFrame:
    """Format B (vendor keys under ``data``) entries as canonical readings."""
    return normalized_readings(messages, vendor_topic, "B")


def normalize_per_phase(messages: DataFrame, vendor_topic: str = VENDOR_TOPIC) -> DataFrame:
    """Format C (per-phase keys, epoch time, clock repair) entries as canonical readings."""
    return normalized_readings(messages, vendor_topic, "C")


# --------------------------------------------------------------------------- dead letters
def _element_text() -> Column:
    """The text of a batch element exactly as it stands in the payload.

    Only rejected batch entries get here, so the few payloads are scanned in Python."""
    holder = F.get(F.array(F.lit(""), F.lit("meters"), F.lit("params"), F.lit("data")), F.col("batch_src"))
    in_batch = F.col("is_batch") & (F.col("entry") >= 0)
    sent = F.udf(_sent_element, StringType(), useArrow=True)
    return sent(F.when(in_batch, F.col("payload")), holder, F.col("entry").cast("int"))


def _sent_element(payload: str | None, holder: str | None, entry: int | None) -> str | None:
    return None if payload is None else element_text(payload, holder or None, entry)


_BLANK = re.compile(r"[ \t\r\n]*")
_DECODER = json.JSONDecoder(strict=False)


def _items(text: str, at: int) -> Iterator[tuple[str | None, int, int]]:
    """(key, start, end) of the values in the JSON array or object that starts at ``at``."""
    skip = lambda place: _BLANK.match(text, place).end()
    keyed, at = text[at] == "{", skip(at + 1)
    while text[at] not in "]}":
        key = None
        if keyed:
            key, at = _DECODER.raw_decode(text, at)
            at = skip(skip(at) + 1)  # over the colon
        _, end = _DECODER.raw_decode(text, at)
        yield key, at, end
        at = skip(end)
        at = skip(at + 1) if text[at] == "," else at


def element_text(payload: str, holder: str | None, entry: int) -> str | None:
    """The raw text of element ``entry`` of the payload's array: the payload itself, or the
    value of its last key ``holder``."""
    start = _BLANK.match(payload).end()
    if holder is not None:
        start = [at for key, at, _ in _items(payload, start) if key == holder][-1]
    for place, (_, at, end) in enumerate(_items(payload, start)):
        if place == entry:
            return payload[at:end]
    return None


def rejections(normalized: DataFrame) -> DataFrame:
    """Dead letters of normalised entries: (seq, entry, topic, reason, received_ts, excerpt)."""
    r = normalized.where(F.col("reason").isNotNull())
    text = F.when(F.col("is_batch") & (F.col("entry") >= 0), _element_text()).otherwise(F.col("payload"))
    return r.select(
        "seq", F.col("entry").cast("int").alias("entry"), "topic", "reason", "received_ts",
        F.substring(text, 1, EXCERPT_CHARS).alias("excerpt"),
    )


def dead_letters(messages: DataFrame, vendor_topic: str = VENDOR_TOPIC) -> DataFrame:
    """Every rejected message (entry -1) or entry, with its reason and an excerpt."""
    return rejections(normalize(messages, vendor_topic))


def live_envelopes(normalized: DataFrame) -> DataFrame:
    """Each normalised reading as a JSON envelope for live dashboards (before de-duplication)."""
    r = normalized.where(F.col("reason").isNull())
    data = F.to_json(F.struct(F.col("meter_ts"), *[F.col(m) for m in MEASURES]))
    return r.select("seq", F.col("entry").cast("int").alias("entry"), F.lit("reading").alias("type"),
                    "meter_id", "controller_id", "received_ts", data.alias("data"))
