"""Meter registry: auto-registration, controller tags, listings and checks.

The registry is a small dimension snapshot keyed by ``meter_id`` (exact,
case-sensitive text).  Operators return a new snapshot; writing it is left to
``plans.store``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import number_rows
from ..sources.tables import SCHEMAS

REGISTRY_COLUMNS = [f.name for f in SCHEMAS["feeder_meters"].fields]


def auto_register(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Registry plus one ``auto_registered`` row per unseen meter of ``readings``.

    New rows carry defaults (15 s interval, kW, kWh, empty metadata) and are
    onboarded at the meter's earliest arrival.  Existing rows are unchanged.
    """
    seen = readings.groupBy("meter_id").agg(F.min("received_ts").alias("onboarded_at"))
    new = seen.join(registry.select("meter_id"), "meter_id", "left_anti")
    defaults = {
        "expected_interval_s": F.lit(15), "status": F.lit("auto_registered"),
        "power_unit": F.lit("kW"), "energy_unit": F.lit("kWh"),
        "metadata": F.create_map().cast("map<string,string>"),
    }
    fields = {f.name: f.dataType for f in SCHEMAS["feeder_meters"].fields}
    cols = []
    for name in REGISTRY_COLUMNS:
        if name in ("meter_id", "onboarded_at"):
            cols.append(F.col(name))
        elif name in defaults:
            cols.append(defaults[name].cast(fields[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(fields[name]).alias(name))
    return registry.select(*REGISTRY_COLUMNS).unionByName(new.select(*cols))


def first_controllers(routed: DataFrame) -> DataFrame:
    """Each meter's first gateway: the controller of its routed entry with the smallest
    (seq, entry) among entries that name one."""
    tagged = routed.where(F.col("controller_id").isNotNull())
    return tagged.groupBy("meter_id").agg(
        F.min_by("controller_id", F.struct("seq", "entry")).alias("first_controller"))


def tag_controllers(registry: DataFrame, routed: DataFrame) -> DataFrame:
    """Fill a NULL ``controller_id`` with the meter's first gateway; never overwrite."""
    first = first_controllers(routed)
    return (registry.join(first, "meter_id", "left")
            .withColumn("controller_id", F.coalesce(F.col("controller_id"), F.col("first_controller")))
            .drop("first_controller"))


def _by_feeder_name(df: DataFrame) -> DataFrame:
    return number_rows(df, [F.col("feeder_name").asc_nulls_last(), F.col("meter_id").asc()])


def list_meters(registry: DataFrame, disco: str | None = None) -> DataFrame:
    """Registered meters that are not decommissioned, numbered by feeder name (nulls
    last, code-point order) then meter id."""
    live = registry.where(F.col("status") != "decommissioned")
    if disco is not None:
        live = live.where(F.col("disco") == disco)
    return _by_feeder_name(live).select(
        "position", "meter_id", "feeder_name", "location", "expected_interval_s", "status",
        "controller_id", "disco")


def disco_counts(registry: DataFrame) -> DataFrame:
    """Feeders per non-NULL distribution company (exact text), without decommissioned ones."""
    return (registry.where((F.col("status") != "decommissioned") & F.col("disco").isNotNull())
            .groupBy("disco").agg(F.count(F.lit(1)).cast("long").alias("feeders")))


# --------------------------------------------------------------------------- constraints
def _broken_rows(df: DataFrame, table: str, key: str, rules: dict[str, Column]) -> DataFrame:
    """One row per row and rule that it breaks, from one pass over the table."""
    broken = F.array_compact(F.array(*[F.when(bad, F.lit(rule)) for rule, bad in rules.items()]))
    return df.select(F.lit(table).alias("table_name"), F.explode(broken).alias("rule"),
                     F.col(key).cast("string").alias("row_key"))


def _duplicates(df: DataFrame, table: str, key: str, column: str) -> DataFrame:
    """Every row whose ``column`` value repeats (rule ``unique:<column>``)."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column)
    return df.join(repeated, column, "left_semi").select(
        F.lit(table).alias("table_name"), F.lit(f"unique:{column}").alias("rule"),
        F.col(key).cast("string").alias("row_key"))


def _orphans(child: DataFrame, parent: DataFrame, table: str, key: str, column: str,
             parent_column: str) -> DataFrame:
    refs = parent.select(F.col(parent_column).alias(column)).distinct()
    return (child.where(F.col(column).isNotNull()).join(refs, column, "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(f"foreign_key:{column}").alias("rule"),
                    F.col(key).cast("string").alias("row_key")))


NOT_NULL = {
    "feeder_meters": ("meter_id", ["meter_id", "expected_interval_s", "status", "power_unit", "energy_unit"]),
    "prepaid_customers": ("customer_id", ["full_name", "phone"]),
    "credit_ledger": ("txn_id", ["meter_serial", "amount_naira", "kwh", "token", "status"]),
}
# Allowed values per column (exact case).
VALUE_LISTS = {
    "feeder_meters": ("meter_id", {"status": ["active", "inactive", "decommissioned", "auto_registered"],
                                   "power_unit": ["kW", "W"], "energy_unit": ["kWh", "Wh"]}),
    "prepaid_meters": ("meter_serial", {"status": ["active", "disconnected", "decommissioned"]}),
    "credit_ledger": ("txn_id", {"status": ["pending", "paid", "applied", "failed"]}),
}
UNIQUE = {
    "feeder_meters": ("meter_id", ["meter_id"]),
    "prepaid_customers": ("customer_id", ["customer_id", "phone"]),
    "prepaid_meters": ("meter_serial", ["meter_serial"]),
    "credit_ledger": ("txn_id", ["txn_id"]),
}


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, row key) that breaks a NOT NULL, value list, unique
    or foreign key rule; identical repeats collapse to one row."""
    rules: dict[tuple[str, str], dict[str, Column]] = {}
    for table, (key, cols) in NOT_NULL.items():
        rules.setdefault((table, key), {}).update({f"not_null:{c}": F.col(c).isNull() for c in cols})
    for table, (key, lists) in VALUE_LISTS.items():
        rules.setdefault((table, key), {}).update({
            f"value_list:{c}": F.col(c).isNotNull() & ~F.col(c).isin(*allowed) for c, allowed in lists.items()})
    parts = [_broken_rows(tables[table], table, key, checks) for (table, key), checks in rules.items()]
    for table, (key, cols) in UNIQUE.items():
        for c in cols:
            parts.append(_duplicates(tables[table], table, key, c))
    parts.append(_orphans(tables["prepaid_meters"], tables["prepaid_customers"], "prepaid_meters",
                          "meter_serial", "customer_id", "customer_id"))
    parts.append(_orphans(tables["credit_ledger"], tables["prepaid_meters"], "credit_ledger", "txn_id",
                          "meter_serial", "meter_serial"))
    parts.append(_orphans(tables["device_reports"], tables["prepaid_meters"], "device_reports",
                          "meter_serial", "meter_serial", "meter_serial"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# --------------------------------------------------------------------------- change replay
ONBOARD_OPTIONAL = ["location", "onboarded_by", "controller_id", "disco", "latitude", "longitude", "station",
                    "mother_feeder", "category", "state", "voltage_class", "nominal_voltage"]
REPLAY_COLUMNS = ["meter_id", "feeder_name", "location", "expected_interval_s", "status", "controller_id", "disco",
                  "station", "mother_feeder", "category", "state", "voltage_class", "nominal_voltage", "latitude",
                  "longitude", "onboarded_by", "metadata"]


def replay_changes(registry: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply registry changes in change_id order, each seeing the earlier ones.

    Actions: ``onboard`` (upsert; refused as ``missing_field`` without a feeder
    name), ``set_status`` (only exactly 'active' or 'inactive', only for existing
    meters that are not decommissioned), ``decommission`` (soft delete of an
    existing meter) and ``purge`` (removes the meter).

    The sequential state of a meter reduces to "last event of a kind so far":
    whether it exists is decided by its last accepted onboard or purge, whether it
    is decommissioned by its last onboard, decommission or purge.  Both are running
    ``last(..., ignorenulls)`` windows over the meter's changes in id order, so the
    whole batch replays in two window passes partitioned by meter.  Field values
    are the last values given after the meter's last purge, merged over the stored
    row when it was never purged.

    Returns (final registry with all registry columns, per-change outcomes with
    change_id, changed_at, meter_id, action, outcome, status_after).
    """
    act = F.col("action")
    c = decide_changes(registry, changes).checkpoint(eager=True)
    outcomes = c.select("change_id", "changed_at", "meter_id", "action", "outcome", "status_after")

    # Final state per meter.
    last_purge = c.where(act == "purge").groupBy("meter_id").agg(F.max("change_id").alias("_purge_id"))
    ob = c.where(F.col("_onboard_ok")).join(last_purge, "meter_id", "left") \
        .where(F.col("_purge_id").isNull() | (F.col("change_id") > F.col("_purge_id")))
    latest = {f: F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("change_id"))).alias(f"_c_{f}")
              for f in ONBOARD_OPTIONAL}
    fields = ob.groupBy("meter_id").agg(
        F.max_by("feeder_name", "change_id").alias("_c_feeder_name"),
        F.max_by(F.coalesce(F.col("expected_interval_s"), F.lit(15)), "change_id").alias("_c_iv"),
        F.min("changed_at").alias("_c_first_at"), *latest.values())
    final_state = (c.groupBy("meter_id").agg(
        F.max_by("exists_after", "change_id").alias("_exists"), F.max_by("status_after", "change_id").alias("_status"))
        .join(last_purge, "meter_id", "left"))
    # Metadata: stored map (when never purged) merged with onboard maps in order, later keys winning.
    stored_meta = (registry.join(last_purge, "meter_id", "left_anti")
                   .select("meter_id", F.lit(-1).cast("long").alias("change_id"), F.explode("metadata").alias("k", "v")))
    change_meta = ob.where(F.col("metadata").isNotNull()).select(
        "meter_id", "change_id", F.explode("metadata").alias("k", "v"))
    meta = (stored_meta.unionByName(change_meta).groupBy("meter_id", "k")
            .agg(F.max_by("v", "change_id").alias("v"))
            .groupBy("meter_id").agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("_meta")))

    touched = final_state.join(fields, "meter_id", "left").join(meta, "meter_id", "left")
    old = registry.join(touched.select("meter_id", "_purge_id"), "meter_id", "left")
    merged = old.join(touched.drop("_purge_id"), "meter_id", "full")
    keep_old = F.col("_purge_id").isNull()

    def pick(f):
        return F.coalesce(F.col(f"_c_{f}"), F.when(keep_old, F.col(f)))

    untouched = F.col("_exists").isNull()
    out = merged.where(untouched | F.col("_exists")).select(
        "meter_id",
        F.coalesce("_c_feeder_name", F.when(keep_old, F.col("feeder_name"))).alias("feeder_name"),
        F.when(keep_old, F.col("business_unit")).alias("business_unit"),
        *[pick(f).alias(f) for f in ["location", "latitude", "longitude", "controller_id", "disco", "station",
                                      "mother_feeder", "category", "state", "voltage_class", "nominal_voltage",
                                      "onboarded_by"]],
        F.when(keep_old, F.col("cert_serial")).alias("cert_serial"),
        F.coalesce("_c_iv", F.when(keep_old, F.col("expected_interval_s"))).cast("int").alias("expected_interval_s"),
        F.when(untouched, F.col("status")).otherwise(F.col("_status")).alias("status"),
        F.coalesce(F.when(keep_old, F.col("power_unit")), F.lit("kW")).alias("power_unit"),
        F.coalesce(F.when(keep_old, F.col("energy_unit")), F.lit("kWh")).alias("energy_unit"),
        F.coalesce(F.when(keep_old, F.col("onboarded_at")), F.col("_c_first_at")).alias("onboarded_at"),
        F.when(keep_old, F.col("cert_expires_at")).alias("cert_expires_at"),
        F.coalesce("_meta", F.when(keep_old, F.col("metadata")),
                   F.create_map().cast("map<string,string>")).alias("metadata"))
    return out, outcomes


def decide_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change with its ``outcome`` and the meter's ``status_after`` it."""
    base = registry.select("meter_id", F.lit(True).alias("_exists0"), F.col("status").alias("_status0"))
    c = changes.join(base, "meter_id", "left").withColumn("_exists0", F.coalesce("_exists0", F.lit(False)))
    act = F.col("action")
    onboard_ok = (act == "onboard") & F.col("feeder_name").isNotNull() & (F.col("feeder_name") != "")
    c = c.withColumn("_onboard_ok", onboard_ok)
    before = Window.partitionBy("meter_id").orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("meter_id").orderBy("change_id").rowsBetween(Window.unboundedPreceding, 0)
    exist_event = F.when(F.col("_onboard_ok"), F.lit(True)).when(act == "purge", F.lit(False))
    c = c.withColumn("_exist_ev", exist_event)
    c = c.withColumn("exists_before", F.coalesce(F.last("_exist_ev", ignorenulls=True).over(before), F.col("_exists0")))
    c = c.withColumn("exists_after", F.coalesce(F.last("_exist_ev", ignorenulls=True).over(upto), F.col("_exists0")))
    dec_event = (F.when(F.col("_onboard_ok"), F.lit(False))
                 .when((act == "decommission") & F.col("exists_before"), F.lit(True))
                 .when(act == "purge", F.lit(False)))
    c = c.withColumn("_dec_ev", dec_event)
    c = c.withColumn("dec_before", F.coalesce(F.last("_dec_ev", ignorenulls=True).over(before),
                                              F.col("_status0") == "decommissioned", F.lit(False)))
    valid_status = F.coalesce(F.col("new_status").isin("active", "inactive"), F.lit(False))
    set_ok = (act == "set_status") & valid_status & F.col("exists_before") & ~F.col("dec_before")
    status_event = (F.when(F.col("_onboard_ok"), F.lit("active"))
                    .when((act == "decommission") & F.col("exists_before"), F.lit("decommissioned"))
                    .when(set_ok, F.col("new_status")))
    c = c.withColumn("_status_ev", status_event)
    c = c.withColumn("status_after", F.when(F.col("exists_after"), F.coalesce(
        F.last("_status_ev", ignorenulls=True).over(upto), F.col("_status0"))))
    outcome = (
        F.when(act == "onboard", F.when(F.col("_onboard_ok"), F.when(F.col("exists_before"), "updated")
                                        .otherwise("created")).otherwise("missing_field"))
        .when(act == "set_status", F.when(~valid_status, "invalid_status")
              .when(~F.col("exists_before") | F.col("dec_before"), "not_found").otherwise("applied"))
        .when(act == "decommission", F.when(F.col("exists_before"), "decommissioned").otherwise("not_found"))
        .when(act == "purge", F.when(F.col("exists_before"), "purged").otherwise("not_found"))
        .otherwise("unknown_action"))
    return c.withColumn("outcome", outcome)


REFUSALS = ["missing_field", "invalid_status", "not_found", "unknown_action"]


def registry_history(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each meter's registry row, with the time it was valid.

    A meter's first version is its stored row; each change that isn't refused adds one,
    even if it alters nothing.  A purge ends the last version, and a later onboarding
    starts from the defaults again.  Versions are numbered in change_id order, and a
    version ends when the next change was made, also if clocks put that earlier.
    """
    fields = ["feeder_name", "disco", "controller_id"]
    interval = F.col("expected_interval_s")
    stored = registry.select("meter_id", F.lit(None).cast("long").alias("change_id"), F.lit("stored").alias("outcome"),
                             F.col("onboarded_at").alias("valid_from"), "status", interval, *fields)
    onboarded = F.col("outcome").isin("created", "updated")
    changed = decide_changes(registry, changes).where(~F.col("outcome").isin(REFUSALS)).select(
        "meter_id", "change_id", "outcome", F.col("changed_at").alias("valid_from"), F.col("status_after").alias("status"),
        F.when(onboarded, F.coalesce(interval, F.lit(15))).alias("expected_interval_s"),
        *[F.when(onboarded, F.col(f)).alias(f) for f in fields])
    in_order = Window.partitionBy("meter_id").orderBy(F.col("change_id").asc_nulls_first())
    since_purge = Window.partitionBy("meter_id", "purges").orderBy(F.col("change_id").asc_nulls_first())
    purged = F.col("outcome") == "purged"
    return (stored.unionByName(changed)
            .withColumn("purges", F.count_if(purged).over(in_order))
            .withColumn("version", F.count_if(~purged).over(in_order).cast("int"))
            .withColumn("valid_to", F.lead("valid_from").over(in_order))
            .withColumns({f: F.last(f, ignorenulls=True).over(since_purge) for f in ["expected_interval_s", *fields]})
            .where(~purged)
            .select("meter_id", "version", "change_id", "valid_from", "valid_to", "status", "expected_interval_s", *fields))


def purge_counts(outcomes: DataFrame, readings: DataFrame, events: DataFrame) -> DataFrame:
    """Per purge change: rows of the meter removed from readings and events (NULL
    counts when the meter was not found)."""
    purged = outcomes.where(F.col("action") == "purge")
    ids = purged.where(F.col("outcome") == "purged").select("meter_id").distinct()
    rc = readings.join(ids, "meter_id", "left_semi").groupBy("meter_id").agg(F.count(F.lit(1)).alias("_r"))
    ec = events.join(ids, "meter_id", "left_semi").groupBy("meter_id").agg(F.count(F.lit(1)).alias("_e"))
    # Rows go with the first effective purge; a later purge after re-onboarding finds
    # none of them left.
    first = Window.partitionBy("meter_id").orderBy("change_id")
    purged = purged.withColumn("_nth", F.sum(F.when(F.col("outcome") == "purged", 1).otherwise(0)).over(first))
    j = purged.join(rc, "meter_id", "left").join(ec, "meter_id", "left")
    ok = F.col("outcome") == "purged"
    j = j.withColumn("_r", F.when(F.col("_nth") == 1, F.col("_r"))).withColumn(
        "_e", F.when(F.col("_nth") == 1, F.col("_e")))
    return j.select("change_id", "meter_id", "outcome",
                    F.when(ok, F.coalesce("_r", F.lit(0))).cast("long").alias("readings_deleted"),
                    F.when(ok, F.coalesce("_e", F.lit(0))).cast("long").alias("events_deleted"))


# Reference SQL (DuckDB or Spark SQL over the raw tables registered as views) for
# the operators whose result plain SQL states exactly; tests compare against it.
DISCO_COUNTS_SQL = """
SELECT disco, COUNT(*) AS feeders
FROM feeder_meters
WHERE status <> 'decommissioned' AND disco IS NOT NULL
GROUP BY disco
"""
