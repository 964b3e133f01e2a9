"""Prepaid metering: report ingest, daily usage, purchases, credits and balances.

The sequential rules of the prepaid ledger are written as set operations:

* a credit transaction turns from ``paid`` to ``applied`` once: among the
  attempts that would apply it, the earliest (attempted_at, attempt_id) wins and
  later ones see it applied;
* a meter's balance is its last reported balance plus every credit applied at or
  after that report, or the stored balance plus all credits when it never
  reported one -- a replay in time order without a per-row loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.numeric import half_up, ratio_half_up
from ..plans.workspace import ensure_checkpoint_dir
from .monitoring import date_lit, ts_lit

DEFAULT_TARIFF = "68.00"
MIN_PURCHASE_NAIRA = 100
TOKEN_DIGITS = 20
ONLINE_WITHIN = dt.timedelta(minutes=10)
LOW_BALANCE_KWH = 10
REPORT_COLUMNS = ["meter_serial", "ts", "received_ts", "energy_kwh", "power_w", "voltage", "balance_kwh"]
USAGE_COLUMNS = ["meter_serial", "day", "kwh_used", "avg_power_w", "avg_voltage", "end_balance_kwh"]


# --------------------------------------------------------------------------- reports
def accepted_reports(reports: DataFrame, meters: DataFrame) -> DataFrame:
    """Reports of known meters that are not decommissioned, with a missing device
    time replaced by the arrival time.  Repeats are kept."""
    known = meters.where(F.col("status") != "decommissioned").select("meter_serial")
    return (reports.join(known, "meter_serial", "left_semi")
            .withColumn("ts", F.coalesce(F.col("ts"), F.col("received_ts")))
            .select(*REPORT_COLUMNS))


def refused_reports(reports: DataFrame, meters: DataFrame) -> DataFrame:
    """Reports of unknown or decommissioned meters, with the reason."""
    m = meters.select("meter_serial", F.col("status").alias("_status"))
    j = reports.join(m, "meter_serial", "left")
    return (j.where(F.col("_status").isNull() | (F.col("_status") == "decommissioned"))
            .withColumn("reason", F.when(F.col("_status").isNull(), "unknown_meter")
                        .otherwise("decommissioned_meter"))
            .drop("_status"))


def first_reports(accepted: DataFrame) -> DataFrame:
    """One row per (meter_serial, ts): the earliest arrival, ties broken by the
    measures in ascending order with NULLs first."""
    w = Window.partitionBy("meter_serial", "ts").orderBy(
        F.col("received_ts").asc(), F.col("energy_kwh").asc_nulls_first(), F.col("power_w").asc_nulls_first(),
        F.col("voltage").asc_nulls_first(), F.col("balance_kwh").asc_nulls_first())
    return (accepted.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*REPORT_COLUMNS))


def daily_usage(readings: DataFrame) -> DataFrame:
    """Per prepaid meter and UTC day: register range, mean power and voltage and the
    lowest balance of the day."""
    return (readings.groupBy("meter_serial", F.to_date("ts").alias("day"))
            .agg((F.max("energy_kwh") - F.min("energy_kwh")).cast(DecimalType(15, 3)).alias("kwh_used"),
                 F.avg("power_w").alias("avg_power_w"), F.avg("voltage").alias("avg_voltage"),
                 F.min("balance_kwh").alias("end_balance_kwh")))


def usage_summary(usage: DataFrame, meters: DataFrame, day: dt.date, days: int = 30) -> DataFrame:
    """Daily rows from ``day - days`` on, with the window's total kWh and its cost at
    the meter's current tariff repeated on each row."""
    days = max(1, min(366, int(days)))
    rows = usage.where(F.col("day") >= date_lit(day - dt.timedelta(days=days))).select(
        "meter_serial", "day", half_up(F.col("kwh_used"), 3, 15).alias("kwh_used"),
        half_up(F.col("avg_power_w"), 1).alias("avg_power_w"), half_up(F.col("avg_voltage"), 1).alias("avg_voltage"),
        half_up(F.col("end_balance_kwh"), 3, 12).alias("end_balance_kwh"))
    totals = (rows.groupBy("meter_serial")
              .agg(F.sum(F.coalesce("kwh_used", F.lit(0).cast("decimal(15,3)"))).cast(DecimalType(20, 3))
                   .alias("total_kwh"))
              .join(meters.select("meter_serial", "tariff_naira_kwh"), "meter_serial", "left")
              .select("meter_serial", "total_kwh",
                      half_up(F.col("total_kwh") * F.col("tariff_naira_kwh"), 2, 22).alias("estimated_cost_naira")))
    return rows.join(totals, "meter_serial")


# --------------------------------------------------------------------------- registry views
def prepaid_owners(meters: DataFrame, customers: DataFrame, *more: str) -> DataFrame:
    """Every meter with its owner's name and phone, if known, and ``more`` of its columns."""
    c = customers.select("customer_id", "full_name", "phone")
    return (meters.join(c, "customer_id", "left")
            .select("meter_serial", "tariff_naira_kwh", "balance_kwh", "status", "last_seen_at", "full_name", "phone",
                    *more))


def customer_meters(customers: DataFrame, meters: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each customer with their meters, online state and low-balance flag."""
    since = as_of - ONLINE_WITHIN
    j = customers.select("customer_id", "full_name", "phone").join(
        meters.select("customer_id", "meter_serial", "tariff_naira_kwh", "balance_kwh", "status", "last_seen_at"),
        "customer_id")
    return j.select("customer_id", "full_name", "phone", "meter_serial", "tariff_naira_kwh", "balance_kwh", "status",
                    "last_seen_at",
                    F.when(F.col("last_seen_at") > ts_lit(since), "online").otherwise("offline").alias("connectivity"),
                    (F.col("balance_kwh") < LOW_BALANCE_KWH).alias("low_balance"))


def merge_prepaid_meters(meters: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply staff changes in change_id order: new serials are registered (tariff
    given else 68.00, balance 0, active), a given tariff replaces the stored one, and
    a status of exactly 'active' or 'disconnected' is set.  Each column ends with
    the last value given in change order, so no sequential loop is needed."""
    valid_status = F.col("new_status").isin("active", "disconnected")
    order = F.col("change_id")
    per = changes.groupBy("meter_serial").agg(
        F.max_by(F.col("tariff_naira_kwh"), F.when(F.col("tariff_naira_kwh").isNotNull(), order)).alias("c_tariff"),
        F.max_by(F.col("new_status"), F.when(valid_status, order)).alias("c_status"),
        F.min_by("changed_at", "change_id").alias("c_first"))
    j = meters.withColumn("_known", F.lit(True)).join(per, "meter_serial", "full")
    is_new = F.col("_known").isNull()
    return j.select(
        "meter_serial", "customer_id",
        F.coalesce("c_tariff", "tariff_naira_kwh", F.lit(DEFAULT_TARIFF).cast("decimal(10,2)"))
        .cast(DecimalType(10, 2)).alias("tariff_naira_kwh"),
        F.coalesce("balance_kwh", F.lit(0).cast("decimal(12,3)")).cast(DecimalType(12, 3)).alias("balance_kwh"),
        F.coalesce("c_status", "status", F.lit("active")).alias("status"),
        "last_seen_at", F.coalesce("registered_at", "c_first").alias("registered_at"),
        is_new.alias("is_new"))


def refused_prepaid_changes(changes: DataFrame) -> DataFrame:
    """Status changes other than exactly 'active' or 'disconnected'."""
    return (changes.where(F.col("new_status").isNotNull() & ~F.col("new_status").isin("active", "disconnected"))
            .select("change_id", "meter_serial", "new_status", F.lit("invalid_status").alias("reason")))


# --------------------------------------------------------------------------- purchases
def price_purchases(purchases: DataFrame, meters: DataFrame) -> DataFrame:
    """Refuse purchases by non-owners and below 100 naira; price the rest at the
    meter's tariff (kWh half-up to 3 dp, computed from whole kobo)."""
    owners = meters.select("meter_serial", F.col("customer_id").alias("_owner"), "tariff_naira_kwh")
    j = purchases.join(owners, "meter_serial", "left")
    owned = F.col("_owner").isNotNull() & (F.col("_owner") == F.col("customer_id"))
    outcome = (F.when(~owned, "not_owned")
               .when(F.col("amount_naira").isNull() | (F.col("amount_naira") < MIN_PURCHASE_NAIRA), "below_minimum")
               .otherwise("paid"))
    kobo = (F.col("amount_naira") * 100).cast("long")
    tariff_kobo = (F.col("tariff_naira_kwh") * 100).cast("long")
    paid = F.col("outcome") == "paid"
    return (j.withColumn("outcome", outcome)
            .select("request_id", "meter_serial", "customer_id", "amount_naira", "outcome",
                    F.when(paid, ratio_half_up(kobo, tariff_kobo, 3, 12)).alias("kwh"), "token",
                    F.when(paid, F.lit("paid")).alias("status"), "requested_at"))


# --------------------------------------------------------------------------- credits
def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def credit_attempts(attempts: DataFrame, ledger: DataFrame, meters: DataFrame,
                    kinds: tuple[str, ...] = ("redeem", "ack")) -> DataFrame:
    """Decide every redeem / acknowledge attempt in (attempted_at, attempt_id) order.

    Pre-checks use only the attempt and the registry; an attempt that passes them
    and targets a ledger row that is ``paid`` competes for that row, and the
    earliest competitor applies it.  Redeems of an already applied row are
    ``already_applied``; acknowledgements of one are ``not_found``.
    """
    a = attempts.where(F.col("kind").isin(*kinds))
    m = meters.select("meter_serial", F.col("customer_id").alias("_owner"), F.col("status").alias("_mstatus"))
    a = a.join(m, "meter_serial", "left")
    digits = _digits(F.col("token_text"))
    is_redeem = F.col("kind") == "redeem"
    pre = (F.when(is_redeem,
                  F.when(F.col("_owner").isNull() | F.col("customer_id").isNull()
                         | (F.col("_owner") != F.col("customer_id")), "not_owned")
                  .when(F.coalesce(F.length(digits), F.lit(0)) != TOKEN_DIGITS, "malformed"))
           .otherwise(F.when(F.col("_mstatus").isNull() | (F.col("_mstatus") == "decommissioned"),
                             "meter_decommissioned")))
    a = a.withColumn("pre", pre).withColumn("digits", F.when(is_redeem, digits))
    led = ledger.select(F.col("txn_id").alias("l_txn"), F.col("meter_serial").alias("l_serial"),
                        F.col("token").alias("l_token"), F.col("status").alias("l_status"), F.col("kwh").alias("l_kwh"))
    by_token = a.where(is_redeem & F.col("pre").isNull()).join(
        led, (F.col("meter_serial") == F.col("l_serial")) & (F.col("digits") == F.col("l_token")), "left")
    by_txn = a.where(~is_redeem & F.col("pre").isNull()).join(
        led, (F.col("meter_serial") == F.col("l_serial")) & (F.col("txn_id") == F.col("l_txn")), "left")
    matched = by_token.unionByName(by_txn)
    competing = matched.where(F.col("l_status") == "paid")
    winners = (competing.groupBy("l_txn")
               .agg(F.min_by("attempt_id", F.struct("attempted_at", "attempt_id")).alias("attempt_id"))
               .withColumn("_wins", F.lit(True)))
    decided = matched.join(winners, ["l_txn", "attempt_id"], "left")
    wins = F.coalesce(F.col("_wins"), F.lit(False))
    outcome = (F.when(wins, "applied")
               .when(F.col("kind") == "redeem",
                     F.when(F.col("l_status").isin("paid", "applied"), "already_applied").otherwise("unknown"))
               .otherwise("not_found"))
    decided = decided.select("attempt_id", "kind", "meter_serial", "attempted_at", outcome.alias("outcome"),
                             F.when(wins, F.col("l_txn")).alias("txn_id"),
                             F.when(wins, F.col("l_kwh")).alias("kwh_added"))
    refused = a.where(F.col("pre").isNotNull()).select(
        "attempt_id", "kind", "meter_serial", "attempted_at", F.col("pre").alias("outcome"),
        F.lit(None).cast("long").alias("txn_id"), F.lit(None).cast("decimal(12,3)").alias("kwh_added"))
    return decided.unionByName(refused)


def applied_credits(decisions: DataFrame) -> DataFrame:
    """(txn_id, meter_serial, applied_at, kwh_added) of every applied attempt."""
    return (decisions.where(F.col("outcome") == "applied")
            .select("txn_id", "meter_serial", F.col("attempted_at").alias("applied_at"), "kwh_added"))


def apply_credits(ledger: DataFrame, decisions: DataFrame) -> DataFrame:
    """The ledger with every transaction that an attempt applied marked as applied."""
    applied = applied_credits(decisions).select("txn_id", F.col("applied_at").alias("_applied_at"))
    return (ledger.join(applied, "txn_id", "left")
            .withColumn("status", F.when(F.col("_applied_at").isNotNull(), "applied").otherwise(F.col("status")))
            .withColumn("applied_at", F.coalesce("_applied_at", "applied_at")).select(*ledger.columns))


def add_purchases(ledger: DataFrame, priced: DataFrame) -> DataFrame:
    """The ledger plus the paid purchases that it doesn't hold yet (by meter and token).
    New transaction ids continue after the stored maximum, in request order."""
    top = ledger.select(F.coalesce(F.max("txn_id"), F.lit(0))).scalar()
    new = priced.where(F.col("outcome") == "paid").join(
        ledger.select("meter_serial", "token"), ["meter_serial", "token"], "left_anti")
    return ledger.unionByName(new.select(
        (top + F.col("request_id")).cast("long").alias("txn_id"), "meter_serial", "customer_id", "amount_naira",
        F.col("kwh").cast(DecimalType(12, 3)).alias("kwh"), "token", F.lit("paid").alias("status"),
        F.col("requested_at").alias("created_at")), allowMissingColumns=True)


def with_balances(meters: DataFrame, balances: DataFrame) -> DataFrame:
    """The prepaid registry with replayed balances and last-seen times."""
    return (meters.drop("balance_kwh", "last_seen_at").join(balances, "meter_serial")
            .select(*meters.columns))


def deciding_reports(accepted: DataFrame) -> DataFrame:
    """The reports that decide a meter's state: its last one with a balance and its last
    one of all.  ``prepaid_balances`` gives the same for them as for all reports, so
    they are all that a job needs to keep between batches."""
    balance = F.when(F.col("balance_kwh").isNotNull(), F.struct(F.col("received_ts"), -F.col("balance_kwh")))
    last = F.max_by(F.struct("received_ts", "balance_kwh"), balance)
    seen = F.struct(F.max("received_ts").alias("received_ts"), F.lit(None).cast("decimal(12,3)").alias("balance_kwh"))
    return (accepted.groupBy("meter_serial").agg(F.array_compact(F.array(last, seen)).alias("reports"))
            .select("meter_serial", F.inline("reports")))


def prepaid_balances(meters: DataFrame, accepted_raw: DataFrame, credits: DataFrame) -> DataFrame:
    """Each meter's balance and last-seen time after replaying, in time order, its
    reports (a reported balance replaces the balance; every report sets last seen)
    and applied credits (added).  At equal times reports come first and, among them,
    the lower balance last; a credit at the same time as the last report counts."""
    rep = accepted_raw.where(F.col("balance_kwh").isNotNull())
    last_report = rep.groupBy("meter_serial").agg(
        F.max_by(F.struct("received_ts", "balance_kwh"),
                 F.struct(F.col("received_ts"), (-F.col("balance_kwh")).alias("nb"))).alias("lr"))
    seen = accepted_raw.groupBy("meter_serial").agg(F.max("received_ts").alias("_seen"))
    c = credits.select("meter_serial", F.col("applied_at").alias("c_at"), "kwh_added")
    cr = (c.join(last_report, "meter_serial", "left")
          .where(F.col("lr").isNull() | (F.col("c_at") >= F.col("lr.received_ts")))
          .groupBy("meter_serial").agg(F.sum("kwh_added").alias("_credit")))
    j = meters.join(last_report, "meter_serial", "left").join(cr, "meter_serial", "left").join(seen, "meter_serial", "left")
    base = F.coalesce(F.col("lr.balance_kwh"), F.col("balance_kwh"))
    return j.select("meter_serial",
                    (base + F.coalesce(F.col("_credit"), F.lit(0))).cast(DecimalType(12, 3)).alias("balance_kwh"),
                    F.coalesce(F.col("_seen"), F.col("last_seen_at")).alias("last_seen_at"))


def close_credit_books(ledger: DataFrame, customers: DataFrame, last_day: dt.date) -> DataFrame:
    """Per distribution company and day: money taken, energy sold, energy loaded onto
    meters, and energy still owed at the end of the day.

    Paid and applied transactions are sales.  An applied one is loaded when it was applied
    (when it was made, if that time is missing); a paid one is still owed.  Every company
    with a sale, and the null group of sales without one, has a row for each day from the
    first movement of all to ``last_day``.
    """
    none = {"sold_naira": "decimal(12,2)", "sold_kwh": "decimal(12,3)", "loaded_kwh": "decimal(12,3)"}

    def entry(day: Column, **amounts: str) -> Column:
        return F.struct(day.alias("day"), *[F.coalesce(F.col(amounts[n]) if n in amounts else F.lit(0), F.lit(0)).cast(t)
                                            .alias(n) for n, t in none.items()])

    sold = entry(F.to_date("created_at"), sold_naira="amount_naira", sold_kwh="kwh")
    loaded = entry(F.when(F.col("status") == "applied", F.to_date(F.coalesce("applied_at", "created_at"))), loaded_kwh="kwh")
    entries = (ledger.where(F.col("status").isin("paid", "applied"))
               .join(customers.select("customer_id", "disco"), "customer_id", "left")
               .select("disco", F.inline(F.array(sold, loaded))).where("day is not null")
               .groupBy("disco", "day").agg(*[F.sum(n).alias(n) for n in none]))
    first_day = entries.agg(F.min("day")).first()[0] or last_day
    days = [first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)]
    quiet = entries.select("disco").distinct().select(
        "disco", F.explode(F.array(*map(F.lit, days)).cast("array<date>")).alias("day"),
        *[F.lit(0).cast(t).alias(n) for n, t in none.items()])
    so_far = Window.partitionBy("disco").orderBy("day")
    return (entries.unionByName(quiet).where(F.col("day") <= F.lit(last_day)).groupBy("disco", "day")
            .agg(F.sum("sold_naira").cast("decimal(22,2)").alias("sold_naira"),
                 *[F.sum(n).cast("decimal(22,3)").alias(n) for n in ("sold_kwh", "loaded_kwh")])
            .withColumn("outstanding_kwh", F.sum(F.col("sold_kwh") - F.col("loaded_kwh")).over(so_far).cast("decimal(22,3)")))


def recent_transactions(ledger: DataFrame, k: int = 100) -> DataFrame:
    """Each meter's newest ``k`` transactions, tokens shown in groups of four digits."""
    w = Window.partitionBy("meter_serial").orderBy(F.col("created_at").desc(), F.col("txn_id").desc())
    r = ledger.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("meter_serial", F.col("rank").cast("int"), "txn_id", "amount_naira", "kwh",
                    F.regexp_replace("token", r"(\d{4})(?=\d)", "$1-").alias("token_display"),
                    "status", "provider", "created_at", "applied_at")


def pending_credits(ledger: DataFrame, meters: DataFrame) -> DataFrame:
    """Paid, not yet loaded credits of live meters, oldest first per meter."""
    live = meters.where(F.col("status") != "decommissioned").select("meter_serial")
    p = ledger.where(F.col("status") == "paid").join(live, "meter_serial", "left_semi")
    w = Window.partitionBy("meter_serial").orderBy(F.col("created_at").asc(), F.col("txn_id").asc())
    return p.select("meter_serial", F.row_number().over(w).cast("int").alias("position"), "txn_id", "kwh", "token",
                    "created_at")


def reconcile_balances(readings: DataFrame, ledger: DataFrame) -> DataFrame:
    """What each meter's balance should have done between its first and last reading, against
    what it did: credits applied in that time add to it, energy used takes from it.

    ``unexplained_kwh`` is the rest: energy that the meter did not charge for (above 0), or
    credits that it lost (below 0).  Readings without a register value or a balance are
    left out, and so are meters without any other.
    """
    state = F.struct("ts", "balance_kwh", "energy_kwh")
    spans = (readings.where(F.col("energy_kwh").isNotNull() & F.col("balance_kwh").isNotNull())
             .groupBy("meter_serial").agg(F.min_by(state, "ts").alias("opening"), F.max_by(state, "ts").alias("closing")))
    credited = (ledger.where((F.col("status") == "applied") & F.col("applied_at").isNotNull())
                .select("meter_serial", "applied_at", "kwh").join(spans, "meter_serial")
                .where((F.col("applied_at") > F.col("opening.ts")) & (F.col("applied_at") <= F.col("closing.ts")))
                .groupBy("meter_serial").agg(F.sum("kwh").alias("credited")))
    used, added = F.col("used_kwh"), F.col("credited_kwh")
    opening, closing = F.col("opening_balance_kwh"), F.col("closing_balance_kwh")
    return (spans.join(credited, "meter_serial", "left")
            .select("meter_serial", F.col("opening.ts").alias("opening_ts"), F.col("closing.ts").alias("closing_ts"),
                    F.col("opening.balance_kwh").alias("opening_balance_kwh"),
                    F.col("closing.balance_kwh").alias("closing_balance_kwh"),
                    (F.col("closing.energy_kwh") - F.col("opening.energy_kwh")).cast("decimal(15,3)").alias("used_kwh"),
                    F.coalesce("credited", F.lit(0)).cast("decimal(22,3)").alias("credited_kwh"))
            .withColumn("unexplained_kwh", (closing - (opening + added - used)).cast("decimal(24,3)")))


# --------------------------------------------------------------------------- sign-ups
# How many sign-ups one task decides in order: some megabytes.
REPLAYED_AT_ONCE = 100_000


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _accepted_in_order(pending: DataFrame, waiting: int) -> DataFrame:
    """The signup_ids accepted among the earliest ``REPLAYED_AT_ONCE`` of ``waiting`` candidates."""
    if waiting > REPLAYED_AT_ONCE:
        last = F.percentile_approx("signup_id", REPLAYED_AT_ONCE / waiting, 10 * waiting // REPLAYED_AT_ONCE)
        pending = pending.where(F.col("signup_id") <= pending.select(last).first()[0])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meters, phones = {}, {}
        for batch in batches:
            accepted = []
            for signup, meter, phone in zip(*(column.to_pylist() for column in batch.columns)):
                if meters.get(meter, signup) == signup == phones.get(phone, signup):
                    meters[meter] = phones[phone] = signup
                    accepted.append(signup)
            yield pa.record_batch({"signup_id": pa.array(accepted, pa.int64())})

    return (pending.select("signup_id", "meter_serial", "phone").repartition(1).sortWithinPartitions("signup_id")
            .mapInArrow(decide, "signup_id long"))


def link_customers(signups: DataFrame, customers: DataFrame, meters: DataFrame,
                   taken_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide sign-ups in signup_id order, each seeing earlier accepted ones.

    Missing fields (the signup_id among them), unknown meters and meters that have an
    owner are refused at once, and phones of stored customers are out.  The rest compete
    for meters and phones in rounds: the earliest candidate of both its meter and its
    phone is accepted, and all others on that meter or phone are out; a refused sign-up
    reserves nothing.  In a long chain, where each waits for the one before, such a round
    settles little.  Once one settles less than half, the next takes the earliest
    ``REPLAYED_AT_ONCE`` of those left and decides them one by one.  A refused sign-up
    counts as ``meter_linked`` if an earlier one got its meter, else as ``phone_in_use``.
    Each round is checkpointed.  Returns (outcomes, new customers), whose ids lie above
    every ``customer_id`` of ``taken_ids``, by default those of ``customers``.
    """
    ensure_checkpoint_dir(signups.sparkSession)
    s = signups.select("signup_id", "full_name", "phone", "email", "address", "disco", "meter_serial",
                       "signed_up_at")
    m = meters.select("meter_serial", F.col("customer_id").alias("_owner"), F.lit(True).alias("_known"))
    used = customers.select("phone").distinct().withColumn("_used", F.lit(True))
    s = s.join(m, "meter_serial", "left").join(used, "phone", "left")
    static = (F.when(F.col("signup_id").isNull() | _blank(F.col("full_name")) | _blank(F.col("phone"))
                     | _blank(F.col("meter_serial")), "missing_field")
              .when(F.col("_known").isNull(), "meter_not_found")
              .when(F.col("_owner").isNotNull(), "meter_linked"))
    s = s.withColumn("outcome", static).drop("_owner", "_known").checkpoint(eager=True)
    pending = s.where(F.col("outcome").isNull() & F.col("_used").isNull())
    accepted = s.where(F.lit(False))
    before = None
    while waiting := pending.count():
        if before is None or 2 * waiting <= before:
            first = [pending.groupBy(column).agg(F.min("signup_id").alias("signup_id")).select("signup_id")
                     for column in ("meter_serial", "phone")]
            ids = first[0].join(first[1], "signup_id")
        else:
            ids = _accepted_in_order(pending, waiting)
        before = waiting
        won = pending.join(ids, "signup_id", "left_semi").select(*s.columns).checkpoint(eager=True)
        accepted = accepted.unionByName(won)
        for column in ("meter_serial", "phone"):
            pending = pending.join(won.select(column), column, "left_anti")
        pending = pending.checkpoint(eager=True)
    links = accepted.select("meter_serial", F.col("signup_id").alias("_linked_by"))
    late = (F.when(F.col("_linked_by") == F.col("signup_id"), "linked")
            .when(F.col("_linked_by") < F.col("signup_id"), "meter_linked").otherwise("phone_in_use"))
    outcomes = s.join(links, "meter_serial", "left").select(
        "signup_id", "meter_serial", "phone", F.coalesce("outcome", late).alias("outcome"))
    taken_ids = customers if taken_ids is None else taken_ids
    top = taken_ids.select(F.coalesce(F.max("customer_id"), F.lit(0))).scalar()
    new_customers = accepted.select(
        (top + F.col("signup_id")).cast("long").alias("customer_id"), "full_name", "phone", "email", "address",
        "disco", F.col("signed_up_at").alias("created_at"), "meter_serial")
    return outcomes, new_customers


def link_meters(meters: DataFrame, new_customers: DataFrame) -> DataFrame:
    """Set ``customer_id`` on meters linked by accepted sign-ups."""
    links = new_customers.select("meter_serial", F.col("customer_id").alias("_new"))
    return (meters.join(links, "meter_serial", "left")
            .withColumn("customer_id", F.coalesce("_new", "customer_id")).drop("_new"))


# Reference SQL over the raw tables registered as views under their names.
PREPAID_OWNERS_SQL = """
SELECT m.meter_serial, m.tariff_naira_kwh, m.balance_kwh, m.status, m.last_seen_at, c.full_name, c.phone
FROM prepaid_meters m LEFT JOIN prepaid_customers c ON c.customer_id = m.customer_id
"""

PENDING_CREDITS_SQL = """
SELECT l.meter_serial,
       CAST(ROW_NUMBER() OVER (PARTITION BY l.meter_serial ORDER BY l.created_at, l.txn_id) AS INTEGER) AS position,
       l.txn_id, l.kwh, l.token, l.created_at
FROM credit_ledger l JOIN prepaid_meters m ON m.meter_serial = l.meter_serial
WHERE l.status = 'paid' AND m.status <> 'decommissioned'
"""
