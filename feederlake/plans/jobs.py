"""Batch jobs that write tables: ingest of messages and prepaid reports, registry
changes and purges, rollup refresh, compaction and CSV export.

Each job works against a ``TableStore``; ``in_new_workspace`` gives it a fresh
folder under the session's checkpoint folder.  Reruns on the same input change
nothing: appends anti-join on their keys first, snapshots are replaced whole.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.numeric import plain_number
from ..operators import ingest as I
from ..operators import prepaid as P
from ..operators import registry as REG
from ..operators import rollups as RU
from ..sources import messages as M
from ..sources.tables import READING_COLUMNS, SCHEMAS
from .growing import ReadingTables, batch_key
from .store import TableStore
from .workspace import new_workspace


class IngestJob:
    """Message log -> readings (partitioned by event date), dead letters, registry, counters.

    Batches may come in any order, and one that comes again changes nothing."""

    def __init__(self, store: TableStore, vendor_topic: str = M.VENDOR_TOPIC):
        self.store = store
        self.vendor_topic = vendor_topic
        self.tables = ReadingTables(store, vendor_topic).resume()

    @classmethod
    def in_new_workspace(cls, spark: SparkSession, **kw) -> "IngestJob":
        return cls(TableStore(spark, new_workspace(spark, "ingest")), **kw)

    def readings(self) -> DataFrame:
        return self.tables.readings().drop("seq", "entry")

    def dead_letters(self) -> DataFrame | None:
        letters = self.store.read("dead_letters")
        return letters if letters is None else letters.drop("part", "arrived").dropDuplicates(["seq", "entry"])

    def registry(self) -> DataFrame | None:
        return self.store.read("registry")

    def run(self, messages: DataFrame, registry: DataFrame | None = None) -> DataFrame:
        """Ingest one batch of messages; returns the run's counters (one row)."""
        store, batch = self.store, batch_key(messages)
        # Keep the payload only where a dead letter needs its excerpt, then cut the
        # lineage once: readings, dead letters and registry updates all read this.
        n = M.normalize(messages, self.vendor_topic)
        n = n.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))).checkpoint(eager=True)
        known = self.tables.held_keys()
        self.tables.add_entries(n, batch)
        arrivals = self.tables.batch_readings(batch)

        rejected = M.rejections(n)
        counted = rejected.where(F.lit(not store.has_part("dead_letters", batch)))
        store.write_parts(rejected.select("*", F.to_date("received_ts").alias("arrived"), F.lit(batch).alias("part")),
                          "dead_letters", [batch], "arrived")

        current = self.registry()
        if current is None:
            current = registry
        if current is not None:
            # All accepted readings, not only new ones: a replay after a crash finds its readings stored
            # but their meters perhaps not yet registered.
            store.write_snapshot(REG.tag_controllers(REG.auto_register(current, arrivals), I.routed(n)), "registry")

        stats = I.ingest_stats(messages, I.unseen(arrivals, known), counted, self.vendor_topic) \
            .withColumn("run_at", F.current_timestamp())
        store.append(stats, "ingest_stats")
        return store.read("ingest_stats").orderBy(F.col("run_at").desc()).limit(1).drop("run_at")


class PrepaidReportJob:
    """Prepaid reports -> readings by day, refused reports, meter balances."""

    def __init__(self, store: TableStore, meters: DataFrame, credits: DataFrame):
        """``meters`` is the registry that balances start from, ``credits`` the applied ones."""
        self.store, self.meters, self.credits = store, meters, credits

    def run(self, reports: DataFrame, batch_id: int = 0) -> None:
        """Ingest one batch.  A batch that runs again, under the same id, changes nothing."""
        store = self.store
        accepted = P.accepted_reports(reports, self.meters).checkpoint(eager=True)
        add_prepaid_readings(store, accepted)
        quarantine_reports(store, reports, self.meters, batch_id)

        deciding = P.deciding_reports(accepted)
        known = store.read("deciding_reports", deciding.schema)
        if known is not None:
            deciding = P.deciding_reports(known.unionByName(deciding))
        deciding = store.write_snapshot(deciding, "deciding_reports")
        balances = P.prepaid_balances(self.meters, deciding, self.credits)
        store.write_snapshot(P.with_balances(self.meters, balances), "prepaid_meters")

    def readings(self) -> DataFrame:
        return self.store.read("prepaid_readings", PREPAID_READINGS).select(*P.REPORT_COLUMNS)


PREPAID_READINGS = StructType([*SCHEMAS["device_reports"].fields, StructField("day", DateType())])


def add_prepaid_readings(store: TableStore, accepted: DataFrame) -> DataFrame:
    """Store the accepted reports that are not stored yet; returns the batch's readings."""
    new = P.first_reports(accepted).withColumn("day", F.to_date("ts")).checkpoint(eager=True)
    stored = store.read("prepaid_readings", new.schema)
    store.append(I.unseen(new, stored, ["meter_serial", "ts"], "day"), "prepaid_readings", ["day"])
    return new


def quarantine_reports(store: TableStore, reports: DataFrame, meters: DataFrame, batch_id: int = 0) -> DataFrame:
    """Write the refused reports of a batch, in place of those that an earlier run of the
    same batch wrote; returns the quarantine table."""
    refused = P.refused_reports(reports, meters).withColumn("batch", F.lit(batch_id))
    store.swap_partitions(refused, "refused_reports", "batch", values=[batch_id])
    return store.read("refused_reports", refused.schema)


def update_prepaid_registry(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Bring the prepaid registry up to date: staff changes, then sign-ups, then reports and
    credits, each on the result of the one before.

    Writes the new registry, the customers with the new ones added, and the refused staff
    changes and sign-ups with their reasons.  Returns the registry.
    """
    changes = tables["prepaid_changes"]
    store.write_snapshot(P.refused_prepaid_changes(changes), "refused_changes")
    meters = P.merge_prepaid_meters(tables["prepaid_meters"], changes).drop("is_new")

    customers = tables["prepaid_customers"]
    # Ledgers and attempts may name customers who are not stored; their ids stay theirs.
    named = [tables[name].select("customer_id")
             for name in ("prepaid_customers", "prepaid_meters", "credit_ledger", "token_attempts")]
    outcomes, new = P.link_customers(tables["portal_signups"], customers, meters, reduce(DataFrame.union, named))
    store.write_snapshot(outcomes.where(F.col("outcome") != "linked").withColumnRenamed("outcome", "reason"),
                         "refused_signups")
    store.write_snapshot(customers.unionByName(new.select(*customers.columns)), "prepaid_customers")
    meters = P.link_meters(meters, new).checkpoint(eager=True)

    credits = P.applied_credits(P.credit_attempts(tables["token_attempts"], tables["credit_ledger"], meters))
    balances = P.prepaid_balances(meters, P.accepted_reports(tables["device_reports"], meters), credits)
    return store.write_snapshot(P.with_balances(meters, balances), "prepaid_meters")


def change_registry(store: TableStore, registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay changes in change_id order; write the new registry and the refused changes,
    and return the outcome of every change."""
    final, outcomes = REG.replay_changes(registry, changes)
    refused = outcomes.where(F.col("outcome").isin("missing_field", "invalid_status", "not_found", "unknown_action"))
    store.write_snapshot(refused.select("change_id", "changed_at", "action", "meter_id", F.col("outcome").alias("reason")),
                         "refused_changes")
    store.write_snapshot(final, "registry")
    return outcomes


# Tables that hold rows of meters, with the date column that partitions them.
METER_TABLES = {"readings": "meter_date", "meter_events": "event_date", "rollup_15min": "bucket_date",
                "rollups_15min": "bucket_date", "rollup_daily": "day", "dar_daily": "day", "latest_by_date": "meter_date"}


def purge_meters(store: TableStore, registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove purged meters from the registry and from every table of ``store`` that holds
    rows of them; returns the rows removed per change.  Only dates on which a purged
    meter has rows are rewritten.  What they replace stays in ``_replaced-`` folders,
    unseen by readers, for the storage's own clean-up."""
    outcomes = change_registry(store, registry, changes.where(F.col("action") == "purge"))
    counts = store.write_snapshot(
        REG.purge_counts(outcomes, store.read("readings"), store.read("meter_events")), "purges")
    purged = counts.where(F.col("outcome") == "purged").select("meter_id").distinct()
    remove_meters(store, purged)
    return counts


def remove_meters(store: TableStore, purged: DataFrame) -> None:
    """Remove all rows of the meters ``purged`` (meter_id) from the tables in ``METER_TABLES``."""
    for name, date in METER_TABLES.items():
        table = store.read(name)
        if table is None:
            continue
        dates = [row[date] for row in table.join(purged, "meter_id", "left_semi").select(date).distinct().collect()]
        if dates:
            kept = table.where(F.col(date).isin(dates)).join(purged, "meter_id", "left_anti")
            store.swap_partitions(kept, name, date, values=dates)


class RollupTables:
    """The stored rollups: built in full once, then refreshed over trailing windows.  Without
    readings, or without prepaid reports, the rollups made from them are left alone."""

    # Table: time column, partition column, and how far back a refresh starts and ends.
    WINDOWS = {
        "rollup_15min": ("bucket", "bucket_date", dt.timedelta(days=3), dt.timedelta(minutes=15)),
        "rollup_daily": ("day", "day", dt.timedelta(days=7), dt.timedelta(days=1)),
        "prepaid_daily_usage": ("day", "day", dt.timedelta(days=3), dt.timedelta(hours=1)),
    }

    def __init__(self, store: TableStore):
        self.store = store

    def build(self, readings: DataFrame | None = None, reports: DataFrame | None = None) -> None:
        if readings is not None:
            r15 = RU.rollup_15min(readings).withColumn("bucket_date", F.to_date("bucket"))
            self.store.append(r15, "rollup_15min", ["bucket_date"])
            self.store.append(RU.rollup_daily(self.store.read("rollup_15min", r15.schema)), "rollup_daily", ["day"])
        if reports is not None:
            self.store.append(P.daily_usage(reports), "prepaid_daily_usage", ["day"])

    def refresh(self, as_of: dt.datetime, readings: DataFrame | None = None,
                reports: DataFrame | None = None) -> None:
        """Recompute each table's window before ``as_of`` from what is known now; the
        readings carry their partition column ``meter_date``.  Rows
        outside it stay as they are, and so do the files of other dates."""
        if readings is not None:
            self._replace("rollup_15min", as_of, lambda dates: RU.rollup_15min(
                readings.where(F.col("meter_date").isin(dates))))
            self._replace("rollup_daily", as_of, lambda dates: RU.rollup_daily(
                self.store.read("rollup_15min").where(F.col("bucket_date").isin(dates))))
        if reports is not None:
            self._replace("prepaid_daily_usage", as_of, lambda dates: P.daily_usage(
                reports.where(F.to_date("ts").isin(dates))))

    def _replace(self, name: str, as_of: dt.datetime, compute) -> None:
        column, partition, start, end = self.WINDOWS[name]
        lo, hi = RU.refresh_window(as_of, start, end)
        dates = [lo.date() + dt.timedelta(days=n) for n in range((hi.date() - lo.date()).days + 1)]
        fresh = compute(dates).withColumn(partition, F.to_date(column))
        stored = self.store.read(name, fresh.schema).where(F.col(partition).isin(dates))
        self.store.swap_partitions(RU.refresh_rollup(stored, fresh, column, lo, hi), name, partition, dates)


def export_readings_csv(readings: DataFrame, start: dt.date, end: dt.date, folder: str,
                        meter_id: str | None = None) -> None:
    """CSV with a header and 20 columns of readings whose UTC date lies in
    [start, end], ordered by meter then time; NULLs are empty fields and times are
    ISO-8601 UTC with milliseconds.  A global sort range-partitions the rows, so
    file order follows (meter_id, meter_ts) without a single task."""
    date = F.col("meter_date") if "meter_date" in readings.columns else F.to_date("meter_ts")
    r = readings.where((date >= F.lit(start)) & (date <= F.lit(end)))
    if meter_id is not None:
        r = r.where(F.col("meter_id") == meter_id)
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
    cols = [c for c in READING_COLUMNS if c != "controller_id"]
    out = r.select(*[F.date_format(c, iso).alias(c) if c in ("meter_ts", "received_ts") else plain_number(c).alias(c)
                     if dict(r.dtypes)[c] == "double" else F.col(c).cast("string") for c in cols])
    (out.orderBy("meter_id", "meter_ts").write.mode("errorifexists").option("header", True)
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))


def compact_readings(store: TableStore, as_of: dt.datetime, name: str = "readings",
                     keep_days: int = 7) -> list[str]:
    """Rewrite event dates that began more than ``keep_days`` before ``as_of`` into large
    files clustered by meter, newest first.  Rows do not change and newer dates are not
    touched.  A date is rewritten again only once it holds files that compaction did not
    write.  Returns the partition folders rewritten."""
    cutoff = as_of - dt.timedelta(days=keep_days)
    old = store.read(name).where(F.col("meter_date") < F.lit(cutoff))

    def files(table: DataFrame) -> DataFrame:
        return table.select("meter_date", F.col("_metadata.file_name").alias("file_name")).distinct()

    done = store.read("compacted_files")
    loose = files(old) if done is None else files(old).join(done, ["meter_date", "file_name"], "left_anti")
    dates = [row.meter_date for row in loose.select("meter_date").distinct().collect()]
    if not dates:
        return []
    clustered = (old.where(F.col("meter_date").isin(dates)).repartitionByRange("meter_date", "meter_id", "meter_ts")
                 .sortWithinPartitions("meter_date", "meter_id", F.col("meter_ts").desc()))
    swapped = store.swap_partitions(clustered, name, "meter_date", clustered=True)
    store.append(files(store.read(name).where(F.col("meter_date").isin(dates))), "compacted_files")
    return swapped
