"""Ready-to-run queries over a folder of raw tables: ``fn(spark, root) -> DataFrame``.

Each function loads the raw tables it needs from ``root`` (``<root>/<table>.parquet``)
with explicit schemas and runs one operator with the parameters of the reporting
snapshot below; days, companies and meters can be given by keyword.

Reports read stored tables: the readings, the rollups, daily DAR and the latest
readings, each partitioned by date where it has one, are written once per input
and shared by all sessions.  Jobs that change tables work in a fresh folder under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Thresholds, configure
from ..operators import compliance as R
from ..operators import forecast as FC
from ..operators import ingest as I
from ..operators import monitoring as MON
from ..operators import prepaid as P
from ..operators import registry as REG
from ..operators import rollups as RU
from ..sources import hooks as H
from ..sources import messages as M
from ..sources.tables import READING_COLUMNS, load, table_path
from .derived import RULES_VERSION, derived, fingerprint
from .growing import ReadingTables, reading_tables
from .jobs import IngestJob, PrepaidReportJob, RollupTables, change_registry, quarantine_reports
from .jobs import compact_readings as compact
from .jobs import export_readings_csv as export
from .jobs import purge_meters as purge
from .jobs import remove_meters
from .jobs import update_prepaid_registry as update_prepaid
from .store import TableStore
from .workspace import new_workspace, shared_folder

UTC = dt.timezone.utc


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


@dataclass(frozen=True)
class Snapshot:
    """The reporting snapshot: one as-of time and the report dates derived from it."""

    as_of: dt.datetime = _ts("2026-03-08T23:59:00")
    today: dt.date = dt.date(2026, 3, 8)
    detail_day: dt.date = dt.date(2026, 3, 5)
    compliance_day: dt.date = dt.date(2026, 3, 7)
    gaps_first: dt.date = dt.date(2026, 3, 5)
    gaps_last: dt.date = dt.date(2026, 3, 8)
    period_first: dt.date = dt.date(2026, 3, 1)
    matrix_first: dt.date = dt.date(2026, 3, 2)
    export_first: dt.date = dt.date(2026, 3, 2)
    export_last: dt.date = dt.date(2026, 3, 4)
    month: dt.date = dt.date(2026, 3, 1)
    first_build: dt.datetime = _ts("2026-03-06T00:00:00")
    first_daily_build: dt.datetime = _ts("2026-03-06T12:00:00")
    daily_refresh: dt.datetime = _ts("2026-03-09T00:00:00")
    first_usage_build: dt.datetime = _ts("2026-03-07T00:00:00")
    usage_refresh: dt.datetime = _ts("2026-03-09T01:00:00")
    acceptance_start: dt.datetime = _ts("2026-03-05T00:00:00")
    acceptance_end: dt.datetime = _ts("2026-03-07T00:00:00")
    last_run: dt.datetime = _ts("2026-03-07T00:00:00")
    realtime_cutoff: dt.datetime = _ts("2026-03-07T00:00:00")


SNAP = Snapshot()


# Raw tables behind everything that joins readings with the registry.
REGISTRY_SOURCES = ("meter_messages", "feeder_meters")


# --------------------------------------------------------------------------- shared inputs
class Inputs:
    """Lazily built DataFrames of one query over one data folder."""

    def __init__(self, spark: SparkSession, root: str, cfg: Thresholds = DEFAULT, snap: Snapshot = SNAP):
        self.spark = configure(spark)
        self.root = root
        self.cfg = cfg
        self.snap = snap
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.root, name)
        return self._cache[name]

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def messages(self) -> DataFrame:
        return self.table("meter_messages")

    @property
    def normalized(self) -> DataFrame:
        return self._memo("normalized", lambda: M.normalize(self.messages))

    def stored(self, name: str, build, sources: tuple[str, ...] = ("meter_messages",),
               partition_by: list[str] | None = None, schema=None, **params) -> DataFrame:
        """A derived table, written once for this input and these parameters."""
        return self._memo((name, tuple(sorted(params.items()))), lambda: derived(
            self.spark, self.root, list(sources), name, build, partition_by, schema, **params))

    @property
    def reading_tables(self) -> ReadingTables:
        """The stored tables made from the message log, with newly arrived files added."""
        path = table_path(self.root, "meter_messages")
        folder = hashlib.sha256(f"{RULES_VERSION}|{path}".encode()).hexdigest()[:20]
        return self._memo("reading_tables", lambda: reading_tables(
            self.spark, f"{shared_folder(self.spark)}/derived/log-{folder}", path))

    @property
    def readings_by_date(self) -> DataFrame:
        """All readings (first arrival per meter and device time), partitioned by ``meter_date``."""
        return self._memo("readings", lambda: self.reading_tables.readings().drop("seq", "entry"))

    @property
    def readings(self) -> DataFrame:
        return self.readings_by_date.select(*READING_COLUMNS)

    def readings_on(self, first: dt.date, last: dt.date | None = None) -> DataFrame:
        """Readings of the days [first, last]; only their partitions are read."""
        day = F.col("meter_date")
        return self.readings_by_date.where((day >= F.lit(first)) & (day <= F.lit(last or first)))

    @property
    def visible(self) -> DataFrame:
        return MON.visible(self.readings_by_date, self.snap.as_of)

    def visible_on(self, first: dt.date, last: dt.date | None = None) -> DataFrame:
        return MON.visible(self.readings_on(first, last), self.snap.as_of)

    @property
    def registry(self) -> DataFrame:
        """feeder_meters plus auto-registered meters."""
        return self.stored("registry", lambda: self.reading_tables.registry(self.table("feeder_meters")), REGISTRY_SOURCES)

    @property
    def tagged_registry(self) -> DataFrame:
        """The registry with the gateway that each meter publishes through."""
        return self.stored("tagged_registry", lambda: REG.tag_controllers(self.registry, self.reading_tables.gateways()),
                           REGISTRY_SOURCES)

    @property
    def latest_by_date(self) -> DataFrame:
        """Each meter's latest reading of each date."""
        def build(days):
            readings = MON.visible(self.reading_tables.readings(days), self.snap.as_of)
            return MON.latest_readings(readings).withColumn("meter_date", F.to_date("meter_ts"))
        return self.reading_tables.by_date("latest_by_date", "meter_date", build, as_of=self.snap.as_of)

    @property
    def latest(self) -> DataFrame:
        """The latest reading of every meter, from those of each date."""
        return self.stored("latest_readings", lambda: MON.latest_readings(self.latest_by_date), as_of=self.snap.as_of)

    @property
    def status(self) -> DataFrame:
        return self._memo("status", lambda: MON.meter_status(self.registry, self.latest, self.snap.as_of))

    def rollups(self, as_of: dt.datetime | None = None) -> DataFrame:
        """Both 15-minute rollups side by side, partitioned by ``bucket_date``: of all
        readings, or of those that had arrived by ``as_of``."""
        def build(days):
            readings = self.reading_tables.readings(days)
            readings = readings if as_of is None else MON.visible(readings, as_of)
            return RU.rollups_15min(readings, self.cfg).withColumn("bucket_date", F.to_date("bucket"))
        return self._memo(("rollups", as_of), lambda: self.reading_tables.by_date(
            "rollups_15min", "bucket_date", build, as_of=as_of, cfg=self.cfg))

    @property
    def r15(self) -> DataFrame:
        return self.rollups(self.snap.as_of).select(*RU.ROLLUP_15_COLUMNS)

    def uptime_on(self, first: dt.date, last: dt.date | None = None) -> DataFrame:
        """Uptime buckets of the days [first, last]."""
        day = F.col("bucket_date")
        return (self.rollups(self.snap.as_of).where((day >= F.lit(first)) & (day <= F.lit(last or first)))
                .select(*RU.UPTIME_COLUMNS))

    @property
    def dar(self) -> DataFrame:
        """Daily DAR, partitioned by ``day``.  Meters that registered themselves all have the
        same interval, so a date depends on its own rollup and the given registry."""
        def build(days):
            rollup = self.rollups(self.snap.as_of).where(F.col("bucket_date").cast("string").isin(days))
            return MON.dar_daily(rollup, self.registry)
        return self._memo("dar", lambda: self.reading_tables.by_date(
            "dar_daily", "day", build, as_of=self.snap.as_of, meters=fingerprint(self.spark, self.root, ["feeder_meters"])))

    def report(self, name: str, build, **params) -> DataFrame:
        """A report table, written for its parameters at this snapshot and read back."""
        return self.stored(name, build, REGISTRY_SOURCES, as_of=self.snap.as_of, cfg=self.cfg, **params)

    @property
    def events(self) -> DataFrame:
        """Connection events, partitioned by ``event_date``."""
        return self.stored("meter_events", lambda: H.connection_events(self.table("broker_hooks"))
                           .withColumn("event_date", F.to_date("event_ts")), ("broker_hooks",), ["event_date"])

    # prepaid
    @property
    def prepaid_meters(self) -> DataFrame:
        return self.table("prepaid_meters")

    @property
    def accepted_reports(self) -> DataFrame:
        return self._memo("accepted", lambda: P.accepted_reports(self.table("device_reports"), self.prepaid_meters))

    @property
    def prepaid_readings(self) -> DataFrame:
        return self._memo("prepaid_readings", lambda: P.first_reports(self.accepted_reports))

    @property
    def credit_decisions(self) -> DataFrame:
        return self._memo("credit_decisions", lambda: P.credit_attempts(
            self.table("token_attempts"), self.table("credit_ledger"), self.prepaid_meters))

    @property
    def balances(self) -> DataFrame:
        return self._memo("balances", lambda: P.prepaid_balances(
            self.prepaid_meters, self.accepted_reports, P.applied_credits(self.credit_decisions)))


def _inputs(spark, root, **kw) -> Inputs:
    return Inputs(spark, root, **kw)


def _new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_workspace(spark, label))


def _of_meter(df: DataFrame, meter_id: str | None) -> DataFrame:
    return df if meter_id is None else df.where(F.col("meter_id") == meter_id)


# --------------------------------------------------------------------------- ingest
def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Reading entries of every message with their meter and gateway."""
    return M.route_messages(_inputs(spark, root).messages)


def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payload format of every routed entry."""
    return M.classify_payloads(_inputs(spark, root).messages)


def normalize_flat(spark: SparkSession, root: str) -> DataFrame:
    """Flat-format entries as canonical readings."""
    return M.normalize_flat(_inputs(spark, root).messages)


def normalize_nested(spark: SparkSession, root: str) -> DataFrame:
    """Nested-format entries as canonical readings."""
    return M.normalize_nested(_inputs(spark, root).messages)


def normalize_per_phase(spark: SparkSession, root: str) -> DataFrame:
    """Per-phase entries as canonical readings, device clocks repaired."""
    return M.normalize_per_phase(_inputs(spark, root).messages)


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages and entries with reason and excerpt."""
    return M.rejections(_inputs(spark, root).normalized)


def auto_register_meters(spark: SparkSession, root: str) -> DataFrame:
    """Registry with every unregistered reporting meter added as auto-registered."""
    return _inputs(spark, root).registry.select(
        "meter_id", "status", "expected_interval_s", "power_unit", "energy_unit", "feeder_name", "controller_id",
        "disco", "onboarded_at")


def tag_controllers(spark: SparkSession, root: str) -> DataFrame:
    """Each registry meter's gateway, filling only empty controller ids."""
    return _inputs(spark, root).tagged_registry.select("meter_id", "controller_id")


def ingest_meter_messages(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch ingest into a fresh store and return the stored readings."""
    job = IngestJob.in_new_workspace(spark)
    inp = _inputs(spark, root)
    job.run(inp.messages, inp.table("feeder_meters"))
    return job.readings().select(*READING_COLUMNS)


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counters of an ingest run over the whole message log into an empty store."""
    job = IngestJob.in_new_workspace(spark)
    inp = _inputs(spark, root)
    return job.run(inp.messages, inp.table("feeder_meters"))


def record_connection_events(spark: SparkSession, root: str) -> DataFrame:
    """Connect / disconnect events of device clients, added to the event log by date."""
    return _inputs(spark, root).events.drop("event_date")


def catch_up_stored_tables(spark: SparkSession, root: str, last_run: dt.datetime | None = None) -> DataFrame:
    """Add the messages received since the last run to the stored tables, however old their
    readings are; returns each rollup bucket that changed with its new values."""
    messages = _inputs(spark, root).messages
    tables = ReadingTables(_new_store(spark, "catch-up"))
    earlier = F.col("received_ts") <= F.lit(last_run or SNAP.last_run)
    tables.add(messages.where(earlier), "earlier")
    changed = tables.add_and_log(messages.where(~earlier), "new")
    return changed.select("meter_id", "bucket", "previous_count", *RU.ROLLUP_15_COLUMNS[2:])


def normalize_units(spark: SparkSession, root: str) -> DataFrame:
    """Readings of registered meters with power in kW and energy in kWh."""
    inp = _inputs(spark, root)
    return MON.normalize_units(inp.readings, inp.table("feeder_meters"))


# --------------------------------------------------------------------------- registry
def list_meters(spark: SparkSession, root: str, disco: str | None = None) -> DataFrame:
    """Registered meters not decommissioned, in feeder-name order."""
    return REG.list_meters(load(configure(spark), root, "feeder_meters"), disco)


def disco_counts(spark: SparkSession, root: str) -> DataFrame:
    """Feeders per distribution company."""
    return REG.disco_counts(load(configure(spark), root, "feeder_meters"))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the stored tables that break the schema's constraints."""
    inp = _inputs(spark, root)
    names = ["feeder_meters", "prepaid_customers", "prepaid_meters", "credit_ledger", "device_reports"]
    return REG.constraint_violations({n: inp.table(n) for n in names})


def _replay(spark: SparkSession, root: str, *actions: str) -> tuple[TableStore, DataFrame]:
    """Write the registry after the changes of these actions (all without any)."""
    inp = _inputs(spark, root)
    changes = inp.table("meter_changes")
    if actions:
        changes = changes.where(F.col("action").isin(*actions))
    store = _new_store(spark, "registry")
    return store, change_registry(store, inp.table("feeder_meters"), changes)


def apply_meter_changes(spark: SparkSession, root: str) -> DataFrame:
    """Replay every change in change_id order: write the new registry snapshot and the
    refused changes, remove all rows of purged meters from the stored tables, and return
    the snapshot read back."""
    store, outcomes = _replay(spark, root)
    _copy_meter_tables(_inputs(spark, root), store)
    remove_meters(store, outcomes.where(F.col("outcome") == "purged").select("meter_id").distinct())
    return store.read("registry").select(*REG.REPLAY_COLUMNS)


def _copy_meter_tables(inp: Inputs, store: TableStore) -> None:
    """Copy the tables that a purge changes, since other reports share them."""
    store.append(inp.readings_by_date, "readings", ["meter_date"])
    store.append(inp.events, "meter_events", ["event_date"])
    store.append(inp.rollups(), "rollups_15min", ["bucket_date"])
    store.append(RU.rollup_daily(inp.rollups()), "rollup_daily", ["day"])
    store.append(inp.dar, "dar_daily", ["day"])
    store.append(inp.latest_by_date, "latest_by_date", ["meter_date"])


def meter_changes_refused(spark: SparkSession, root: str) -> DataFrame:
    """The registry changes that a full replay refuses, with the reason, for staff to correct."""
    store, _ = _replay(spark, root)
    return store.read("refused_changes")


def meter_registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each meter's registry row with its validity, stored per batch of changes."""
    inp = _inputs(spark, root)
    return inp.stored("registry_history", lambda: REG.registry_history(inp.table("feeder_meters"), inp.table("meter_changes")),
                      ("feeder_meters", "meter_changes"))


def onboard_meters(spark: SparkSession, root: str) -> DataFrame:
    """Registry after the onboarding changes; refused ones are written beside it."""
    store, _ = _replay(spark, root, "onboard")
    return store.read("registry").select(*REG.REPLAY_COLUMNS)


def set_meter_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every status change."""
    _, outcomes = _replay(spark, root, "set_status")
    return outcomes.select("change_id", "meter_id", "outcome", "status_after")


def decommission_meters(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every decommission change; the registry is written with the new statuses."""
    _, outcomes = _replay(spark, root, "decommission")
    return outcomes.select("change_id", "meter_id", "outcome")


def purge_meters(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every purge with the readings and events removed."""
    inp = _inputs(spark, root)
    store = _new_store(spark, "purge")
    _copy_meter_tables(inp, store)
    return purge(store, inp.table("feeder_meters"), inp.table("meter_changes"))


# --------------------------------------------------------------------------- rollups
def rollup_15min(spark: SparkSession, root: str) -> DataFrame:
    """The stored 15-minute rollup of all readings."""
    return _inputs(spark, root).rollups().select(*RU.ROLLUP_15_COLUMNS)


def rollup_daily(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily rollup of the 15-minute rollup."""
    inp = _inputs(spark, root)
    rollup = inp.rollups()
    return inp.reading_tables.by_date("rollup_daily", "day", lambda days: RU.rollup_daily(
        rollup.where(F.col("bucket_date").cast("string").isin(days))))


def uptime_rollup_15min(spark: SparkSession, root: str) -> DataFrame:
    """The stored 15-minute uptime rollup of all readings."""
    return _inputs(spark, root).rollups().select(*RU.UPTIME_COLUMNS)


REFRESH_COLUMNS = ["meter_id", "bucket", "received_count", "avg_voltage_l1", "avg_current_l1", "avg_active_power",
                   "max_active_energy", "avg_latency_s", "max_latency_s", "buffered_count"]


def refresh_rollups(spark: SparkSession, root: str, t1: dt.datetime | None = None,
                    t2: dt.datetime | None = None) -> DataFrame:
    """Full build of the rollups at ``t1``, then a refresh of each one's trailing window
    at ``t2``; returns the 15-minute table."""
    store = _refreshed_rollups(_inputs(spark, root), t1 or SNAP.first_build, t2 or SNAP.as_of)
    return store.read("rollup_15min").select(*REFRESH_COLUMNS)


def refresh_daily_rollup(spark: SparkSession, root: str, t1: dt.datetime | None = None,
                         t2: dt.datetime | None = None) -> DataFrame:
    """As ``refresh_rollups``; returns the daily table, refreshed from the stored 15-minute
    one over its own window.  What came too late for that one stays missing."""
    store = _refreshed_rollups(_inputs(spark, root), t1 or SNAP.first_daily_build, t2 or SNAP.daily_refresh)
    return store.read("rollup_daily").select(*RU.DAILY_COLUMNS)


def _refreshed_rollups(inp: Inputs, t1: dt.datetime, t2: dt.datetime) -> TableStore:
    tables = RollupTables(_new_store(inp.spark, "rollups"))
    reports = inp.accepted_reports
    tables.build(MON.visible(inp.readings_by_date, t1), P.first_reports(MON.visible(reports, t1)))
    tables.refresh(t2, MON.visible(inp.readings_by_date, t2), P.first_reports(MON.visible(reports, t2)))
    return tables.store


def realtime_rollup_15min(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Stored buckets before the cutoff plus buckets computed live after it."""
    inp = _inputs(spark, root)
    cutoff = cutoff or inp.snap.realtime_cutoff
    recent = inp.readings_by_date.where(F.col("meter_date") >= F.lit(cutoff.date()))
    live = RU.rollup_15min(recent.where(F.col("meter_ts") >= F.lit(cutoff)))
    stored = inp.rollups(cutoff).select(*live.columns)
    return RU.realtime_rollup(stored, live, cutoff).select(*REFRESH_COLUMNS)


def chart_series(spark: SparkSession, root: str, day: dt.date | None = None, meter_id: str | None = None) -> DataFrame:
    """A day of 15-minute means, rounded for charting."""
    inp = _inputs(spark, root)
    day = day or inp.snap.detail_day
    return _of_meter(MON.chart_series(inp.rollups().where(F.col("bucket_date") == F.lit(day)), day), meter_id)


# --------------------------------------------------------------------------- monitoring
def meter_status(spark: SparkSession, root: str) -> DataFrame:
    """Live status of every meter not decommissioned."""
    return _inputs(spark, root).status.select(*MON.STATUS_COLUMNS)


def filter_status(spark: SparkSession, root: str, which: str = "offline", disco: str | None = None) -> DataFrame:
    """Meters by connectivity, in feeder-name order."""
    return MON.filter_status(_inputs(spark, root).status, which, disco)


def connectivity_counts(spark: SparkSession, root: str, disco: str | None = None) -> DataFrame:
    """Online, offline and never-reported counts."""
    return MON.connectivity_counts(_inputs(spark, root).status, disco)


def dar_15min(spark: SparkSession, root: str) -> DataFrame:
    """DAR per meter and 15-minute bucket."""
    inp = _inputs(spark, root)
    return MON.dar_15min(inp.r15, inp.registry)


def dar_daily(spark: SparkSession, root: str) -> DataFrame:
    """DAR per meter and day."""
    return _inputs(spark, root).dar


def dar_range(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Daily DAR over a look-back window with each meter's mean."""
    inp = _inputs(spark, root)
    return MON.dar_range(inp.dar, inp.snap.today, days)


def missing_buckets(spark: SparkSession, root: str, day: dt.date | None = None,
                    meter_id: str | None = None) -> DataFrame:
    """Under-filled 15-minute buckets of a day, empty ones included."""
    inp = _inputs(spark, root)
    day = day or inp.snap.detail_day
    start = MON.day_start(day)
    return MON.missing_buckets(_of_meter(inp.registry, meter_id), _of_meter(inp.visible_on(day), meter_id), start,
                               start + dt.timedelta(days=1))


def reading_gaps(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None,
                 meter_id: str | None = None) -> DataFrame:
    """Silences longer than twice the interval, per meter and day."""
    inp = _inputs(spark, root)
    first, last = first or inp.snap.gaps_first, last or inp.snap.gaps_last
    return MON.reading_gaps(_of_meter(inp.registry, meter_id), _of_meter(inp.visible_on(first, last), meter_id),
                            first, last, inp.snap.as_of)


def forecast_feeder_load(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Expected hourly load of each feeder for a day.  The forecast is stored, and beside it
    its error and that of repeating the day before, as far as the day's readings are in."""
    inp = _inputs(spark, root)
    day = day or inp.snap.today
    store = _new_store(spark, "forecast")
    hourly = store.write_snapshot(FC.hourly_load(inp.readings_on(day - dt.timedelta(days=FC.LEARNED_DAYS), day), day),
                                  "hourly_load")
    forecast = store.write_snapshot(FC.forecast_feeder_load(hourly, day), "forecast")
    methods = {"forecast": forecast, "repeat of the day before": FC.repeated_load(hourly, day)}
    errors = [FC.forecast_error(made, inp.readings_on(day)).withColumn("method", F.lit(name)) for name, made in methods.items()]
    store.write_snapshot(reduce(DataFrame.unionByName, errors), "forecast_errors")
    return forecast


def gap_summary(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Gap count and seconds per meter and day."""
    inp = _inputs(spark, root)
    first, last = first or inp.snap.gaps_first, last or inp.snap.gaps_last
    return MON.gap_summary(inp.registry, reading_gaps(spark, root, first, last), first, last, inp.snap.as_of)


def uptime_breakdown(spark: SparkSession, root: str, day: dt.date | None = None,
                     meter_id: str | None = None) -> DataFrame:
    """Seconds in and out of service, without supply and unaccounted on a day."""
    inp = _inputs(spark, root)
    day = day or inp.snap.detail_day
    return MON.uptime_breakdown(_of_meter(inp.registry, meter_id), _of_meter(inp.visible_on(day), meter_id), day,
                                inp.cfg)


def _since_yesterday(inp: Inputs) -> DataFrame:
    return inp.visible.where(F.col("meter_date") >= F.lit((inp.snap.as_of - dt.timedelta(days=1)).date()))


def stats_24h(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the last 24 hours per meter."""
    inp = _inputs(spark, root)
    return MON.stats_24h(inp.registry, _since_yesterday(inp), inp.snap.as_of)


def meter_detail(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows with live status and 24-hour statistics."""
    inp = _inputs(spark, root)
    return MON.meter_detail(inp.registry, inp.status, MON.stats_24h(inp.registry, _since_yesterday(inp), inp.snap.as_of))


def fleet_overview(spark: SparkSession, root: str, disco: str | None = None) -> DataFrame:
    """Dashboard rows of every live meter with today's DAR."""
    inp = _inputs(spark, root)
    return MON.fleet_overview(inp.status, inp.dar, inp.snap.today, disco)


def fleet_totals(spark: SparkSession, root: str, disco: str | None = None) -> DataFrame:
    """Fleet headline counts and today's mean DAR."""
    inp = _inputs(spark, root)
    return MON.fleet_totals(MON.fleet_overview(inp.status, inp.dar, inp.snap.today, disco))


def readings_page(spark: SparkSession, root: str, page: int = 1, limit: int = 100, order: str = "asc",
                  day: dt.date | None = None, meter_id: str | None = None) -> DataFrame:
    """One page of every meter's readings of a day."""
    inp = _inputs(spark, root)
    day = day or inp.snap.detail_day
    return MON.readings_page(_of_meter(inp.readings_on(day), meter_id), day, page, limit, order)


def latency_quantiles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per gateway and day."""
    return MON.latency_quantiles_daily(_inputs(spark, root).readings)


def meter_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily health rows per live meter over the reporting period, stored by day."""
    inp = _inputs(spark, root)
    s = inp.snap

    def build():
        gaps = MON.reading_gaps(inp.registry, inp.visible_on(s.period_first, s.today), s.period_first, s.today, s.as_of)
        summary = MON.gap_summary(inp.registry, gaps, s.period_first, s.today, s.as_of)
        return MON.meter_health_daily(inp.registry, inp.dar, inp.uptime_on(s.period_first, s.today), summary,
                                      s.period_first, s.today)
    return inp.stored("meter_health_daily", build, REGISTRY_SOURCES, ["day"], first=s.period_first, as_of=s.as_of)


# --------------------------------------------------------------------------- regulator reports
def live_tiles(spark: SparkSession, root: str, disco: str | None = None) -> DataFrame:
    inp = _inputs(spark, root)
    return R.live_tiles(inp.status, inp.cfg, disco)


def dar_compliant_count(spark: SparkSession, root: str, disco: str | None = None) -> DataFrame:
    inp = _inputs(spark, root)
    return R.dar_compliant_count(inp.status, inp.dar, inp.snap.today, inp.cfg, disco)


def consumption_today(spark: SparkSession, root: str, disco: str | None = None) -> DataFrame:
    inp = _inputs(spark, root)
    return R.consumption_today(inp.status, inp.uptime_on(inp.snap.today), inp.snap.today, disco)


def two_day_noncompliance(spark: SparkSession, root: str, disco: str | None = None) -> DataFrame:
    inp = _inputs(spark, root)
    return R.two_day_noncompliance(inp.status, inp.dar, inp.snap.today, inp.cfg, disco)


def seven_day_compliance(spark: SparkSession, root: str, disco: str | None = None) -> DataFrame:
    inp = _inputs(spark, root)
    return R.seven_day_compliance(inp.status, inp.dar, inp.snap.today, inp.cfg, disco)


def regulator_summary(spark: SparkSession, root: str, disco: str | None = None) -> DataFrame:
    inp = _inputs(spark, root)
    return R.regulator_summary(inp.status, inp.dar, inp.uptime_on(inp.snap.today), inp.snap.today, inp.cfg, disco)


def disco_summary(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return R.disco_summary(inp.status, inp.dar, inp.snap.today, inp.cfg)


def feeder_compliance(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    inp = _inputs(spark, root)
    day = day or inp.snap.compliance_day
    return R.feeder_compliance(inp.status, inp.dar, inp.uptime_on(day), day, inp.cfg)


def disco_compliance(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    return R.disco_compliance(feeder_compliance(spark, root, day))


def daily_compliance_report(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The regulator's daily report, stored per day."""
    inp = _inputs(spark, root)
    day = day or inp.snap.compliance_day
    return inp.report("daily_compliance_report", lambda: R.daily_compliance_report(
        inp.status, inp.dar, inp.uptime_on(day), day, inp.cfg), day=day)


def dar_matrix(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """DAR per feeder and day of a range, stored per range."""
    inp = _inputs(spark, root)
    first, last = first or inp.snap.matrix_first, last or inp.snap.today
    return inp.report("dar_matrix", lambda: R.dar_matrix(inp.status, inp.dar, first, last), first=first, last=last)


def month_to_date_matrix(spark: SparkSession, root: str, month: dt.date | None = None) -> DataFrame:
    """Hours with current per feeder and day of a month so far, stored per month."""
    inp = _inputs(spark, root)
    month = month or inp.snap.month
    days = R.month_days(month, inp.snap.as_of) or [month]
    return inp.report("month_to_date_matrix", lambda: R.month_to_date_matrix(
        inp.status, inp.uptime_on(days[0], days[-1]), month, inp.snap.as_of), month=month)


def restate_compliance_reports(spark: SparkSession, root: str, first: dt.date | None = None,
                               last: dt.date | None = None) -> DataFrame:
    """Corrections of the published feeder figures that late readings have changed, stored
    per range of days."""
    inp = _inputs(spark, root)
    first, last = first or inp.snap.period_first, last or inp.snap.today
    return inp.stored("restated_compliance", lambda: R.restated_compliance(
        inp.readings_on(first, last), inp.registry, cfg=inp.cfg), REGISTRY_SOURCES, first=first, last=last, cfg=inp.cfg)


def dar_trend_by_disco(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return R.dar_trend_by_disco(inp.status, inp.dar, inp.snap.period_first, inp.snap.today, inp.cfg)


# --------------------------------------------------------------------------- prepaid
def ingest_device_reports(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the prepaid reports: readings by day, refused reports and meter balances."""
    inp = _inputs(spark, root)
    job = PrepaidReportJob(_new_store(spark, "device-reports"), inp.prepaid_meters,
                           P.applied_credits(inp.credit_decisions))
    job.run(inp.table("device_reports"))
    return job.readings()


def refused_reports(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of the prepaid reports whose meter is unknown or decommissioned."""
    inp = _inputs(spark, root)
    return quarantine_reports(_new_store(spark, "quarantine"), inp.table("device_reports"), inp.prepaid_meters) \
        .drop("batch")


def refresh_prepaid_usage(spark: SparkSession, root: str, t1: dt.datetime | None = None,
                          t2: dt.datetime | None = None) -> DataFrame:
    """Full build of the daily usage at ``t1``, then a refresh of its trailing window at ``t2``."""
    inp = _inputs(spark, root)
    tables = RollupTables(_new_store(spark, "usage"))

    def known(at: dt.datetime) -> DataFrame:
        return P.first_reports(inp.accepted_reports.where(F.col("received_ts") <= F.lit(at)))

    t1, t2 = t1 or inp.snap.first_usage_build, t2 or inp.snap.usage_refresh
    tables.build(reports=known(t1))
    tables.refresh(t2, reports=known(t2))
    return tables.store.read("prepaid_daily_usage").select(*P.USAGE_COLUMNS)


def reconcile_prepaid_balances(spark: SparkSession, root: str) -> DataFrame:
    """Each prepaid meter's balance against energy used and credits applied."""
    inp = _inputs(spark, root)
    return P.reconcile_balances(inp.prepaid_readings, P.apply_credits(inp.table("credit_ledger"), inp.credit_decisions))


def update_prepaid_registry(spark: SparkSession, root: str) -> DataFrame:
    """The prepaid registry after staff changes, sign-ups, reports and credits, with the
    phone of each meter's owner."""
    inp = _inputs(spark, root)
    store = _new_store(spark, "prepaid-registry")
    names = ["prepaid_meters", "prepaid_changes", "portal_signups", "prepaid_customers", "device_reports",
             "credit_ledger", "token_attempts"]
    meters = update_prepaid(store, {name: inp.table(name) for name in names})
    return P.prepaid_owners(meters, store.read("prepaid_customers"), "registered_at").select(
        "meter_serial", F.col("phone").alias("owner_phone"), "tariff_naira_kwh", "balance_kwh", "status",
        "last_seen_at", "registered_at")


def prepaid_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily usage of prepaid meters."""
    inp = _inputs(spark, root)
    return inp.stored("prepaid_daily_usage", lambda: P.daily_usage(inp.prepaid_readings),
                      ("device_reports", "prepaid_meters"), ["day"])


def usage_summary(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    inp = _inputs(spark, root)
    return P.usage_summary(prepaid_daily_usage(spark, root), inp.prepaid_meters, inp.snap.today, days)


def prepaid_balances(spark: SparkSession, root: str) -> DataFrame:
    """Replayed balances and last-seen times, written back to the prepaid registry."""
    inp = _inputs(spark, root)
    written = _new_store(spark, "balances").write_snapshot(P.with_balances(inp.prepaid_meters, inp.balances),
                                                           "prepaid_meters")
    return written.select("meter_serial", "balance_kwh", "last_seen_at")


def customer_meters(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    state = inp.balances.select("meter_serial", F.col("balance_kwh").alias("_b"), F.col("last_seen_at").alias("_s"))
    meters = (inp.prepaid_meters.join(state, "meter_serial", "left")
              .withColumn("balance_kwh", F.coalesce("_b", "balance_kwh"))
              .withColumn("last_seen_at", F.col("_s")).drop("_b", "_s"))
    return P.customer_meters(inp.table("prepaid_customers"), meters, inp.snap.as_of)


def prepaid_owners(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return P.prepaid_owners(inp.prepaid_meters, inp.table("prepaid_customers"))


def merge_prepaid_meters(spark: SparkSession, root: str) -> DataFrame:
    """The prepaid registry after staff changes; refused ones are written beside it."""
    inp = _inputs(spark, root)
    store = _new_store(spark, "prepaid-changes")
    store.write_snapshot(P.refused_prepaid_changes(inp.table("prepaid_changes")), "refused_changes")
    merged = P.merge_prepaid_meters(inp.prepaid_meters, inp.table("prepaid_changes"))
    return store.write_snapshot(merged, "prepaid_meters").select(
        "meter_serial", "customer_id", "tariff_naira_kwh", "balance_kwh", "status", "is_new")


def link_customers(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every sign-up; new customers and the meters they own are written."""
    inp = _inputs(spark, root)
    store = _new_store(spark, "signups")
    customers, meters = inp.table("prepaid_customers"), inp.prepaid_meters
    outcomes, new = P.link_customers(inp.table("portal_signups"), customers, meters)
    store.write_snapshot(customers.unionByName(new.select(*customers.columns)), "prepaid_customers")
    store.write_snapshot(P.link_meters(meters, new).select(*meters.columns), "prepaid_meters")
    return outcomes


def price_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every purchase; paid ones are added to the credit ledger."""
    inp = _inputs(spark, root)
    priced = P.price_purchases(inp.table("purchase_requests"), inp.prepaid_meters)
    _new_store(spark, "purchases").write_snapshot(P.add_purchases(inp.table("credit_ledger"), priced), "credit_ledger")
    return priced.drop("requested_at")


def redeem_tokens(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    d = P.credit_attempts(inp.table("token_attempts"), inp.table("credit_ledger"), inp.prepaid_meters, ("redeem",))
    return d.select("attempt_id", "meter_serial", "outcome", "txn_id", "kwh_added")


def acknowledge_credits(spark: SparkSession, root: str) -> DataFrame:
    return _inputs(spark, root).credit_decisions.select(
        "attempt_id", "kind", "meter_serial", "outcome", "txn_id", "kwh_added")


def settle_prepaid_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The new credit ledger: credits applied, then paid purchases added."""
    inp = _inputs(spark, root)
    priced = P.price_purchases(inp.table("purchase_requests"), inp.prepaid_meters)
    ledger = P.add_purchases(P.apply_credits(inp.table("credit_ledger"), inp.credit_decisions), priced)
    return _new_store(spark, "ledger").write_snapshot(ledger, "credit_ledger").select(
        "txn_id", "meter_serial", "customer_id", "amount_naira", "kwh", "token", "status", "created_at", "applied_at")


def close_credit_books(spark: SparkSession, root: str, last_day: dt.date | None = None) -> DataFrame:
    """Daily closing of the prepaid books per distribution company, over the settled ledger."""
    inp = _inputs(spark, root)
    last_day = last_day or inp.snap.today
    return inp.stored("credit_books", lambda: P.close_credit_books(
        settle_prepaid_ledger(spark, root), inp.table("prepaid_customers"), last_day),
        ("credit_ledger", "purchase_requests", "token_attempts", "prepaid_meters", "prepaid_customers"), last_day=last_day)


def recent_transactions(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return P.recent_transactions(_inputs(spark, root).table("credit_ledger"), k)


def pending_credits(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return P.pending_credits(inp.table("credit_ledger"), inp.prepaid_meters)


# --------------------------------------------------------------------------- streams
def _stream_paths(spark: SparkSession, label: str) -> tuple[TableStore, str, str]:
    ws = new_workspace(spark, label)
    return TableStore(spark, ws), f"{ws}/_checkpoint", f"{ws}/out"


# --------------------------------------------------------------------------- table jobs
def compact_readings(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Compact the dates older than seven days of a copy of the readings table, and read
    the table back (same rows, old dates clustered by meter)."""
    inp = _inputs(spark, root)
    store = _new_store(spark, "compaction")
    store.append(inp.readings_by_date, "readings", ["meter_date"])
    compact(store, as_of or inp.snap.as_of)
    return store.read("readings", inp.readings_by_date.schema).select(
        "meter_id", "meter_ts", "received_ts", "active_energy", "voltage_l1", "current_l1")


def export_readings_csv(spark: SparkSession, root: str, meter_id: str | None = None) -> DataFrame:
    """Export the readings of the export range to CSV and read the files back as text."""
    inp = _inputs(spark, root)
    folder = f"{new_workspace(spark, 'export')}/readings_csv"
    export(inp.readings_by_date, inp.snap.export_first, inp.snap.export_last, folder, meter_id)
    back = spark.read.option("header", True).option("inferSchema", False).csv(folder)
    return back.select("meter_id", "meter_ts", "received_ts", "voltage_l1", "current_l1", "active_energy",
                       "status", "payver")


def publish_regulator_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store the three regulator reports of one snapshot; returns an index of them with
    their row counts."""
    day = SNAP.compliance_day
    reports = {"daily_compliance_report": daily_compliance_report, "dar_matrix": dar_matrix,
               "month_to_date_matrix": month_to_date_matrix}
    counts = [report(spark, root).agg(F.lit(name).alias("report"), F.lit(day).alias("report_date"),
                                      F.count(F.lit(1)).alias("rows")) for name, report in reports.items()]
    return reduce(DataFrame.unionByName, counts)
