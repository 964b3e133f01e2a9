"""Readings and what is computed from them, stored so that they grow with the message log.

Messages are parsed once, in batches of newly arrived files.  The readings of a
date are merged from the batches that touch it: of several arrivals of one reading
the smallest (seq, entry) wins, so the order in which batches come makes no
difference.  Tables computed date by date (rollups, daily DAR, latest readings) are
stored under a key made of the batches behind a date.  After a new batch, only the
dates that it touches have new keys and are computed again.

Stored parts never change, so readers need no locks, and a job that is run again
finds its work done.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from ..operators import ingest as I
from ..operators import registry as REG
from ..operators import rollups as RU
from ..sources import messages as M
from ..sources.tables import READINGS, SCHEMAS, input_files
from .store import TableStore

NUMBERED_READINGS = StructType([StructField("seq", LongType()), StructField("entry", IntegerType()), *READINGS.fields,
                                StructField("meter_date", DateType())])
PARSED_FILES = "file string, batch string"


def _key(*parts) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


def _merged_key(day: str, batches: list[str]) -> str:
    return batches[0] if len(batches) == 1 else _key(day, batches)


def batch_key(messages: DataFrame) -> str:
    """A key that says which messages a batch holds; keys sort by the batches' first arrival."""
    found = messages.agg(F.min("seq"), F.count("*"), F.bit_xor(F.xxhash64("seq", "received_ts"))).first()
    return f"{found[0] or 0:019d}-{_key(*found[1:])}"


class ReadingTables:
    """Tables made from batches of messages, under one folder."""

    def __init__(self, store: TableStore, vendor_topic: str = M.VENDOR_TOPIC):
        self.store = store
        self.vendor_topic = vendor_topic
        self.batches: dict[str, list[str]] = {}

    # ------------------------------------------------------------------ batches
    def catch_up(self, path: str) -> list[str]:
        """Parse the message files under ``path`` that no batch holds yet; returns them.

        A batch counts as long as all of its files are unchanged; what remains of the
        others is parsed again.  The record of parsed files is written last."""
        spark = self.store.spark
        files = {f"{name}|{length}|{modified}": name for name, length, modified in input_files(spark, path)}
        record = self.store.read("parsed_files")
        parsed: dict[str, set[str]] = {}
        for row in record.collect() if record is not None else []:
            parsed.setdefault(row.batch, set()).add(row.file)
        known = {batch: held for batch, held in parsed.items() if held <= files.keys()}
        new = sorted(files.keys() - set().union(*known.values()))
        for batch in known:
            self._use(batch)
        if new:
            batch = f"{max(int(file.rsplit('|', 1)[1]) for file in new):019d}-{_key(new)}"
            self.add(spark.read.schema(SCHEMAS["meter_messages"]).parquet(*[files[file] for file in new]), batch)
            self.store.append(spark.createDataFrame([(file, batch) for file in new], PARSED_FILES).coalesce(1), "parsed_files")
        return [files[file] for file in new]

    def resume(self) -> "ReadingTables":
        """Use all batches that are stored."""
        for batch in self.store.parts("gateways"):
            self._use(batch)
        return self

    def add(self, messages: DataFrame, batch: str) -> None:
        """Parse one batch of messages and store it.  One that is stored already isn't parsed again."""
        if self.store.has_part("gateways", batch):
            self._use(batch)
        else:
            self.add_entries(M.normalize(messages, self.vendor_topic).drop("payload").checkpoint(eager=True), batch)

    def add_entries(self, entries: DataFrame, batch: str) -> None:
        """Store the readings of a parsed batch and the gateways that its meters publish through."""
        if not self.store.has_part("gateways", batch):
            part = F.lit(batch).alias("part")
            readings = I.with_event_date(I.numbered_arrivals(entries))
            self.store.write_parts(readings.select("*", part), "readings", [batch], "meter_date")
            first = I.routed(entries).where("controller_id is not null").groupBy("meter_id").agg(
                F.min_by(F.struct("seq", "entry", "controller_id"), F.struct("seq", "entry")).alias("first"))
            gateways = first.select("meter_id", "first.*", F.to_date(F.lit("1970-01-01")).alias("day"), part)
            self.store.write_parts(gateways, "gateways", [batch], "day")
        self._use(batch)

    def batch_readings(self, batch: str) -> DataFrame:
        """The readings of one batch alone."""
        return self.store.read_parts("readings", dict.fromkeys(self.batches[batch], batch), "meter_date", NUMBERED_READINGS)

    def held_keys(self) -> DataFrame | None:
        """The keys of the readings that the batches hold, resends included.  Merges nothing, so
        a stream can ask for each of its batches."""
        table = self.store.path("readings")
        paths = [f"{table}/part={batch}/meter_date={day}" for batch, days in self.batches.items() for day in days]
        return self.store.spark.read.schema(NUMBERED_READINGS).option("basePath", table).parquet(*paths) \
            .select(*I.KEY, "meter_date") if paths else None

    def _use(self, batch: str) -> None:
        self.batches[batch] = self.store.part_dates("readings", batch)

    # ------------------------------------------------------------------ dates
    def _behind(self) -> dict[str, list[str]]:
        """For each date, the batches that hold readings of it."""
        behind: dict[str, list[str]] = {}
        for batch in sorted(self.batches):
            for day in self.batches[batch]:
                behind.setdefault(day, []).append(batch)
        return dict(sorted(behind.items()))

    def readings(self, days: list[str] | None = None) -> DataFrame:
        """The readings (of some dates) with their seq and entry, partitioned by ``meter_date``.

        A date that one batch touches is read from it.  Others are merged and stored, from
        the last merged state and the batches that came after it."""
        behind = {day: batches for day, batches in self._behind().items() if days is None or day in days}
        keys = {day: _merged_key(day, batches) for day, batches in behind.items()}
        missing = {day: key for day, key in keys.items() if not self.store.has_part("readings", key)}
        if missing:
            sources: dict[str, list[str]] = {}
            for day in missing:
                for part in self._last_state(day, behind[day]):
                    sources.setdefault(part, []).append(day)
            arrived = [self.store.read_parts("readings", dict.fromkeys(held, part), "meter_date", NUMBERED_READINGS)
                       for part, held in sorted(sources.items())]
            self._write(I.with_event_date(I.numbered_arrivals(reduce(DataFrame.unionByName, arrived))), "readings",
                        missing, "meter_date")
        return self.store.read_parts("readings", keys, "meter_date", NUMBERED_READINGS)

    def _last_state(self, day: str, batches: list[str]) -> list[str]:
        """Parts that hold all readings of a date between them, as few as there are."""
        for n in range(len(batches) - 1, 1, -1):
            merged = _merged_key(day, batches[:n])
            if self.store.has_part("readings", merged):
                return [merged, *batches[n:]]
        return batches

    def by_date(self, name: str, date: str, build: Callable[[list[str]], DataFrame], **params) -> DataFrame:
        """A table that ``build`` computes for given dates from readings of these dates
        alone.  Only dates whose readings or ``params`` are new are computed."""
        keys = {day: _key(name, day, batches, sorted(params.items())) for day, batches in self._behind().items()}
        missing = {day: key for day, key in keys.items() if not self.store.has_part(name, key)}
        if missing:
            self._write(build(list(missing)), name, missing, date)
        return self.store.read_parts(name, keys, date, build([]).schema)

    def _write(self, rows: DataFrame, name: str, keys: dict[str, str], date: str) -> None:
        by_day = F.create_map(*[F.lit(text) for pair in keys.items() for text in pair])
        self.store.write_parts(rows.withColumn("part", by_day[F.col(date).cast("string")]), name, list(keys.values()), date)

    # ------------------------------------------------------------------ registry
    def registry(self, meters: DataFrame) -> DataFrame:
        """``meters`` with every unseen meter that sent readings added."""
        seen = self.by_date("meters_seen", "meter_date", lambda days: self.readings(days)
                            .groupBy("meter_id", "meter_date").agg(F.min("received_ts").alias("received_ts")))
        return REG.auto_register(meters, seen)

    def gateways(self) -> DataFrame:
        """(meter_id, seq, entry, controller_id): the first gateway of each meter in each batch."""
        schema = StructType([StructField("meter_id", READINGS["meter_id"].dataType), *NUMBERED_READINGS.fields[:2],
                             READINGS["controller_id"]])
        parts = [f"{self.store.path('gateways')}/part={batch}/day=1970-01-01" for batch in self.batches
                 if self.store.part_dates("gateways", batch)]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)

    # ------------------------------------------------------------------ changes
    def rollups(self) -> DataFrame:
        """Both 15-minute rollups side by side, partitioned by ``bucket_date``."""
        return self.by_date("rollups_15min", "bucket_date", lambda days: RU.rollups_15min(self.readings(days))
                            .withColumn("bucket_date", F.to_date("bucket")))

    def add_and_log(self, messages: DataFrame, batch: str) -> DataFrame:
        """Add a batch and return the rollup buckets that it changed, with their new values and
        ``previous_count``, the readings that they held before (0 for a new bucket)."""
        before = self.rollups().select("meter_id", "bucket", F.col("received_count").alias("previous_count"))
        self.add(messages, batch)
        days = self.batches[batch]
        won = self.readings(days).join(self.batch_readings(batch).select("meter_id", "meter_ts", "seq", "entry", "meter_date"),
                                       ["meter_id", "meter_ts", "seq", "entry", "meter_date"], "left_semi")
        changed = won.select("meter_id", RU.bucket_15min(F.col("meter_ts")).alias("bucket")).distinct()
        now = self.rollups().where(F.col("bucket_date").cast("string").isin(days))
        return (now.join(changed, ["meter_id", "bucket"], "left_semi").join(before, ["meter_id", "bucket"], "left")
                .withColumn("previous_count", F.coalesce("previous_count", F.lit(0)).cast("long")))


def reading_tables(spark: SparkSession, folder: str, path: str) -> ReadingTables:
    """The tables under ``folder``, brought up to date with the message files under ``path``."""
    tables = ReadingTables(TableStore(spark, folder))
    tables.catch_up(path)
    return tables
