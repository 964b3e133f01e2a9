"""Table storage on Parquet for the jobs: appends, snapshots and partition swaps.

* ``append`` adds files to a partitioned fact table (readings, dead letters,
  events).  Jobs make appends idempotent by anti-joining on the key first.
* ``write_snapshot`` writes a whole new version of a small table (a registry, a
  ledger, a report) into its own folder; readers take the newest version whose
  write committed (Spark's ``_SUCCESS`` marker), so they never see a partial one.
* ``swap_partitions`` stages rewritten partitions and moves them into place one
  rename each; replaced partition folders are kept under ``_replaced-<run>``
  (names starting with ``_`` are invisible to readers).

* ``write_parts`` and ``read_parts`` keep tables that are never changed: each part is
  written once under a key that says what it was made from.

Paths go through the Hadoop FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _writer(df: DataFrame, mode: str, partition_by: list[str] | None) -> DataFrameWriter:
    """A writer that gathers the rows of a partition into few files.  The rebalancing
    splits a partition that is too large for one task."""
    if not partition_by:
        return df.write.mode(mode)
    return df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode(mode).partitionBy(*partition_by)


# Versions of a snapshot table that one store object leaves in place of those it wrote.
KEPT_VERSIONS = 3


class TableStore:
    """Tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._written: dict[str, list[str]] = {}

    # ------------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _list(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]

    # ------------------------------------------------------------------ facts
    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        _writer(df, "append", partition_by).parquet(self.path(name))

    def read(self, name: str, schema=None) -> DataFrame | None:
        """A fact table, or the newest committed snapshot of a snapshot table."""
        snap = self._latest_version(name)
        target = snap or self.path(name)
        if not self.exists(target):
            return None
        if schema is None:
            return self.spark.read.parquet(target)
        return self.spark.read.schema(schema).parquet(target).select(*schema.fieldNames())

    # ------------------------------------------------------------------ snapshots
    def _versions_dir(self, name: str) -> str:
        return f"{self.path(name)}/_versions"

    def _latest_version(self, name: str) -> str | None:
        vdir = self._versions_dir(name)
        for v in sorted(self._list(vdir), reverse=True):
            if self.exists(f"{vdir}/{v}/_SUCCESS"):
                return f"{vdir}/{v}"
        return None

    def write_snapshot(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new committed version of ``name`` and return it read back.  A store that
        writes many versions, as a stream does, removes the oldest of its own."""
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        target = f"{self._versions_dir(name)}/{version}"
        _writer(df, "errorifexists", partition_by).parquet(target)
        own = self._written.setdefault(name, [])
        own.append(target)
        if len(own) > KEPT_VERSIONS:
            self._fs.delete(self._Path(own.pop(0)), True)
        return self.spark.read.schema(df.schema).parquet(target).select(*df.columns)

    # ------------------------------------------------------------------ partition swap
    def swap_partitions(self, df: DataFrame, name: str, partition_col: str, values: list | None = None,
                        clustered: bool = False) -> list[str]:
        """Replace the partitions of ``name`` present in ``df`` by ``df``'s rows, and those
        of ``values`` even where ``df`` has no row for them.

        The rows are first written to a staging folder, so ``df`` may read the table
        itself; each staged partition then replaces the live one by two renames.  With
        ``clustered`` the order and partitioning of ``df`` are kept.  Returns the
        partition folders swapped.
        """
        run = uuid.uuid4().hex[:12]
        base = self.path(name)
        staging, replaced = f"{base}/_staging-{run}", f"{base}/_replaced-{run}"
        if clustered:
            df.write.mode("errorifexists").partitionBy(partition_col).parquet(staging)
        else:
            _writer(df, "errorifexists", [partition_col]).parquet(staging)
        staged = {part for part in self._list(staging) if part.startswith(f"{partition_col}=")}
        swapped = sorted(staged | {f"{partition_col}={value}" for value in values or []})
        for part in swapped:
            live = self._Path(f"{base}/{part}")
            if self._fs.exists(live):
                self._fs.mkdirs(self._Path(replaced))
                self._fs.rename(live, self._Path(f"{replaced}/{part}"))
            if part in staged:
                self._fs.rename(self._Path(f"{staging}/{part}"), live)
        return swapped

    # ------------------------------------------------------------------ parts
    def has_part(self, name: str, key: str) -> bool:
        return self.exists(f"{self.path(name)}/part={key}/_SUCCESS")

    def parts(self, name: str) -> list[str]:
        """The keys of all complete parts, in order."""
        keys = [folder.split("=", 1)[1] for folder in self._list(self.path(name)) if folder.startswith("part=")]
        return sorted(key for key in keys if self.has_part(name, key))

    def part_dates(self, name: str, key: str) -> list[str]:
        """The dates that a part holds rows of, as text."""
        return [folder.split("=", 1)[1] for folder in self._list(f"{self.path(name)}/part={key}") if "=" in folder]

    def write_parts(self, df: DataFrame, name: str, keys: list[str], date: str) -> None:
        """Write the parts ``keys`` from the rows of ``df``, which name theirs in ``part``.

        A part counts once all of its rows are in place.  One that another session wrote
        in the meantime holds the same rows and stays."""
        staging = f"{self.path(name)}/_staging-{uuid.uuid4().hex[:12]}"
        _writer(df, "errorifexists", ["part", date]).parquet(staging)
        for key in keys:
            target, staged = self._Path(f"{self.path(name)}/part={key}"), self._Path(f"{staging}/part={key}")
            if not self._fs.exists(target):
                if self._fs.exists(staged):
                    self._fs.rename(staged, target)
                else:
                    self._fs.mkdirs(target)
            self._fs.createNewFile(self._Path(target, "_SUCCESS"))
            self._written.setdefault(name, []).append(f"{self.path(name)}/part={key}")

    def write_sorted_part(self, df: DataFrame, name: str, key: str, order: list[str]) -> None:
        """Write the part ``key``, sorted across its files, unless it is there already."""
        target = self._Path(f"{self.path(name)}/part={key}")
        if not self._fs.exists(target):
            staging = f"{self.path(name)}/_staging-{uuid.uuid4().hex[:12]}"
            df.orderBy(*order).write.parquet(staging)
            self._fs.rename(self._Path(staging), target)

    def drop_parts(self, name: str, keys: list[str]) -> None:
        """Remove parts that others have replaced, as far as this store object wrote them."""
        own = self._written.get(name, [])
        for path in {f"{self.path(name)}/part={key}" for key in keys} & set(own):
            self._fs.delete(self._Path(path), True)
            own.remove(path)

    def read_parts(self, name: str, keys: dict[str, str], date: str, schema: StructType) -> DataFrame:
        """The rows of each date from the part that ``keys`` gives for it."""
        held = {key: set(self.part_dates(name, key)) for key in set(keys.values())}
        paths = [f"{self.path(name)}/part={key}/{date}={day}" for day, key in keys.items() if day in held[key]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths) \
            .select(*schema.fieldNames())
