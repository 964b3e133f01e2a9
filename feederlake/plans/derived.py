"""Derived tables shared by the reports and by all sessions, written once per input.

Reports never re-parse the message log.  The readings, and the large tables computed
from them date by date, grow with the log (see ``growing``).  Registries, events and
report tables are written once as committed snapshots under the shared folder.  Their key is a fingerprint of the raw files they come from (path,
length and modification time, read through the Hadoop FileSystem API) and of the
parameters they were computed with, so a stale table is never read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..sources.tables import input_files, table_path
from .store import TableStore
from .workspace import shared_folder

# Part of every key: raise it when a rule that shapes the stored tables changes.
RULES_VERSION = 3


def fingerprint(spark: SparkSession, root: str, tables: list[str], **params) -> str:
    parts = [str(RULES_VERSION), repr(sorted(params.items()))]
    for name in sorted(tables):
        parts += [f"{path}|{length}|{modified}" for path, length, modified in input_files(spark, table_path(root, name))]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:20]


def derived(spark: SparkSession, root: str, sources: list[str], name: str, build: Callable[[], DataFrame],
            partition_by: list[str] | None = None, schema: StructType | None = None, **params) -> DataFrame:
    """The table ``name`` derived from ``sources`` under ``root``: read when a committed
    version exists for the current input and ``params``, else built, written and read
    back.  Give ``schema`` where planning ``build`` is slow."""
    key = fingerprint(spark, root, sources, **params)
    store = TableStore(spark, f"{shared_folder(spark)}/derived/{key}")
    table = None if schema else build()
    stored = store.read(name, schema or table.schema)
    if stored is not None:
        return stored
    return store.write_snapshot(table if table is not None else build(), name, partition_by)
