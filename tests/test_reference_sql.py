"""Queries compared with their reference SQL run by DuckDB over the same Parquet files."""

import os

import duckdb
import pytest

from feederlake.operators.prepaid import PENDING_CREDITS_SQL, PREPAID_OWNERS_SQL
from feederlake.operators.registry import DISCO_COUNTS_SQL
from feederlake.plans import queries as q
from feederlake.sources.hooks import CONNECTION_EVENTS_SQL

TABLES = ["feeder_meters", "broker_hooks", "prepaid_meters", "prepaid_customers", "credit_ledger"]


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return v


def _spark(df):
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                vals.extend(v)
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [("disco_counts", DISCO_COUNTS_SQL),
                                      ("record_connection_events", CONNECTION_EVENTS_SQL),
                                      ("prepaid_owners", PREPAID_OWNERS_SQL),
                                      ("pending_credits", PENDING_CREDITS_SQL)])
def test_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = os.path.join(data_dir, folder)
    assert _spark(getattr(q, name)(spark, root)) == _duck(root, sql)
