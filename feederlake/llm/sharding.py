"""Shuffle a table into shards of exactly equal row counts.

Rows first fall into buckets by a hash.  A communication matrix says how many
rows each bucket sends to each shard; drawing it from the hypergeometric
distribution makes every assignment of rows to shards equally likely and fixes
the shard sizes in advance.  Each bucket permutes its rows and deals them out
by its line of the matrix; then each shard permutes what it received.

Only row numbers and hashes are permuted; each text moves once, to its place.
The matrix is the only thing the driver sees: one small line per bucket.  The
second permutation works in cells of a shard, so no task holds a whole shard.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

SHARDS = 8
ROWS_PER_BUCKET = 1_000_000
FEWEST_BUCKETS = 256
MOST_BUCKETS = 1 << 16


def shard_plan(documents: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.  The
    law is ``rows``: shard counts differ by one at most.  ``slot`` numbers a
    shard's rows from 0 in their shuffled order.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"),
                            F.xxhash64("doc_id", "text").alias("draw"))
    return _shuffled(rows, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(documents: DataFrame, shards: int = SHARDS, seed: int = 0, as_read: bool = False) -> DataFrame:
    """The documents with their columns as they were, plus their ``shard`` and ``slot``.

    Columns of the input that have these names are replaced.  Null and repeated rows
    get places of their own, and texts of any length move once.  A row needs a name
    that stays the same when it is read again.  With ``as_read``, which is only for a
    table just as ``spark.read.parquet`` returns it, that is its file and position;
    other tables are first written with their rows numbered.
    """
    others = [c for c in documents.columns if c not in ("shard", "slot")]
    draw, document = F.xxhash64("doc_id", "text").alias("draw"), F.struct(*others).alias("document")
    if as_read:
        place = documents.metadataColumn("_metadata")
        rows = documents.select(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row"), draw, document)
    else:
        rows = stored(documents.select(F.lit(0).alias("file"), F.monotonically_increasing_id().alias("row"), draw, document),
                      "numbered-documents")
    places = stored(_shuffled(rows.drop("document"), shards, seed).select("file", "row", "shard", "slot"), "places")
    return rows.drop("draw").join(places, ["file", "row"]).select("document.*", "shard", "slot")


def communication_matrix(bucket_sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each bucket sends to each shard, drawn so that all shuffles are equally likely."""
    total = sum(bucket_sizes)
    room = np.full(shards, total // shards, dtype=np.int64)
    room[:total % shards] += 1
    random = np.random.default_rng(seed)
    sent = np.zeros((len(bucket_sizes), shards), dtype=np.int64)
    for bucket, size in enumerate(bucket_sizes):
        left, after = size, int(room.sum())
        for shard in range(shards - 1):
            after -= int(room[shard])
            sent[bucket, shard] = _hypergeometric(random, int(room[shard]), after, left)
            left -= int(sent[bucket, shard])
        sent[bucket, -1] = left
        room -= sent[bucket]
    return sent


def _hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """numpy draws up to 1e9 of each kind; far larger tables take the normal limit, rounded into range."""
    if good + bad == 0 or drawn == 0:
        return 0
    if max(good, bad) < 1_000_000_000:
        return int(random.hypergeometric(good, bad, drawn))
    p = good / (good + bad)
    spread = math.sqrt(drawn * p * (1 - p) * (good + bad - drawn) / max(good + bad - 1, 1))
    return min(max(round(random.normal(drawn * p, spread)), drawn - bad, 0), good, drawn)


def _shuffled(rows: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add shard and slot to rows that hold a random ``draw``.

    Rows with equal draws are interchangeable.  They are numbered, so that each gets a place of its own.
    """
    n_rows = rows.count()
    copy = F.row_number().over(Window.partitionBy("draw").orderBy("draw"))
    rows = rows.withColumn("copy", copy).withColumn("draw", F.xxhash64("draw", "copy"))
    n_buckets = min(max(FEWEST_BUCKETS, n_rows // ROWS_PER_BUCKET), MOST_BUCKETS)
    n_cells = max(1, n_buckets // shards)
    keyed = (rows.withColumn("bucket", F.pmod(F.xxhash64("draw", F.lit(seed)), F.lit(n_buckets)).cast("int"))
             .withColumn("first_key", F.xxhash64("draw", F.lit(seed + 1)))
             .withColumn("second_key", F.xxhash64("draw", F.lit(seed + 2))))
    sizes = [0] * n_buckets
    for bucket, size in keyed.groupBy("bucket").count().collect():
        sizes[bucket] = size
    ends = np.cumsum(communication_matrix(sizes, shards, seed), axis=1)
    lines = F.from_json(F.lit(json.dumps(ends.tolist())), "array<array<long>>")
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("first_key"))
    dealt = (keyed.withColumn("place", place).withColumn("line", F.element_at(lines, F.col("bucket") + 1))
             .withColumn("shard", F.expr("size(filter(line, x -> x < place))"))
             .withColumn("cell", F.pmod("second_key", F.lit(n_cells)).cast("int")))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = dealt.groupBy("shard", "cell").count() \
        .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(F.xxhash64("second_key")))
    return dealt.join(cells, ["shard", "cell"]).withColumn("slot", F.col("offset") + within - 1)
