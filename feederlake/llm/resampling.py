"""Pick the documents that look most like a target text collection, with chance in proportion to how much.

Runs of one to three words are hashed into buckets.  A bucket's gain compares
how common it is in the target and in the corpus, and a document's weight is the
sum of the gains of all its runs: the logarithm of its importance.  Adding Gumbel
noise to the weights and taking the highest scores draws documents without
replacement, in proportion to their importance.

The cut between drawn and other documents is found without sorting the corpus.
Random rows serve as pivots, each round counts how many rows lie before, at and
between them, and the next round looks only between the two pivots that enclose
the cut.  The winners alone are sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import number_rows
from .tables import stored
from .words import batches_by_size, text_bytes

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
PIVOTS = 63

_WORDS_PER_BLOCK = 1 << 17
_LONG_WORD = 48


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank (null if not drawn).

    Of the documents with at least 20 words, ``percent`` % are drawn, those of the
    highest score; ties go to the smaller doc_id (a null one comes last) and equal
    rows are drawn one by one.  ``target`` needs a ``text``.  Null and empty texts
    have no words: their weight is 0.  Any other columns are left out.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = stored(weigh(documents, gains).withColumn("score", F.col("weight") + _noise(seed)), "scored-documents")
    eligible = scored.where(F.col("n_words") >= LEAST_WORDS)
    drawn = eligible.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = kth_key(eligible.select(_place().alias("place")), drawn)
    within = (F.col("n_words") >= LEAST_WORDS) & (_place() <= _literal(last))
    winners = number_rows(scored.where(within).select(*columns), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    ranked = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~within).select(*columns, F.lit(None).cast("long").alias("rank")))


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0)))).cast("long")


def _place() -> Column:
    """The composite key of the draw: smaller means drawn earlier."""
    return F.struct((-F.col("score")).alias("low"), F.col("doc_id").isNull().alias("unnamed"),
                    F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"))


def _literal(key: tuple[int, bool, int]) -> Column:
    low, unnamed, doc_id = key
    return F.struct(F.lit(low).cast("long").alias("low"), F.lit(unnamed).alias("unnamed"),
                    F.lit(doc_id).cast("long").alias("doc_id"))


def kth_key(places: DataFrame, k: int, pivots: int = PIVOTS) -> tuple:
    """The k-th smallest ``place`` (a struct), counting equal ones separately; 1 <= k <= the row count.

    Each round draws pivots among the rows still in question and counts the rows
    equal to and between them, so the driver sees one line per pivot.
    """
    turn = 0
    while True:
        drawn = places.orderBy(F.xxhash64("place", F.lit(turn))).limit(pivots).collect()
        keys = sorted({tuple(row.place) for row in drawn})
        # Even regions lie between pivots, odd ones are the pivots themselves.
        region = sum((F.when(F.col("place") > _literal(key), 2).when(F.col("place") == _literal(key), 1).otherwise(0)
                      for key in keys), F.lit(0))
        sizes = dict(places.groupBy(region.alias("region")).count().collect())
        at = 0
        while k > sizes.get(at, 0):
            k -= sizes.get(at, 0)
            at += 1
        if at % 2:
            return keys[at // 2]
        if at > 0:
            places = places.where(F.col("place") > _literal(keys[at // 2 - 1]))
        if at < 2 * len(keys):
            places = places.where(F.col("place") < _literal(keys[at // 2]))
        turn += 1


# --------------------------------------------------------------------------- weights
def bucket_counts(rows: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    found = rows.select("text").mapInArrow(_count_buckets, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down; every bucket counts one more run than it holds."""
    s, t = float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + BUCKETS) / ((a + 1.0) * (t + BUCKETS))))
                     for a, b in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_size(batch.column("text")):
                words, features, weight = (np.zeros(end - start, dtype=np.int64) for _ in range(3))
                for length, owner, bucket in word_runs(batch.column("text").slice(start, end - start)):
                    n = np.bincount(owner, minlength=end - start)
                    features += n
                    words += n * (length == 1)
                    np.add.at(weight, owner, gains[bucket])
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(start, end - start),
                                       "n_words": words, "n_features": features, "weight": weight})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(sums, "doc_id long, n_words long, n_features long, weight long")


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for start, end in batches_by_size(batch.column("text")):
            for _, _, bucket in word_runs(batch.column("text").slice(start, end - start)):
                total += np.bincount(bucket, minlength=BUCKETS)
    yield pa.record_batch({"bucket": np.arange(BUCKETS, dtype=np.int32), "n": total})


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[ord("0"):ord("9") + 1] = _IN_WORD[ord("a"):ord("z") + 1] = _IN_WORD[128:] = True


def _crc_table() -> np.ndarray:
    """The effect of each byte on a CRC-32 register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def word_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The buckets of all runs of one to three words, block by block: (run length, text index, bucket).

    Only A-Z are lower-cased.  A word is a run of ASCII letters, digits and
    non-ASCII characters; the words of a run are joined by one space.  The
    checksum of a run continues that of the run without its last word.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    joined = inside[1:] & inside[:-1]  # joined[i]: bytes i - 1 and i belong to one word
    joined[offsets] = False
    starts = np.flatnonzero(inside[1:-1] & ~joined[:-1])
    lengths = np.flatnonzero(inside[1:-1] & ~joined[1:]) + 1 - starts
    owner = np.searchsorted(offsets, starts, side="right") - 1
    for low in range(0, len(starts), _WORDS_PER_BLOCK):
        first = np.arange(low, min(low + _WORDS_PER_BLOCK, len(starts)))
        register = np.full(len(first), 0xFFFFFFFF, dtype=np.uint32)
        for length in range(1, LONGEST_RUN + 1):
            word = first + length - 1
            there = word < len(starts)
            there[there] = owner[word[there]] == owner[first[there]]
            first, word, register = first[there], word[there], register[there]
            if length > 1:
                register = _CRC[(register ^ np.uint32(32)) & 255] ^ (register >> np.uint32(8))
            register = _continued(register, data, starts[word], lengths[word])
            yield length, owner[first], (~register % BUCKETS).astype(np.int64)


def _continued(register: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 registers after one more word each."""
    result = register.copy()
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = data[starts[i]:starts[i] + lengths[i]]
        result[i] = zlib.crc32(word, int(register[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    rest = np.flatnonzero(lengths <= _LONG_WORD)
    order = rest[np.argsort(-lengths[rest], kind="stable")]
    longest_first, at, state = lengths[order], starts[order], register[order]
    for place in range(int(longest_first[0]) if len(order) else 0):
        n = int(np.searchsorted(-longest_first, -place, side="left"))
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + place]) & 255] ^ (state[:n] >> np.uint32(8))
    result[order] = state
    return result
