"""Find documents that hold passages of a benchmark.

A document is read through windows as long as each benchmark item.  Windows and
items are reduced to 64-bit SimHash fingerprints of their word shingles.  Two
fingerprints within ``RADIUS`` bits agree, in at least one of eight blocks, up
to two bits, so an index from block values to items finds every item within the
radius.  Items found are compared exactly, by the weighted Jaccard similarity of
the shingle multisets.

A window can only reach that similarity if most of its shingles occur in the
benchmark.  A running count of such shingles therefore picks the windows worth
a fingerprint; no window that could match is passed over.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near_duplicates import SIMILARITY
from .words import SHINGLE_WORDS, batches_by_size, shingle_hashes, word_hashes

RADIUS = 23
BLOCKS = 8
#: Characters of benchmark text that a pass over the documents takes along.
CHARACTERS_PER_PASS = 4_000_000

_FILTER_BITS = 20
_LEAKS = "array<struct<item_id: long, similarity: double, first_word: int>>"


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row (doc_id, item_id, similarity, first_word) for each benchmark item that a document holds.

    ``first_word`` says where in the document the most similar window starts.
    Null texts match nothing, nor do items of fewer than five words, which can't
    be told from common speech.
    """
    found = None
    for items in _passes(benchmark, similarity):
        part = documents.select("doc_id", F.explode(_finder(items)("text")).alias("leak")).select("doc_id", "leak.*")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaked(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep the documents that hold no benchmark item, with their columns as they were."""
    kept = documents
    for items in _passes(benchmark, similarity):
        kept = kept.where(F.size(_finder(items)("text")) == 0)
    return kept


def _passes(benchmark: DataFrame, similarity: float) -> list["ItemIndex"]:
    """Indexes over parts of the benchmark, each of bounded size."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_passes = max(1, math.ceil(size / CHARACTERS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes))
    return [ItemIndex(items.where(part == number).toArrow(), similarity) for number in range(n_passes)]


class ItemIndex:
    """Benchmark items by length, with their shingles, fingerprints and block index."""

    def __init__(self, items: pa.Table, similarity: float):
        self.similarity = similarity
        self.by_length: dict[int, list[tuple[int | None, np.ndarray]]] = {}
        texts = items.column("text").combine_chunks()
        words, offsets = word_hashes(texts)
        shingles, places = shingle_hashes(words, offsets)
        for row, item_id in enumerate(items.column("item_id").to_pylist()):
            if offsets[row + 1] - offsets[row] >= SHINGLE_WORDS:
                own = shingles[places[row]:places[row + 1]]
                self.by_length.setdefault(len(own), []).append((item_id, own))
        every = [own for group in self.by_length.values() for _, own in group]
        self.known = np.unique(np.concatenate(every)) if every else np.zeros(0, dtype=np.uint64)
        self.near = {length: _block_index(np.array([fingerprints(_signs(own).sum(axis=0)[None])[0]
                                                    for _, own in group])) for length, group in self.by_length.items()}

    def shared(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in the benchmark."""
        maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        maybe[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        flags = maybe[(shingles >> np.uint64(64 - _FILTER_BITS)).view(np.int64)]
        hits = np.flatnonzero(flags)
        flags[hits] = np.isin(shingles[hits], self.known)
        return flags

    def search(self, shingles: np.ndarray, shared: np.ndarray) -> list[dict]:
        """The items that one document's shingles hold, each at its most similar window."""
        before = np.concatenate([[0], np.cumsum(shared)])
        if before[-1] < self.similarity * min(self.by_length):
            return []
        sums = None
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for length, group in self.by_length.items():
            size = min(length, len(shingles))
            starts = np.flatnonzero(before[size:] - before[:-size] >= self.similarity * length)
            if not len(starts):
                continue
            if sums is None:
                sums = np.zeros((len(shingles) + 1, 64), dtype=np.int32)
                np.cumsum(_signs(shingles), axis=0, out=sums[1:])
            prints = fingerprints(sums[starts + size] - sums[starts])
            for window, item in self._within(length, prints):
                first = int(starts[window])
                score = multiset_similarity(shingles[first:first + size], group[item][1])
                if score >= self.similarity and score > best.get((length, item), (0.0, 0))[0]:
                    best[length, item] = (score, first)
        return [{"item_id": self.by_length[length][item][0], "similarity": score, "first_word": first}
                for (length, item), (score, first) in sorted(best.items())]

    def _within(self, length: int, prints: np.ndarray) -> list[tuple[int, int]]:
        """(window, item) pairs of fingerprints within the radius, found through the blocks."""
        item_prints, near = self.near[length]
        blocks = prints[:, None].view(np.uint8)
        candidate = np.zeros((len(prints), len(item_prints)), dtype=bool)
        for block in range(BLOCKS):
            candidate |= near[block][blocks[:, block]]
        window, item = np.nonzero(candidate)
        close = np.bitwise_count(prints[window] ^ item_prints[item]) <= RADIUS
        return list(zip(window[close].tolist(), item[close].tolist()))


def _block_index(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each block and each value of it, which items are near enough there."""
    blocks = prints[:, None].view(np.uint8)
    values = np.arange(256, dtype=np.uint8)
    near = [np.bitwise_count(values[:, None] ^ blocks[None, :, block]) <= RADIUS // BLOCKS for block in range(BLOCKS)]
    return prints, np.stack(near)


def _signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle."""
    return np.unpackbits(shingles[:, None].view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64)[:, 0]


def multiset_similarity(left: np.ndarray, right: np.ndarray) -> float:
    (a, n_a), (b, n_b) = (np.unique(side, return_counts=True) for side in (left, right))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n_a[at_a], n_b[at_b]).sum())
    return shared / (len(left) + len(right) - shared)


def _finder(items: ItemIndex):
    @F.pandas_udf(_LEAKS)
    def leaks(texts):
        import pandas as pd

        column = pa.Array.from_pandas(texts, type=pa.large_string())
        found = []
        for start, end in batches_by_size(column):
            words, offsets = word_hashes(column.slice(start, end - start))
            shingles, places = shingle_hashes(words, offsets)
            shared = items.shared(shingles)
            any_shared = np.diff(np.concatenate([[0], np.cumsum(shared)])[places]) > 0
            for row, (low, high) in enumerate(zip(places[:-1], places[1:])):
                found.append(items.search(shingles[low:high], shared[low:high]) if any_shared[row] else [])
        return pd.Series(found, dtype=object)

    return leaks
