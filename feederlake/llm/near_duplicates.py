"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Texts are multisets of five-word shingles.  BagMinHash signatures are cut into
bands, and texts that agree on a band become candidates.  Candidates are
compared exactly on their multisets, and links of ``similarity`` or more tie
texts into classes.

A class of near copies may hold a large part of all documents, so a bucket of
candidates is never compared pair by pair.  First, each text is compared with
the one of its bucket that shares most buckets overall, which tends to be the
original that the others were edited from.  This is linear in the number of
texts and joins most of each class.

Then no pair may be missed among the texts whose buckets still hold several
classes.  Put the shingles of every text into one order, rare ones first.  Two
similar texts share so many shingles that the first one they share stands near
the beginning of both, so only texts that meet in such a beginning are compared.
Texts on one template have their own words there, and don't meet.  Where over a
thousand texts still meet, rounds with one drawn text per shingle first join further
classes, as long as a round joins one text in a hundred.  All pairs that are then
left between different classes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .bagminhash import band_keys, signatures
from .components import components
from .key_filter import possibly_among
from .tables import stored, text_key
from .words import batches_by_size, mix, shingle_counts, shingle_hashes, word_hashes

SIMILARITY = 0.8
BANDS = 20
ROWS = 4
CROWDED = 1000
WORTHWHILE = 100
_SLOT_BITS = 20
_SLACK = 1e-6  # for rounding, in shingles


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row (doc_id, class_id) per document.

    ``class_id`` is the smallest doc_id of the documents that are linked, over any
    number of steps, by equal texts or by similar ones.  Documents without a text
    stand alone; texts of fewer than five words count as one shingle; equal texts
    without words share a class.  Repeated rows appear as often as they came.
    """
    texts = _banded_texts(documents)
    classes = _text_classes(documents, texts, similarity)
    firsts = texts.select("key", "first_id").join(classes, "key", "left") \
        .withColumn("root", F.coalesce("root", "key"))
    class_ids = firsts.groupBy("root").agg(F.min("first_id").alias("class_id"))
    by_key = firsts.join(class_ids, "root").select("key", "class_id")
    return (documents.select("doc_id", text_key("text").alias("key")).join(by_key, "key", "left")
            .select("doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
                    .alias("class_id")))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each class: the one with the smallest doc_id (a null one comes last).

    All columns stay as they are.  Documents without a text are all kept.
    """
    texts = _banded_texts(documents)
    classes = _text_classes(documents, texts, similarity)
    members = texts.select("key", "first_id", "copies").join(classes, "key", "left")
    rank = F.struct(F.col("first_id").isNull(), F.col("first_id"), F.col("key"))
    kept = members.groupBy(F.coalesce("root", "key")).agg(F.min(rank)["key"].alias("kept"))
    repeated = stored(members.where("copies > 1 or root is not null").select("key"), "repeated-texts")
    rows = documents.select(F.struct("*").alias("document"), "doc_id", text_key("text").alias("key"))
    first = Window.partitionBy("key").orderBy(F.col("doc_id").asc_nulls_last())
    one_each = possibly_among(rows, repeated).withColumn("place", F.row_number().over(first)).where("place = 1")
    survivors = one_each.join(kept, F.col("key") == F.col("kept"), "left_semi").select("document.*")
    return survivors.unionByName(possibly_among(rows, repeated, "left_anti").select("document.*"))


def _banded_texts(documents: DataFrame) -> DataFrame:
    """(key, first_id, copies, bands) of every distinct text."""
    banded = documents.where("text is not null").select("doc_id", text_key("text").alias("key"), "text") \
        .mapInArrow(_bands, "key binary, doc_id long, bands array<long>")
    return stored(banded.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                             F.first("bands").alias("bands")), "banded-texts")


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for start, end in batches_by_size(texts):
            shingles = shingle_hashes(*word_hashes(texts.slice(start, end - start)))
            owner, element, count = shingle_counts(*shingles)
            signature = signatures(owner, element, count, end - start, BANDS * ROWS)
            keys = band_keys(signature, ROWS).view(np.int64)
            filled = np.diff(shingles[1]) > 0
            offsets = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
            yield pa.record_batch({
                "key": batch.column("key").slice(start, end - start),
                "doc_id": batch.column("doc_id").slice(start, end - start).cast(pa.int64()),
                "bands": pa.ListArray.from_arrays(offsets, keys[filled].ravel()),
            })


def _text_classes(documents: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(key, root) of every text that has a link to a different text."""
    members = stored(_shared_buckets(texts.select("key", F.explode("bands").alias("bucket"))), "buckets")
    standing = members.groupBy("key").agg(F.sum("size").alias("standing"))
    candidates = stored(texts.drop("bands").join(standing, "key"), "candidate-texts")
    bodies = stored(
        possibly_among(documents.select(text_key("text").alias("key"), "doc_id", "text"), candidates)
        .join(candidates.select("key", "first_id"), "key").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("key", "text").dropDuplicates(["key"]), "candidate-bodies")
    central = members.join(candidates.select("key", "standing"), "key") \
        .select("bucket", "key", F.col("key").alias("root"), F.struct("standing", "key").alias("claim"))
    links = stored(_similar(_led_pairs(central), bodies, similarity), "similar-texts")
    classes = stored(components(links), "text-classes")
    beginnings = _beginnings(members, classes, bodies, similarity)
    crowded = beginnings.where(F.col("size") > CROWDED)
    n_texts = crowded.select("key").distinct().count()
    turn, joined = 0, n_texts
    while joined * WORTHWHILE >= n_texts and joined:
        drawn = _rooted(crowded, classes).withColumn("claim", F.struct(F.xxhash64("key", F.lit(turn)), "key"))
        found = stored(_similar(_led_pairs(drawn, similarity), bodies, similarity), "similar-texts")
        joined = found.count()
        classes = _merged(classes, found) if joined else classes
        turn += 1
    rest = stored(_similar(_meeting_pairs(_rooted(beginnings, classes), similarity), bodies, similarity), "similar-texts")
    classes = classes if rest.isEmpty() else _merged(classes, rest)
    return classes.select(F.col("node").alias("key"), "root")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (node, root) after more links (a, b).  Only the classes that they tie are worked on."""
    ends = links.select(F.explode(F.array("a", "b")).alias("key"), F.struct("a", "b").alias("link"))
    between = _rooted(ends, classes).groupBy("link").agg(F.min("root").alias("a"), F.max("root").alias("b"))
    moved = components(between.select("a", "b")).select(F.col("node").alias("root"), F.col("root").alias("new"))
    known = classes.unionByName(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                                .join(classes, "node", "left_anti").withColumn("root", F.col("node")))
    return stored(known.join(moved, "root", "left").select("node", F.coalesce("new", "root").alias("root")), "text-classes")


def _rooted(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the root of each entry's class: its own key if it has no link yet."""
    return entries.join(classes.withColumnRenamed("node", "key"), "key", "left") \
        .withColumn("root", F.coalesce("root", "key"))


def _several_classes(rooted: DataFrame) -> DataFrame:
    """The buckets that hold texts of different classes."""
    return rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("low <> high").select("bucket")


def _beginnings(members: DataFrame, classes: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """The first shingles of texts that share a bucket with another class: (bucket, key, length, at, size).

    Here a bucket is a shingle that several of these texts begin with, ``at`` its
    place in the text's order and ``length`` the text's number of shingles.
    """
    rooted = _rooted(members.select("bucket", "key"), classes)
    unsettled = rooted.join(_several_classes(rooted), "bucket").select("key").distinct()
    counted = bodies.select("text").mapInArrow(_count_slots, "slot int, n long") \
        .groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(1 << _SLOT_BITS, dtype=np.int64)
    frequency[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_size(batch.column("text")):
                owner, shingle = _numbered_shingles(batch.column("text").slice(start, end - start))
                shingle = shingle[np.lexsort((shingle, frequency[_slots(shingle)], owner))]
                size = np.bincount(owner, minlength=end - start)
                at = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
                first = size[owner] - at >= similarity * size[owner] - _SLACK
                offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=end - start))])
                yield pa.record_batch({
                    "key": batch.column("key").slice(start, end - start), "length": size.astype(np.int32),
                    "first": pa.ListArray.from_arrays(offsets.astype(np.int32), shingle[first].view(np.int64))})

    begun = bodies.mapInArrow(begin, "key binary, length int, first array<long>").join(unsettled, "key") \
        .select("key", "length", F.posexplode("first").alias("at", "bucket"))
    return stored(_shared_buckets(stored(begun, "first-shingles")), "beginnings")


def _numbered_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, shingle) in the order of texts, where a shingle's second occurrence counts as another one."""
    owner, shingle, count = shingle_counts(*shingle_hashes(*word_hashes(texts)))
    occurrence = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(owner, count), mix(np.repeat(shingle, count) | (occurrence.astype(np.uint64) << np.uint64(40)))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall into each slot of a fixed table.

    Shingles that share a slot get the same frequency.  Any order finds all pairs; a good one compares fewer.
    """
    total = np.zeros(1 << _SLOT_BITS, dtype=np.int64)
    for batch in batches:
        for start, end in batches_by_size(batch.column("text")):
            _, shingle = _numbered_shingles(batch.column("text").slice(start, end - start))
            total += np.bincount(_slots(shingle), minlength=len(total))
    slot = np.flatnonzero(total)
    yield pa.record_batch({"slot": slot.astype(np.int32), "n": total[slot]})


def _meeting_pairs(rooted: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of different classes that can be similar, given where a first common shingle stands."""
    open_entries = rooted.join(_several_classes(rooted), "bucket")
    shorter = open_entries.where(_can_be_similar("length", "at", "length", "at", similarity))
    in_order = F.expr("x.length < y.length or (x.length = y.length and x.key < y.key)")
    return shorter.alias("x").join(open_entries.alias("y"), F.expr("x.bucket = y.bucket and x.root <> y.root") & in_order
                                   & _can_be_similar("x.length", "x.at", "y.length", "y.at", similarity)) \
        .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def _shared_buckets(entries: DataFrame) -> DataFrame:
    """The entries (key, bucket) of buckets that hold several texts, with the buckets' sizes."""
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return entries.join(shared, "bucket")


def _led_pairs(entries: DataFrame, similarity: float | None = None) -> DataFrame:
    """Pairs (a, b) of each text with the one of greatest claim in its bucket, if their classes differ.

    With ``similarity``, entries have a length and a place, and only pairs that can be similar are given.
    """
    columns = ["claim", "root"] if similarity is None else ["claim", "root", "length", "at"]
    leaders = entries.groupBy("bucket").agg(
        F.max(F.struct(*columns)).alias("leader"), F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("low <> high").select("bucket", F.col("leader.claim.key").alias("other"), "leader")
    met = F.lit(True) if similarity is None else \
        _can_be_similar("length", "at", "leader.length", "leader.at", similarity)
    return entries.join(leaders, "bucket").where((F.col("root") != F.col("leader.root")) & met) \
        .select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()


def _can_be_similar(length: str, at: str, other_length: str, other_at: str, similarity: float) -> Column:
    """Whether two texts whose first common shingle stands at these places can share enough.

    Texts of x and y shingles are similar if they share ``similarity / (1 + similarity) * (x + y)``
    of them, and after the first common one at most the rest of either text is shared.
    """
    share = similarity / (1 + similarity)
    rest = F.least(F.col(length) - F.col(at), F.col(other_length) - F.col(other_at))
    return rest >= share * (F.col(length) + F.col(other_length)) - _SLACK


def _similar(pairs: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle multisets reach ``similarity``."""
    with_texts = (pairs.join(bodies.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
                  .join(bodies.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_size(batch.column("text_a"), 1 << 21):
                rows = batch.slice(start, end - start)
                near = weighted_jaccard(rows.column("text_a"), rows.column("text_b")) >= similarity
                yield rows.select(["a", "b"]).filter(pa.array(near))

    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def weighted_jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The overlap of two text columns' shingle multisets, row by row: shared count over joint count."""
    keys, counts, totals = [], [], np.zeros(len(left))
    for texts in (left, right):
        row, shingle, count = shingle_counts(*shingle_hashes(*word_hashes(texts)))
        keys.append((row.astype(np.uint64) << np.uint64(40)) | shingle)
        counts.append(count)
        totals += np.bincount(row, weights=count, minlength=len(left))
    both, at_left, at_right = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    shared = np.bincount((both >> np.uint64(40)).astype(np.int64), minlength=len(left),
                         weights=np.minimum(counts[0][at_left], counts[1][at_right]))
    return shared / np.maximum(totals - shared, 1)
