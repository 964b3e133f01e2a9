"""The prefix trie of conversations: what a trainer saves by computing shared beginnings once.

A node is a distinct sequence of first turns.  Identical conversations are
collapsed first, into one weighted sequence with the list of conversations that
end there, so a dialogue that was logged a million times costs one row per turn.
Sequences that are no proper prefix of another are the leaves.  Every node's
figures are then sums over the prefixes of the weighted sequences, which Spark
aggregates partially before the shuffle: no task ever holds a subtree.

Sums over a subtree need each of its nodes once.  A node belongs to its smallest
member, whose nodes form the end of its own path.  So the part of a subtree that
belongs to one member is a running sum from the end of that member's path.

A prefix is identified by its length and two 64-bit hashes, each the exclusive
or of one hash per turn and place, which a running aggregate can build.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .mixing import word_count
from .tables import stored

FAMILY = 20
MOST_SHARED = 3
IDS_PER_CHUNK = 4096
NODE = ["depth", "high", "low"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, at, turn, words): the turns of each conversation from 1 on, in order.

    Turns are ordered by ``turn`` (null first), then by role and text digest, so
    repeated turn numbers have a fixed order too.  A null role or text counts as
    empty.  ``turn`` becomes a digest of both.  Rows without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    order = Window.partitionBy("conv_id").orderBy(F.col("number").asc_nulls_first(), "role", "turn")
    return (conversations.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("number"), role.alias("role"),
                    content.alias("turn"), word_count("text").alias("words"))
            .select("conv_id", F.row_number().over(order).alias("at"), "turn", "words"))


def with_shared_beginnings(turns: DataFrame, family: int = FAMILY, most: int = MOST_SHARED) -> DataFrame:
    """Conversations rebuilt so that families of them share their first turns.

    A conversation's first ``h`` turns (0 to ``most``, by a checksum of its id)
    are replaced by the first ``h`` of the one whose id is the next lower multiple
    of ``family``, as far as it has them.  Takes and returns (conv_id, at, turn,
    words), with a row of ``at`` 0 for every conversation, turnless ones included.
    """
    head = F.col("conv_id") - F.col("conv_id") % family
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    first_turns = turns.where((F.col("at") <= most) & (head == F.col("conv_id"))) \
        .groupBy(F.col("conv_id").alias("head")).agg(F.sort_array(F.collect_list(F.struct("at", "turn", "words"))).alias("first"))
    plans = turns.select("conv_id").distinct().withColumn("head", head).withColumn("shared", shared) \
        .join(first_turns, "head", "left") \
        .select("conv_id", "shared", F.slice(F.coalesce("first", F.array()), 1, F.col("shared")).alias("first"))
    taken = plans.select("conv_id", F.explode("first").alias("t")).select("conv_id", "t.*")
    own = turns.join(plans.select("conv_id", "shared", F.size("first").alias("n")), "conv_id") \
        .where("at > shared").select("conv_id", (F.col("at") - F.col("shared") + F.col("n")).alias("at"), "turn", "words")
    tops = plans.select("conv_id", F.lit(0).alias("at"), F.lit(None).cast("binary").alias("turn"),
                        F.lit(0).cast("long").alias("words"))
    return tops.unionByName(taken).unionByName(own)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, at, turn, words; ``at`` 0 opens each conversation).

    conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id,
    null for the root), n_convs, n_children, n_leaves, saved_tokens (words that
    need not be computed again, in the whole subtree) and ends_sha256 (a digest of
    the ids of the conversations that end here).  An empty table has no nodes.
    """
    along = Window.partitionBy("conv_id").orderBy("at")
    hashes = [F.bit_xor(F.when(F.col("at") > 0, F.xxhash64(*key)).otherwise(0)).over(along)
              for key in (("at", "turn"), ("turn", "at"))]
    paths = stored(turns.select("conv_id", F.col("at").alias("depth"), hashes[0].alias("high"), hashes[1].alias("low"),
                                "words", F.lead("at").over(along).isNull().alias("last")), "conversation-paths")

    ends = paths.where("last").select("conv_id", *NODE)
    sequences = stored(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")),
                       "sequences")
    prefixes = stored(paths.join(sequences.select("conv_id", "n_convs"), "conv_id"), "weighted-prefixes")
    inner = prefixes.where("not last").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    nodes = stored(prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id")), "trie-nodes")
    owned = prefixes.join(nodes.select("conv_id", "depth", F.lit(True).alias("own")), ["conv_id", "depth"], "left") \
        .join(leaves, "conv_id", "left").withColumn("own", F.coalesce("own", F.lit(False)))
    back = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    ahead = owned.select(
        *NODE, "conv_id", "n_convs", F.coalesce("leaf", F.lit(0)).alias("leaf"),
        F.coalesce(F.lag("own").over(back), F.lit(False)).cast("int").alias("child"),
        (F.col("n_convs") * F.sum("words").over(back) - F.sum(F.when(F.col("own"), F.col("words")).otherwise(0)).over(back))
        .alias("saved"),
        F.when(F.col("own"), F.struct(*[F.lead(c).over(back).alias(c) for c in NODE])).alias("parent"))
    figures = stored(ahead.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.sum("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")),
        "trie-figures")

    parents = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return figures.join(end_digests(ends), NODE, "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in order, joined by commas.

    Ids are first packed into strings of neighbouring ids, and a task then digests
    a node's strings one after the other without holding them together.
    """
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK)
    packed = ends.groupBy(*NODE, chunk.alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return packed.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").select(*NODE, "ids") \
        .mapInArrow(_digest_groups, "depth int, high long, low long, ends_sha256 string")


def _digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for *node, ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if node == current:
                digest.update(b",")
            else:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_batch(done)
    if current:
        yield _digest_batch([(*current, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = {"depth": pa.int32(), "high": pa.int64(), "low": pa.int64(), "ends_sha256": pa.string()}
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types.values())], names=list(types))


def conversation_nodes(conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations after families of them were given shared beginnings."""
    turns = stored(numbered_turns(conversations), "numbered-turns")
    return prefix_trie(with_shared_beginnings(turns))
