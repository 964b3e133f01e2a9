"""Mix sources to target weights.

Each source gets a budget of words by its weight.  Its documents are put into a
random but repeatable order, a running sum of their sizes is taken along that
order, and the mix takes documents up to the budget.  A budget above the
source's size repeats the whole source first.

The order is a hash of the row.  Ranges of that hash split every source into
cells of similar size, so the running sum is a sum per cell, an offset per cell
and a short running sum inside each cell: no task ever sees a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import number_rows
from .tables import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
ROWS_PER_CELL = 1_000_000
FEWEST_CELL_BITS = 8


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_plan(documents: DataFrame, **settings) -> DataFrame:
    """One row per document: doc_id, size, source_size, target (its source's) and taken, in words."""
    rows = documents.select("doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id", "text").alias("draw"))
    return _taken(rows, **settings).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("repeats")).alias("taken"))


def mix_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its columns as they were."""
    rows = documents.select(F.struct("*").alias("document"), "source", word_count().alias("size"),
                            F.xxhash64("doc_id", "text").alias("draw"))
    return _taken(rows, **settings).select(
        "document", F.explode(F.array_repeat(F.lit(1), F.col("repeats").cast("int")))).select("document.*")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Word budgets per source: (name, source_size, target) from (name, source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most_repeats`` times its
    source; what is cut there goes to the others by weight.
    """
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    ranked = number_rows(sizes, [F.col("source").asc_nulls_last()])
    ranked = stored(ranked.select("name", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn + 1)
                                  .alias("weight"), (F.col("source_size") * most_repeats).alias("most")), "sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, last = 0.0, -1.0
    while level != last:
        last = level
        full = F.col("weight") * F.lit(level) > F.col("most")
        cut, open_weight = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        level = (share * total - (cut or 0)) / open_weight
    return ranked.select("name", "source_size",
                         F.least(F.col("weight") * F.lit(level), F.col("most").cast("double")).alias("target"))


def _taken(rows: DataFrame, **settings) -> DataFrame:
    """Add source_size, target and repeats (how often the mix takes the row)."""
    named = rows.withColumn("name", F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("="), "source")))
    sizes = stored(named.groupBy("name", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")),
                   "source-sizes")
    n_rows = sizes.agg(F.sum("n")).first()[0] or 1
    bits = max(FEWEST_CELL_BITS, math.ceil(math.log2(n_rows / ROWS_PER_CELL)))
    in_cells = named.withColumn("cell", F.shiftrightunsigned("draw", 64 - bits))
    before = Window.partitionBy("name").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = in_cells.groupBy("name", "cell").agg(F.sum("size").alias("cell_size")) \
        .select("name", "cell", F.coalesce(F.sum("cell_size").over(before), F.lit(0)).alias("offset")) \
        .join(source_targets(sizes.drop("n"), **settings), "name")
    earlier = Window.partitionBy("name", "cell").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    rest = F.col("target") - whole * F.col("source_size")
    return (in_cells.join(cells, ["name", "cell"]).withColumn("start", start)
            .withColumn("repeats", whole + (F.col("start") + F.col("size") / 2 <= rest).cast("long")))
