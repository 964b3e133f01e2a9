"""Remove passages of lines that occurred before, anywhere in the corpus.

Every three consecutive lines of a text form a window.  A window that occurs
more than once stays where it occurs first, in the order of doc_id and line,
and the lines that its later occurrences cover are removed.  A line of more than
``LONG_LINE_WORDS`` words is a passage by itself and also forms a window alone.
Each removed line thus has an earlier copy that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
LONG_LINE_WORDS = 50


def drop_repeated_lines(documents: DataFrame, lines: int = WINDOW_LINES) -> DataFrame:
    """One row per document: doc_id, text without the repeated lines, n_lines before and n_removed.

    Space around a line doesn't count, and blank lines are neither compared nor
    removed.  A text of fewer lines than a window is one window.  A null text
    stays null.  Rows with equal doc_id and text count as one document.
    """
    named = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    windows = named.where("text is not null").select("doc_id", "version", F.expr(r"""
        filter(transform(split(text, '\n'), (x, i) -> named_struct('at', i, 'line', trim(BOTH ' \t\r' FROM x))),
               x -> x.line <> '')""").alias("filled")) \
        .where("size(filled) > 0").select("doc_id", "version", F.explode(F.expr(rf"""
        transform(concat(
            transform(sequence(0, greatest(size(filled) - {lines}, 0)), i -> slice(filled, i + 1, {lines})),
            transform(filter(filled, x -> size(split(x.line, '\\s+')) > {LONG_LINE_WORDS}), x -> array(x))),
        w -> named_struct('at', w.at, 'code', xxhash64(w.line), 'check', hash(w.line)))""")).alias("window")) \
        .select("doc_id", "version", "window.*")
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("version"), F.col("at"))
    repeated = windows.groupBy("code", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where("first <> last").select("code", "check", "first")
    covered = windows.join(repeated, ["code", "check"]).where(place != F.col("first")) \
        .select("doc_id", "version", F.explode("at").alias("line")) \
        .groupBy("doc_id", "version").agg(F.collect_set("line").alias("removed"))
    key = [F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")), F.col("d.version") == F.col("c.version")]
    return named.alias("d").join(covered.alias("c"), key, "left").select(
        "d.doc_id",
        F.expr(r"""if(c.removed is null, d.text, array_join(
            filter(split(d.text, '\n'), (x, i) -> not array_contains(c.removed, i)), '\n'))""").alias("text"),
        F.coalesce(F.size(F.split("d.text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("c.removed"), F.lit(0)).alias("n_removed"))
