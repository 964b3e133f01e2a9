"""Document quality from the text itself and from where it was published.

A classifier on measures of the text (symbols, capitals, digits, repetition,
word and text length) gives each document its own evidence.  The mean evidence
of a source, and of each language section within it, says how good its
documents tend to be.  A source's mean is shrunk towards the mean of the
corpus and a section's towards its source, the more so the fewer documents
stand behind it and the less sources differ (empirical Bayes: how much they
differ is estimated from the corpus).  What the place adds to or takes from the
corpus mean, in log odds, is added to the document's own evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .language import held_out_fifth
from .logistic import fit
from .tables import stored
from .words import batches_by_size, text_bytes, word_hashes

THRESHOLD = 0.5
#: Labelled documents that the classifier is fitted on at most.
SAMPLE = 20_000
N_MEASURES = 10


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, text_score, score (both 0 to 1) and keep (a score of 0.5 or more).

    ``labels`` has doc_id and quality (0 or 1); a fixed fifth of the documents is
    held out of the fit.  A null text counts as empty; a null source or language
    is a place of its own.
    """
    measured = stored(documents.select("doc_id", "source", "lang", "text").mapInArrow(
        _measured, "doc_id long, source string, lang string, measures array<double>"), "text-measures")
    known = labels.where("doc_id is not null and quality in (0, 1)").where(~held_out_fifth()) \
        .select("doc_id", F.col("quality").cast("int").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = measured.join(F.broadcast(known), "doc_id").select("quality", "measures").toArrow()
    values = np.array(sample.column("measures").to_pylist(), dtype=float).reshape(-1, N_MEASURES)
    centre, spread = (values.mean(axis=0), values.std(axis=0) + 1e-9) if len(values) else (np.zeros(N_MEASURES), 1.0)
    weights, intercept = fit((values - centre) / spread, sample.column("quality").to_numpy())
    slopes = weights / spread
    logit = F.aggregate(F.zip_with("measures", F.array(*map(F.lit, slopes.tolist())), lambda x, w: x * w),
                        F.lit(float(intercept - centre @ slopes)), lambda total, x: total + x)
    scored = measured.select("doc_id", held_out_fifth().alias("held_out"), "source", "lang",
                             F.greatest(F.least(logit, F.lit(30.0)), F.lit(-30.0)).alias("logit")) \
        .withColumn("text_score", _chance("logit"))
    places = place_means(scored, "text_score", ["source", "lang"])
    same = F.col("s.source").eqNullSafe(F.col("p.source")) & F.col("s.lang").eqNullSafe(F.col("p.lang"))
    joint = F.col("logit") + F.ln(F.col("place_mean") / (1 - F.col("place_mean"))) \
        - F.ln(F.col("corpus_mean") / (1 - F.col("corpus_mean")))
    return (scored.alias("s").join(places.alias("p"), same).withColumn("joint", joint)
            .select("doc_id", "held_out", "text_score", _chance("joint").alias("score"))
            .withColumn("keep", F.col("score") >= THRESHOLD))


def place_means(rows: DataFrame, value: str, levels: list[str]) -> DataFrame:
    """Shrunk mean of ``value`` for each place, with the corpus mean.

    ``levels`` name the columns of a place from the widest to the narrowest.  The
    means (of values from 0 to 1) are kept off 0 and 1, so that they have log odds.
    """
    leaves = stored(rows.groupBy(*levels).agg(F.count("*").alias("n"), F.sum(value).alias("total"),
                                              F.sum(F.col(value) ** 2).alias("squares")), "places")
    n, total = leaves.agg(F.sum("n"), F.sum("total")).first()
    corpus = min(max((total or 0.0) / (n or 1), 1e-6), 1 - 1e-6)
    means = None
    for depth in range(1, len(levels) + 1):
        groups = leaves.groupBy(*levels[:depth]).agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                                     F.sum("squares").alias("squares"))
        if means is None:
            groups = groups.withColumn("parent", F.lit(corpus))
        else:
            same = [F.col(f"g.{name}").eqNullSafe(F.col(f"m.{name}")) for name in levels[:depth - 1]]
            groups = groups.alias("g").join(means.alias("m"), same).select("g.*", F.col("place_mean").alias("parent"))
        ratio = _noise_ratio(groups)
        shrunk = (F.col("total") + F.lit(ratio) * F.col("parent")) / (F.col("n") + F.lit(ratio))
        means = groups.select(*levels[:depth], F.greatest(F.least(shrunk, F.lit(1 - 1e-6)), F.lit(1e-6))
                              .alias("place_mean"))
    return means.withColumn("corpus_mean", F.lit(corpus))


def _noise_ratio(groups: DataFrame) -> float:
    """Variance within groups over variance between their true means: how many rows the parent's mean is worth."""
    mean = F.col("total") / F.col("n")
    n, n_groups, within, apart, squares = groups.agg(
        F.sum("n"), F.count("*"), F.sum(F.col("squares") - F.col("n") * mean ** 2),
        F.sum(F.col("n") * (mean - F.col("parent")) ** 2), F.sum(F.col("n").cast("double") ** 2)).first()
    if not n or n <= n_groups:
        return 100.0
    noise = max(within / (n - n_groups), 1e-9)
    between = (apart - n_groups * noise) / n
    return min(max(noise / between, 1.0), 1e6) if between > 0 else 1e6


def _chance(logit: str):
    return 1 / (1 + F.exp(-F.col(logit)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in batches_by_size(batch.column("text"), 1 << 20):
            rows = batch.slice(start, end - start)
            values = measures(rows.column("text"))
            offsets = np.arange(0, values.size + 1, N_MEASURES, dtype=np.int32)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id").cast(pa.int64()), "source": rows.column("source"),
                "lang": rows.column("lang"), "measures": pa.ListArray.from_arrays(offsets, values.ravel())})


_UPPER, _LOWER, _DIGIT, _SPACE, _STOP = (np.zeros(256, dtype=bool) for _ in range(5))
_UPPER[ord("A"):ord("Z") + 1] = _LOWER[ord("a"):ord("z") + 1] = _DIGIT[ord("0"):ord("9") + 1] = True
_SPACE[[9, 10, 11, 12, 13, 32]] = _STOP[[ord(c) for c in ".,;:'\"-()?"]] = True
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _SPACE | _STOP)
_SYMBOL[128:] = False


def measures(texts: pa.Array) -> np.ndarray:
    """One row of measures per text; all are shares or logarithms."""
    data, offsets = text_bytes(texts)
    words, word_offsets = word_hashes(texts)
    n_bytes, n_words = np.diff(offsets), np.diff(word_offsets)

    def per_text(flags: np.ndarray, places: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[places]).astype(float)

    owner = np.repeat(np.arange(len(texts)), n_words)
    repeats = []
    for gap in (1, 2, 3):
        again = np.zeros(len(words), dtype=bool)
        again[gap:] = (words[gap:] == words[:-gap]) & (owner[gap:] == owner[:-gap])
        repeats.append(per_text(again, word_offsets))
    upper, lower = per_text(_UPPER[data], offsets), per_text(_LOWER[data], offsets)
    symbols = per_text(_SYMBOL[data], offsets)
    some_words = np.maximum(n_words, 1)
    return np.stack([
        upper / np.maximum(upper + lower, 1), np.sqrt(np.minimum(symbols / some_words, 4.0)),
        np.minimum(symbols / some_words, 0.2), per_text(_DIGIT[data], offsets) / np.maximum(n_bytes, 1),
        per_text(_STOP[data], offsets) / some_words, *(np.sqrt(r / some_words) for r in repeats),
        np.log1p(n_words), np.log1p(n_bytes / some_words)], axis=1)
