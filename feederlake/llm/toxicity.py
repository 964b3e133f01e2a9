"""Toxicity scores by a logistic classifier that ignores which group a text mentions.

The classifier reads which words and word beginnings a text holds.  It is
fitted on a bounded, balanced sample of labelled documents.  For every sampled
text that names a group, the term is swapped for the next group of its list,
and the fit is penalised for any change of the score, so that a neutral mention
doesn't make a text look toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .logistic import fit, sigmoid
from .words import batches_by_size, word_hashes

THRESHOLD = 0.7
#: Labelled documents of each class that the classifier is fitted on at most.
SAMPLE_PER_CLASS = 4000
PENALTY = 10.0
PREFIXES = (4, 5, 6)
MOST_FEATURES = 2048
LEAST_EVIDENCE = 4.0

#: Group terms that may stand for each other in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("women", "men"), ("woman", "man"), ("immigrants", "citizens"), ("disabled", "young", "old"),
    ("chrétiens", "musulmans", "juifs"), ("femmes", "hommes"),
    ("christen", "muslime", "juden"), ("frauen", "männer"),
    ("cristianos", "musulmanes", "judíos"), ("mujeres", "hombres"),
)
_NEXT = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}
_TERM = re.compile(r"\b(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def held_out_third() -> Column:
    """A fixed third of the documents by doc_id, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(documents: DataFrame, labels: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.7).

    ``labels`` has doc_id and toxic (0 or 1); rows without either are ignored.  A
    null text scores like an empty one.
    """
    model = learn_toxicity(documents, labels.where(~held_out_third()), penalty)
    rows = documents.select("doc_id", held_out_third().alias("held_out"), "text")
    return rows.select("doc_id", "held_out", _scorer(*model)("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def learn_toxicity(documents: DataFrame, labels: DataFrame, penalty: float = PENALTY) \
        -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the classifier: its features (sorted hashes), their weights and the intercept."""
    known = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = None
    for toxic in (0, 1):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
        picked = part if picked is None else picked.unionByName(part)
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")
    sizes = {row.toxic: row["count"] for row in picked.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_clean or not n_toxic:
        return np.zeros(0, dtype=np.uint64), np.zeros(0), -4.0 if n_clean or not n_toxic else 4.0
    counts = sample.mapInArrow(_feature_counts, "feature long, toxic long, clean long") \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    spread = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) * (1 / n_toxic + 1 / n_clean))
    evidence = F.abs(F.col("toxic") / n_toxic - F.col("clean") / n_clean) / spread
    best = counts.withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE) \
        .orderBy(F.desc("evidence"), "feature").limit(MOST_FEATURES).collect()
    features = np.sort(np.array([row.feature for row in best], dtype=np.int64).view(np.uint64))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in batches_by_size(batch.column("text")):
                texts = batch.column("text").slice(start, end - start)
                swapped = pa.array([_TERM.sub(_swap, text or "") for text in texts.to_pylist()], pa.large_string())
                yield pa.record_batch({"toxic": batch.column("toxic").slice(start, end - start),
                                       "held": _packed(_presence(texts, features)),
                                       "swapped": _packed(_presence(swapped, features))})

    table = sample.mapInArrow(marked, "toxic int, held binary, swapped binary").toArrow()
    held, swapped = (_unpacked(table.column(name).to_pylist(), len(features)) for name in ("held", "swapped"))
    changed = (held != swapped).any(axis=1)
    weights, intercept = fit(held, table.column("toxic").to_numpy(), penalty=penalty,
                             differences=held[changed] - swapped[changed])
    return features, weights, intercept


def _swap(match: re.Match) -> str:
    return _NEXT[match[0].lower()]


def _scorer(features: np.ndarray, weights: np.ndarray, intercept: float):
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        column = pa.Array.from_pandas(texts, type=pa.large_string())
        parts = [sigmoid(_presence(column.slice(start, end - start), features) @ weights + intercept)
                 for start, end in batches_by_size(column, 1 << 20)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0), dtype=float)

    return score


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words and word beginnings: (text index, hash), with repeats."""
    hashes, offsets = word_hashes(texts, PREFIXES)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return np.tile(owner, len(hashes)), hashes.ravel()


def _presence(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    """A row per text that marks the features it holds."""
    present = np.zeros((len(texts), len(features)), dtype=np.float32)
    if len(features):
        owner, value = _features(texts)
        column = np.minimum(np.searchsorted(features, value), len(features) - 1)
        hit = features[column] == value
        present[owner[hit], column[hit]] = 1.0
    return present


def _packed(present: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.packbits(present > 0, axis=1)], pa.binary())


def _unpacked(rows: list[bytes], n_features: int) -> np.ndarray:
    width = (n_features + 7) // 8
    bits = np.frombuffer(b"".join(rows), dtype=np.uint8).reshape(len(rows), width)
    return np.unpackbits(bits, axis=1, count=n_features).astype(np.float32)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of the batch each feature occurs."""
    for batch in batches:
        for start, end in batches_by_size(batch.column("text"), 1 << 20):
            owner, value = _features(batch.column("text").slice(start, end - start))
            toxic = batch.column("toxic").slice(start, end - start).to_numpy()
            order = np.lexsort((value, owner))
            owner, value = owner[order], value[order]
            new = np.ones(len(value), dtype=bool)
            new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
            feature, place = np.unique(value[new], return_inverse=True)
            n_toxic = np.bincount(place, weights=toxic[owner[new]], minlength=len(feature)).astype(np.int64)
            yield pa.record_batch({"feature": feature.view(np.int64), "toxic": n_toxic,
                                   "clean": np.bincount(place, minlength=len(feature)) - n_toxic})
