"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams of one to three
characters, counted over all its texts.  A document's own most frequent n-grams
are compared with each profile: every n-gram adds the distance between its two
ranks, or the length of a full profile if the profile lacks it.  The language with
the least total distance wins.  Of a document's equally frequent n-grams, those
that some profile holds come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import batches_by_size, mix, text_bytes

PROFILE_SIZE = 300
LONGEST_GRAM = 3
UNKNOWN = "und"
_SLOT_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_ROW_BITS = 10
_ROWS = 1 << _ROW_BITS
_TEXT_BYTES = 1 << 19


def held_out_fifth() -> Column:
    """A fixed fifth of the documents by doc_id, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predict_language(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score (0 to 1).

    Profiles are learned from the documents that have a ``lang`` and aren't held
    out.  ``lang_pred`` is one of their values, or ``und`` for a null text, a text
    without letters, or where nothing could be learned.  ``score`` is the lead of
    the winner over the runner-up, relative to the runner-up's distance.
    """
    learned = learn_profiles(documents.where(~held_out_fifth()))
    return identify(documents.select("doc_id", held_out_fifth().alias("held_out"), "text"), learned) \
        .select("doc_id", "held_out", "lang_pred", "score")


def drop_unidentified(documents: DataFrame) -> DataFrame:
    """Keep the documents whose language can be told, with their columns as they were."""
    learned = learn_profiles(documents.where(~held_out_fifth()))
    rows = documents.select(F.struct("*").alias("document"), "text")
    return identify(rows, learned).where(F.col("lang_pred") != UNKNOWN).select("document.*")


def learn_profiles(documents: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of every language, in order; ties go to the smaller code."""
    counted = documents.where("lang is not null and text is not null").select("lang", "text") \
        .mapInArrow(_count_grams, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = counted.withColumn("place", place).where(F.col("place") <= size)
    rows = best.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "gram"))).alias("grams")).collect()
    return {row.lang: [g.gram for g in row.grams] for row in sorted(rows)}


def identify(rows: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add lang_pred and score to rows that hold a ``text``."""
    languages = sorted(profiles)
    grams = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
    ranks = np.full((len(languages), len(grams)), PROFILE_SIZE, dtype=np.int32)
    for row, language in enumerate(languages):
        ranks[row, np.searchsorted(grams, profiles[language])] = np.arange(len(profiles[language]))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        column = pa.Array.from_pandas(texts, type=pa.large_string())
        known, winners, scores = _filled_slots(grams), [], []
        for start, end in batches_by_size(column, _TEXT_BYTES):
            for first in range(start, end, _ROWS):
                part = column.slice(first, min(_ROWS, end - first))
                winner, score = _nearest(part, grams, known, ranks)
                winners.append(winner)
                scores.append(score)
        names = np.array([*languages, UNKNOWN], dtype=object)
        picked = np.concatenate(winners) if winners else np.zeros(0, dtype=np.int64)
        return pd.DataFrame({"lang_pred": names[picked], "score": np.concatenate(scores) if scores else []})

    return rows.withColumn("_language", predict("text")) \
        .select(*rows.columns, "_language.lang_pred", "_language.score")


@cache
def _folded() -> np.ndarray:
    """For every code point, its lower-case letter, or 32 (a space) where it isn't a letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of a text column as (text index, code), and which texts have letters.

    N-grams stay within a word and the spaces around it.  Their code points are packed 21 bits each.
    """
    data, offsets = text_bytes(texts)
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    letters = np.frombuffer(bytes(data).decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    starts = lead[offsets] + np.arange(len(offsets))  # one space goes before every text
    points = np.full(len(letters) + len(texts) + 2, 32, dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    points[np.arange(len(letters)) + np.repeat(np.arange(1, len(texts) + 1), np.diff(lead[offsets]))] = \
        _folded()[letters]
    points = points[:len(owner) + 2]
    space = points == 32
    keep = ~(space[:-1] & space[1:])  # of several spaces the last one stays
    keep[-1] = True
    at = np.flatnonzero(keep[:len(owner)])
    owner = np.concatenate([owner[at], [-1, -1]])
    points = np.concatenate([points[at], [32, 32]])
    filled = np.bincount(owner[:-2][points[:-2] != 32], minlength=len(texts)) > 0
    owners, codes = [], []
    code, whole = points.copy(), points != 32
    for length in range(1, LONGEST_GRAM + 1):
        if length > 1:
            code = code[:-1] | (points[length - 1:] << (21 * (length - 1)))
            inner = points[length - 2:-1] != 32 if length > 2 else np.ones(len(code), dtype=bool)
            whole = inner & (owner[:len(code)] == owner[length - 1:])
        chosen = np.flatnonzero(whole & (owner[:len(code)] >= 0))
        owners.append(owner[chosen])
        codes.append(code[chosen])
    return np.concatenate(owners), np.concatenate(codes), filled


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, group = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
        for start, end in batches_by_size(batch.column("text"), _TEXT_BYTES):
            owner, code, _ = _grams(batch.column("text").slice(start, end - start))
            for number in np.unique(group[start:end]):
                gram, n = np.unique(code[group[start:end][owner] == number], return_counts=True)
                yield pa.record_batch({"lang": pa.array([names[number]] * len(gram), pa.string()),
                                       "gram": gram, "n": n.astype(np.int64)})


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams.view(np.uint64) * _SPREAD) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _filled_slots(grams: np.ndarray) -> np.ndarray:
    """A hashed table that rules out most n-grams that aren't among ``grams``."""
    known = np.zeros(1 << _SLOT_BITS, dtype=bool)
    known[_slots(grams)] = True
    return known


def _nearest(texts: pa.Array, grams: np.ndarray, known: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's nearest profile (the number of profiles if none) and its lead."""
    owner, code, filled = _grams(texts)
    if not len(ranks):
        return np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
    maybe = np.flatnonzero(known[_slots(code)])
    column = np.minimum(np.searchsorted(grams, code[maybe]), len(grams) - 1)
    same = grams[column] == code[maybe]
    hit, column = maybe[same], column[same]
    counts = np.bincount(owner[hit] * len(grams) + column, minlength=len(texts) * len(grams))
    held = np.flatnonzero(counts)
    other = np.ones(len(code), dtype=bool)
    other[hit] = False
    row_shift = np.uint64(64 - _ROW_BITS)
    foreign, n_foreign = np.unique((owner[other].astype(np.uint64) << row_shift)
                                   | (mix(code[other].view(np.uint64)) >> np.uint64(_ROW_BITS)), return_counts=True)
    row = np.concatenate([held // len(grams), (foreign >> row_shift).astype(np.int64)])
    column = np.concatenate([held % len(grams), np.full(len(foreign), len(grams))])
    order = np.argsort((row << 40) - np.concatenate([counts[held], n_foreign]), kind="stable")
    row, column = row[order], column[order]
    own_rank = np.arange(len(row)) - np.searchsorted(row, row)
    ranked = own_rank < PROFILE_SIZE
    row, column, own_rank = row[ranked], column[ranked], own_rank[ranked]
    distance = np.stack([np.bincount(row, np.where(profile[column] < PROFILE_SIZE, np.abs(profile[column] - own_rank),
                                                   PROFILE_SIZE), minlength=len(texts))
                         for profile in np.pad(ranks, ((0, 0), (0, 1)), constant_values=PROFILE_SIZE)], axis=1)
    winner = np.where(filled, distance.argmin(axis=1), len(ranks))
    ordered = np.sort(distance, axis=1)
    second = ordered[:, 1] if ordered.shape[1] > 1 else np.maximum(np.bincount(row, minlength=len(texts)) * PROFILE_SIZE, 1)
    lead = np.where(filled, 1 - ordered[:, 0] / np.maximum(second, 1), 0.0)
    return winner, np.clip(np.where(second > 0, lead, 0.0), 0.0, 1.0)
