import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from feederlake.llm.resampling import BUCKETS, draw_like_target, kth_key


def runs(text):
    """The number of words of a text, and the bucket of each of its runs of one to three words."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % BUCKETS
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def drawn_by_sorting(documents, target, percent):
    corpus = [0] * BUCKETS
    wanted = [0] * BUCKETS
    for counts, texts in ((corpus, [row[1] for row in documents]), (wanted, target)):
        for text in texts:
            for bucket in runs(text)[1]:
                counts[bucket] += 1
    s, t = sum(corpus), sum(wanted)
    gain = [math.floor(1000 * math.log((b + 1) * (s + BUCKETS) / ((a + 1) * (t + BUCKETS)))) for a, b in zip(corpus, wanted)]
    rows = []
    for doc_id, text, *_ in documents:
        n_words, features = runs(text)
        noise = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket] for bucket in features)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32)))
        rows.append([doc_id, len(features), weight, score, None, n_words])
    eligible = sorted((row for row in rows if row[5] >= 20), key=lambda row: (-row[3], row[0] is None, row[0]))
    for place, row in enumerate(eligible[:percent * len(eligible) // 100], 1):
        row[4] = place
    return sorted((tuple(row[:5]) for row in rows), key=str)


# Invented words, in other case, joined by odd characters, and one very long.
WORDS = ["Rot", "grün", "BLAU", "x1", "日本", "É", "a_b", "q" * 100]


def invented(n, seed):
    random.seed(seed)
    return [(i, random.choice([" ", "-", "\n"]).join(random.choices(WORDS, k=random.randrange(40))), None, None)
            for i in range(n)]


@pytest.mark.parametrize("percent", [0, 5, 60, 100])
def test_draw_matches_a_full_sort(spark, documents, percent):
    rows = invented(300, 1)
    rows += [(None, None, None, None), (301, "", None, None), (None, "wort " * 30, None, None)] + [(302, "blau " * 25, None, None)] * 9
    target = ["blau grün " * 20, None, "日本"]
    found = draw_like_target(documents(rows), spark.createDataFrame([(text,) for text in target], "text string"), percent)
    assert sorted(map(tuple, found.collect()), key=str) == drawn_by_sorting(rows, target, percent)


def test_no_documents(spark, documents):
    assert draw_like_target(documents([]), spark.createDataFrame([], "text string")).count() == 0


def test_kth_key_with_few_pivots_and_ties(spark):
    values = [i * 7919 % 101 for i in range(500)]
    places = spark.createDataFrame([(-v, False, v % 3) for v in values], "low long, unnamed boolean, doc_id long") \
        .select(F.struct("low", "unnamed", "doc_id").alias("place"))
    in_order = sorted((-v, False, v % 3) for v in values)
    for k in (1, 77, 500):
        assert kth_key(places, k, pivots=4) == in_order[k - 1]
