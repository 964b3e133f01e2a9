import random

import numpy as np
import pyarrow as pa

from feederlake.llm.bagminhash import signatures
from feederlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes, weighted_jaccard
from feederlake.llm.words import mix


def brute_force_similarity(left, right):
    def shingles(text):
        words = text.lower().split()
        return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))]
    a, b = shingles(left), shingles(right)
    shared = sum(min(a.count(s), b.count(s)) for s in set(a))
    return shared / (len(a) + len(b) - shared)


def made_up_corpus(seed):
    """Invented texts: a few originals with lightly and heavily edited copies."""
    draw = random.Random(seed)
    word = lambda: "w" + str(draw.randrange(5000))
    texts = []
    for _ in range(6):
        original = [word() for _ in range(draw.randrange(40, 160))]
        texts.append(" ".join(original))
        for edits in (0, 1, 1, 2, 3, 6):
            copy = list(original)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def test_signature_agreement_estimates_weighted_jaccard():
    draw = np.random.default_rng(3)
    left, right = draw.integers(0, 7, 80), draw.integers(0, 7, 80)
    element = mix(np.arange(80, dtype=np.uint64))
    a, b = np.flatnonzero(left), np.flatnonzero(right)
    owner = np.concatenate([np.zeros(len(a), int), np.ones(len(b), int)])
    both = signatures(owner, np.concatenate([element[a], element[b]]), np.concatenate([left[a], right[b]]), 2, 8192)
    truth = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((both[0] == both[1]).mean() - truth) < 0.025


def test_similarity_matches_brute_force():
    texts = made_up_corpus(1)[:14] + ["a b", "a b", "a a a a a a a a", "a a a a a a"]
    left, right = texts, texts[1:] + texts[:1]
    got = weighted_jaccard(pa.array(left), pa.array(right))
    assert np.allclose(got, [brute_force_similarity(x, y) for x, y in zip(left, right)])


def test_classes_match_brute_force(documents):
    texts = made_up_corpus(2)
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if brute_force_similarity(texts[i], texts[j]) >= 0.8:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = near_duplicate_classes(documents([(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(root))


def test_similar_pairs_among_many_texts_on_one_template_are_found(documents):
    draw = random.Random(4)
    word = lambda: "w" + str(draw.randrange(10 ** 6))
    template, texts = [word() for _ in range(150)], []
    for _ in range(400):  # made-up texts that are about 0.6 alike, and 40 copies with a few words changed
        texts.append(template + [word() for _ in range(50)])
    for i in range(40):
        copy = list(texts[i])
        for at in (20, 70, 120):
            copy[at] = word()
        texts.append(copy)
    texts = [" ".join(text) for text in texts]
    assert brute_force_similarity(texts[0], texts[1]) < 0.7 < 0.8 < brute_force_similarity(texts[0], texts[400])
    got = near_duplicate_classes(documents([(i, t, None, None) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i % 400 for i in range(440)}


def test_odd_rows_and_kept_columns(spark, documents):
    rows = [(1, None, None, None), (2, None, None, None), (3, "", None, None), (4, "", None, None),
            (5, "same", None, None), (5, "same", None, None), (None, "same", None, None), (6, "other", None, None)]
    got = near_duplicate_classes(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.class_id) for r in got) == \
        [(0, 5), (1, 1), (2, 2), (3, 3), (4, 3), (5, 5), (5, 5), (6, 6)]
    clashing = documents([r + ("x",) for r in rows], ", key string")
    kept = drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 6]
    assert near_duplicate_classes(documents([])).count() == 0


def test_columns_of_any_name_survive(spark):
    rows = spark.createDataFrame([(1, "one two three four five six", 7, "x"), (2, "one two three four five six", 8, "y"),
                                  (None, None, 9, None)], "doc_id long, text string, _key int, place string")
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, rows.where("_key <> 8").collect()), key=str)
