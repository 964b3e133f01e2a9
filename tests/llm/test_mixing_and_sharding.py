from collections import Counter, defaultdict

from feederlake.llm.mixing import mix_documents, mix_plan
from feederlake.llm.sharding import communication_matrix, shard_documents, shard_plan


def made_up_rows():
    return [(i, "word " * (i % 7 + 1), None, f"s{i % 4}" if i % 9 else None) for i in range(400)]


def test_mix_meets_targets_and_reruns_agree(documents):
    docs = documents(made_up_rows())
    source = {row[0]: row[3] for row in made_up_rows()}
    plan = mix_plan(docs).collect()
    taken, target = defaultdict(int), {}
    for row in plan:
        assert row.taken in (0, row.size, 2 * row.size)
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
    assert abs(sum(target.values()) - 1.5 * sum(row.size for row in plan)) < 1e-6
    assert all(abs(taken[name] - target[name]) <= 4 for name in target)
    assert sorted(plan) == sorted(mix_plan(docs.repartition(5)).collect())
    copies = Counter(row.doc_id for row in mix_documents(docs).collect())
    assert all(copies[row.doc_id] * row.size == row.taken for row in plan)


def test_mix_of_odd_rows(documents):
    got = mix_plan(documents([(1, None, None, None), (2, "", None, "a"), (3, "x y z\x0bq", None, "b")])).collect()
    assert {r.doc_id: r.size for r in got} == {1: 0, 2: 0, 3: 3}
    assert mix_plan(documents([])).count() == 0


def test_shards_are_even_and_gapless(documents):
    docs = documents(made_up_rows() + [(None, None, None, None), (7, "twice", None, None), (7, "twice", None, None)])
    rows = shard_plan(docs).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == 403 and {len(s) for s in slots.values()} == {50, 51}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(str, rows)) == sorted(map(str, shard_plan(docs.repartition(3)).collect()))
    assert shard_documents(docs).columns == [*docs.columns, "shard", "slot"]
    assert shard_plan(documents([])).count() == 0


def test_copies_of_a_row_are_placed_independently(documents):
    places = defaultdict(list)
    for row in shard_documents(documents([(i % 800, f"text {i % 800}", None, None) for i in range(1600)])).collect():
        places[row.doc_id].append((row.shard, row.slot))
    together = [abs(a[1] - b[1]) for a, b in places.values() if a[0] == b[0]]
    assert 50 < len(together) < 150  # an eighth of 800 is expected
    assert sum(gap == 1 for gap in together) < 10


def test_matrix_keeps_both_margins():
    sent = communication_matrix([5, 0, 17, 3], 4, seed=1)
    assert sent.sum(axis=1).tolist() == [5, 0, 17, 3] and sent.sum(axis=0).tolist() == [7, 6, 6, 6]


def test_stored_documents_are_sharded_like_others(spark, documents, tmp_path):
    rows = [(i // 2, f"text {i // 2}", None, None) for i in range(90)] + [(None, None, None, None)] * 10
    documents(rows).repartition(3).write.parquet(str(tmp_path / "documents"))
    table = spark.read.parquet(str(tmp_path / "documents"))
    sharded = shard_documents(table, shards=4, as_read=True)
    assert sorted(map(str, sharded.drop("shard", "slot").collect())) == sorted(map(str, table.collect()))
    assert sorted((r.shard, r.slot) for r in sharded.collect()) == [(s, n) for s in range(4) for n in range(25)]
