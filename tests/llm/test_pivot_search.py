import numpy as np

from feederlake.llm.pivot_search import nearest_vectors


def test_matches_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, None), (450, [float("nan")] * 6), (451, [None] * 6), (500, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * vectors).astype(int)
    expected = []
    for query in range(0, 300, 50):
        score = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != query][:5]
        expected += [(query, rank + 1, int(i), int(score[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, nearest_vectors(table).collect())) == expected
    assert nearest_vectors(table.limit(0)).count() == 0


def test_a_repeated_query_row_is_searched_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 20)] + [(50, [1.0, 0.0])] * 2 + [(100, [1.0, 0.0]), (100, [-1.0, 0.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [r.vec_id for r in sorted(found) if r.query_id == 50] == [19, 18, 17, 16, 15]
    assert sorted(r["rank"] for r in found if r.query_id == 100) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_rows_of_one_id_are_candidates_of_each_other_and_blocks_change_nothing(spark, monkeypatch):
    rows = [(0, [3.0, 0.0]), (0, [2.0, 0.0]), (0, [2.0, 0.0]), (1, [1.0, 1.0]), (50, [0.0, 1.0]), (7, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' distances", "1 query")
    whole = sorted(map(tuple, nearest_vectors(table, 2).collect()))
    unit = 256 * 256
    assert whole == sorted([(0, 1, 0, 6 * unit), (0, 2, 0, 6 * unit), (0, 1, 0, 6 * unit), (0, 2, 1, 2 * unit),
                            (50, 1, 1, unit), (50, 2, 0, 0)])
    monkeypatch.setattr("feederlake.llm.pivot_search.NUMBERS_PER_BLOCK", 10)
    assert sorted(map(tuple, nearest_vectors(table, 2).collect())) == whole
