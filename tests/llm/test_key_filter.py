"""The key filter passes every row of the given keys and few others."""

from feederlake.llm.key_filter import possibly_among
from feederlake.llm.tables import text_key


def test_no_row_of_a_key_is_missed_and_both_sides_add_up(spark):
    texts = [f"text {n}" for n in range(20000)]
    rows = spark.createDataFrame([(t,) for t in texts + texts[:50] + [None, ""]], "text string").select("text", text_key("text").alias("key"))
    keys = spark.createDataFrame([(t,) for t in [*texts[::7], None]], "text string").select(text_key("text").alias("key"))
    inside = [r.text for r in possibly_among(rows, keys).collect()]
    outside = [r.text for r in possibly_among(rows, keys, "left_anti").collect()]
    wanted = texts[::7] + [t for t in texts[:50] if t in texts[::7]]
    assert not set(wanted) & set(outside) and len(wanted) <= len(inside) <= len(wanted) + 20
    assert None in outside and sorted(map(str, inside + outside)) == sorted(map(str, texts + texts[:50] + [None, ""]))


def test_no_keys_leave_every_row_outside(spark):
    rows = spark.createDataFrame([(b"a",), (None,)], "key binary")
    assert possibly_among(rows, rows.limit(0)).count() == 0
    assert possibly_among(rows, rows.limit(0), "left_anti").count() == 2
