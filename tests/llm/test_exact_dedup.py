import hashlib
import re

from tripyard.llm.exact_dedup import exact_groups, without_copies

# Texts made up for the test.
ROWS = [
    (5, "a b", "x"), (3, "ab", "x"), (9, "a\t b", None), (7, None, "y"), (2, "", "y"), (8, " \n", "y"),
    (1, "ab ", "x"), (4, "é" * 50_000, "x"), (6, "é" * 50_000, "x"), (6, "é" * 50_000, "x"),
]


def by_hand(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(normal.encode()).hexdigest())
        for normal, g in groups.items()
        for _, doc_id in g
    )


def test_groups_match_a_direct_computation(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string").repartition(7)
    for fan_in in (2, 16):
        assert sorted(map(tuple, exact_groups(docs, fan_in).collect())) == by_hand(ROWS)


def test_copies_go_and_columns_stay(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, run string")
    left = without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 8, 9]


def test_a_text_that_fills_most_of_the_table_and_an_empty_table(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, string(id), 'same') as text")
    assert exact_groups(docs).where("group_size = 2000 and keep_id = 1").count() == 2000
    assert exact_groups(docs.limit(0)).count() == 0


def test_rows_without_an_id_and_ids_with_several_texts(spark):
    kinds = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "same"), (1, "same"), (2, "same"), (None, "same, and longer"), (None, "own")], kinds)
    assert sorted(map(str, without_copies(docs).collect())) == [
        "Row(doc_id=1, text='same')", "Row(doc_id=None, text='own')", "Row(doc_id=None, text='same, and longer')",
    ]
    docs = spark.createDataFrame([(1, "same"), (2, "same"), (2, "unique text")], kinds)
    assert sorted(map(tuple, without_copies(docs).collect())) == [(1, "same"), (2, "unique text")]
