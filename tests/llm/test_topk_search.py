import math
import random

from pyspark.sql import functions as F

from tripyard.llm.topk_search import exact_top_k, whole_components


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    draw = random.Random(3)
    vectors = [(i, [draw.uniform(-1, 1) for _ in range(7)]) for i in range(300)]
    vectors += [(i, [0.5] * 7) for i in range(300, 360)]
    odd = [(400, None), (401, [None] + [0.1] * 6), (402, [math.nan] * 7), (403, [math.inf] * 7), (404, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    rows = whole_components(df)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    for k in (1, 5, 500):
        got = exact_top_k(rows, rows.where(F.col("vec_id") % 50 == 0), k).collect()
        want = []
        for q in range(0, 360, 50):
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
        assert sorted(map(tuple, got)) == want


def test_no_rows(spark):
    rows = whole_components(spark.createDataFrame([], "vec_id long, embedding array<float>, parts string"))
    assert exact_top_k(rows, rows, 5).count() == 0
