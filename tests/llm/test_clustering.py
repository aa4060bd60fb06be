import hashlib
import math
import random

import numpy as np

from tripyard.llm.clustering import approach, centroid_clusters, whole_vectors


def by_hand(vectors, k, rounds, seed):
    """Every vector against every centroid in every round, in plain whole numbers."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centres = [list(v) for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, g in groups.items():
            centres[i] = [sum(x) // len(g) for x in zip(*g)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in vectors), centres


def test_matches_brute_force_with_ties_repeats_and_odd_rows(spark):
    draw = random.Random(5)
    middles = [[draw.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [draw.gauss(m, 0.2) for m in middles[i % 5]]) for i in range(400)]
    rows += [(i, [0.25] * 6) for i in range(400, 450)] + [(3, rows[3][1])]
    odd = [(900, None), (901, [None] * 6), (902, [math.nan] + [0.0] * 5), (903, [math.inf] * 6), (904, [1.0]), (905, [1e30] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "'x' as parts", "0 as cluster")
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    for k, rounds in ((8, 10), (1, 2), (5, 0)):
        got = centroid_clusters(whole_vectors(df.repartition(4), width=6), k, rounds)
        want, centres = by_hand(whole, k, rounds, 3)
        assert sorted(map(tuple, got.rows.collect())) == want
        assert got.centres.tolist() == centres
        assert len(got.scanned) == rounds
    # Bounds spare most vectors the full scan.
    assert sum(centroid_clusters(whole_vectors(df, width=6), 8, 10).scanned) < 0.5 * 10 * len(rows)


def test_bound_holds_for_every_vector_of_a_sphere():
    draw = np.random.default_rng(1)
    for _ in range(300):
        old = draw.normal(size=(4, 3)) * 10
        new = old + draw.normal(size=(4, 3)) * draw.choice([0.1, 3, 30])
        radius = draw.uniform(0, 8, 4)
        closer = approach(old, new, radius)
        for i in range(4):
            at = draw.normal(size=(200, 3))
            x = old[i] + at / np.linalg.norm(at, axis=1)[:, None] * radius[i] * draw.uniform(0, 1, (200, 1)) ** 0.2
            for j in set(range(4)) - {i}:
                gain = np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1)
                assert (gain <= closer[i] + 1e-9).all()


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(1, [0.5, 0.0]), (None, [0.0, 0.5])], "vec_id long, embedding array<float>")
    got = centroid_clusters(whole_vectors(df, width=2))
    assert len(got.centres) == 2 and got.rows.where("distance = 0").count() == 2
    assert centroid_clusters(whole_vectors(df.limit(0), width=2)).rows.count() == 0
