"""Hard negatives against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label long, anchor boolean, number long, block long"


def brute_force(rows, every, positives=5, negatives=10, low=30, high=90):
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    found = set()
    for a in usable:
        if a[0] % every:
            continue
        others = [(-float(np.dot(a[1], r[1])), r[0], r[2]) for r in usable if r is not a and len(r[1]) == len(a[1])]
        for score, positive, _ in sorted(o for o in others if o[2] == a[2])[:positives]:
            fits = sorted(o for o in others if o[2] != a[2] and low * -score <= 100 * -o[0] <= high * -score)[:negatives]
            found |= {(a[0], positive, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fits, 1)}
    return found


def mined(spark, rows, every, **options):
    frame = spark.createDataFrame([(*r, False, 1, 1) for r in rows], SCHEMA)
    return [tuple(r) for r in hard_negatives.mine(frame, F.col("vec_id") % every == 0, **options).collect()]


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 50)
    random = np.random.default_rng(3)
    centres = random.normal(0, 60, (6, 12))
    vectors = np.floor(centres[random.integers(0, 6, 400)] * random.uniform(0.2, 2, (400, 1)) + random.normal(0, 30, (400, 12)))
    vectors[50:80] = vectors[50]  # many ties
    rows = [(i, v.tolist(), int(random.integers(3))) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [math.nan] * 12, [math.inf] * 12, [None] * 12, [5.0, 7.0], [6.0, 7.0]]
    rows += [(400 + i, v, i % 2) for i, v in enumerate(odd)] + [(420, vectors[0].tolist(), None)]
    found = mined(spark, rows, 10)
    assert len(found) == len(set(found)) > 500 and set(found) == brute_force(rows, 10)


def test_rows_that_repeat_an_id_stand_for_themselves(spark):
    rows = [(0, [10.0, 0.0], 1), (0, [10.0, 0.0], 1), (1, [5.0, 1.0], 2)]
    assert mined(spark, rows, 10) == [(0, 0, 1, 1, 100.0, 50.0)] * 2


def test_no_vectors(spark):
    assert mined(spark, [], 10) == []


def test_candidates_hold_every_vector_that_scores_enough():
    random = np.random.default_rng(4)
    vectors = random.normal(0, 1, (500, 8))
    lengths = np.linalg.norm(vectors, axis=1)
    bucket = hard_negatives.Bucket(vectors, lengths, np.arange(500))
    seen = []
    for query in random.normal(0, 1, (40, 8)):
        for least in (0.5, 3.0, 6.0):
            found = bucket.candidates(query, float(np.linalg.norm(query)), least)
            assert set(np.flatnonzero(vectors @ query >= least)) <= set(found)
            seen.append(len(found))
    assert min(seen) < 50
