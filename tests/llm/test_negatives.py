"""Mined negatives against a search through all pairs, and packed products against plain ones."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from voltarc.llm import negatives
from voltarc.llm.negatives import inner_products, mine_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, number string, score string"


def expected(rows, every, positives=5, count=3):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = Counter()
    for i, label, v in whole:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != i)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            hard = [x for x in scored if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:count]
            out.update((i, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(hard, 1))
    return out


def test_matches_all_pairs(spark, monkeypatch):
    r = random.Random(1)
    # Rounded to few values, so that many scores are equal.
    make = lambda: [float(np.float32(r.choice([-0.3, -0.1, 0.0, 0.2, 0.35]))) for _ in range(6)]
    rows = [(k, r.randrange(3), make()) for k in range(300)]
    rows += [(None, 1, make()), (500, None, make()), (505, 1, None), (510, 1, [0.1, None]), (515, 1, [math.nan]), (520, 1, [math.inf]),
             (525, 1, [0.5, 0.5]), (530, 2, []), (535, 7, make()), (540, 1, make() + [0.9]), (545, 0, [3000.0, -0.5, 0.1, 0.1, 0.1, 0.1])]
    rows += [rows[0]] * 3 + [rows[3]] * 40
    vectors = spark.createDataFrame([(*x, "n", "s") for x in rows], SCHEMA).repartition(5)
    want = expected(rows, 5)
    for size in (50_000, 40):
        monkeypatch.setattr(negatives, "ANCHORS_PER_PASS", size)
        assert Counter(map(tuple, mine_negatives(vectors, F.col("vec_id") % 5 == 0).collect())) == want


def test_no_anchors(spark):
    vectors = spark.createDataFrame([(1, 1, [0.5], "n", "s")], SCHEMA)
    assert mine_negatives(vectors, F.col("vec_id") % 5 == 0).count() == 0
    assert mine_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_packed_products():
    r = np.random.default_rng(2)
    for size, top in ((64, 128), (3, 2), (64, 4000), (7, 1 << 20), (1, 1), (0, 1)):
        a, b = r.integers(-top, top + 1, (9, size)), r.integers(-top, top + 1, (13, size))
        assert (inner_products(a.astype(float), b.astype(float)) == a @ b.T).all()
    huge = inner_products(np.array([[1e38, 0.0]]), np.array([[1e38, 5.0], [-1e38, 5.0], [0.0, 5.0]]))
    assert huge.tolist() == [[negatives.GREATEST_SCORE, -negatives.GREATEST_SCORE, 0]]
