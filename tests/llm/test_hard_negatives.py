"""Hard negatives against a plain search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from covercast.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score int, block string"


def plain(rows, anchors, positives, negatives, low, high, scale):
    clean = {}
    for i, label, vector, *_ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(scale * float(np.float32(x))) for x in vector])
        clean[i] = min(clean.get(i, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(clean[a][1], clean[b][1], strict=False))
    out = set()
    for a in filter(anchors, clean):
        ordered = sorted((-score(a, b), b) for b in clean if b != a)
        for p, of in [(-s, b) for s, b in ordered if clean[b][0] == clean[a][0]][:positives]:
            found = [(-s, b) for s, b in ordered if clean[b][0] != clean[a][0] and low * p <= 100 * -s <= high * p]
            out |= {(a, of, rank, b, p, s) for rank, (s, b) in enumerate(found[:negatives], 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 21))
    rows = [(i, i % 4, (centres[i % 4] * (i % 3 > 0) + rng.normal(size=21) / 2).round(1).tolist(), 1, "x") for i in range(300)]
    common = rows[8][2]
    rows += [(i, i % 4, common, 1, "x") for i in range(300, 360)]  # ties
    odd = [None, [], [0.0] * 21, [float("nan")] * 21, [float("inf")] + [1.0] * 20, [None] * 21, common[:5], common + [9.0] * 7, [3e4] * 21]
    rows += [(400 + 10 * i, 1, x, 1, "x") for i, x in enumerate(odd)]
    return rows + rows[:20] + [(None, 1, common, 1, "x"), (500, None, common, 1, "x"), (0, 3, common, 1, "x")]


@pytest.mark.parametrize(("candidates", "anchors"), [(16_384, 1_024), (50, 7)])
def test_equals_all_pairs(spark, vectors, monkeypatch, candidates, anchors):
    monkeypatch.setattr(hn, "CANDIDATES", candidates)
    monkeypatch.setattr(hn, "ANCHORS", anchors)
    table = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0, 5, 10, 30, 90)
    rows = {tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()}
    assert rows == plain(vectors, lambda i: i % 10 == 0, 5, 10, 30, 90, 256)
    assert len(rows) > 500


def test_without_rows_or_anchors(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA)
    assert hn.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hn.hard_negatives(table, F.lit(False)).count() == 0


def test_lookups_equal_products():
    rng = np.random.default_rng(1)
    for most in (1, 2, 300, 2**20):
        a, b = (rng.integers(-most, most, (n, 24)) for n in (9, 70))
        assert (hn.lookup_scores(hn.subset_sums(a), hn.bit_planes(b)) == b @ a.T).all()
