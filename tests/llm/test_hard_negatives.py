"""Hard negatives against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import hard_negatives


def brute_force(ids, labels, vectors, anchors):
    whole = np.floor(256 * vectors).astype(int)
    out = set()
    for a in anchors:
        scores = whole @ whole[a]
        ranked = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))
        same = [i for i in ranked if labels[i] == labels[a] and i != a][:5]
        for p in same:
            fits = [i for i in ranked if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("largest", [1.0, 30_000.0])
def test_hard_negatives_match_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 150)
    rng = np.random.default_rng(0)
    ids, labels = np.arange(600), rng.integers(0, 5, 600)
    vectors = rng.normal(size=(600, 24)) + rng.normal(size=(5, 24))[labels] / 2
    vectors = (vectors / np.abs(vectors).max() * largest).astype(np.float32).astype(float)
    vectors[300:400] = vectors[0]
    labels[0:3], labels[599] = [0, 1, 2], 9
    rows = [(int(i), vectors[i].tolist(), int(labels[i])) for i in ids]
    odd = [(1000, None, 1), (1050, [float("nan")] * 24, 1), (1100, [None] + [1.0] * 23, 1), (1150, [1.0] * 24, None), (1200, [float("inf")] * 24, 1),
           (1250, [], 1), (1300, [1.0], 1), (None, [1.0] * 24, 1), rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(ids, labels, vectors, ids[::10])


def test_scan_drops_rows_before_the_end():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(500, 64)) * 5)
    anchor = np.where(np.arange(64) % 8 == 0, 90.0, 1.0)
    vectors[7] = anchor
    part, seen = hard_negatives.Part(np.arange(500), np.array(["a"] * 500), vectors), []

    def keep(low, high):
        seen.append(len(low))
        return hard_negatives.highest(2)(low, high)

    rows, scores = part.scan(anchor, np.ones(500, bool), keep)
    exact = vectors @ anchor
    assert part.best(rows, scores, 2) == [(int(i), int(exact[i])) for i in np.argsort(-exact, kind="stable")[:2]]
    assert seen[0] == 500 and seen[2] < 100


def test_tables_without_usable_rows_give_nothing(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine(table, F.lit(True)).count() == hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
