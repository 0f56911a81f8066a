"""Hard negatives against scores of all pairs, on vectors made up for the test."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from salesflow.llm import negatives


def vectors(scale):
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [(c + rng.gauss(0, 0.7)) * scale for c in centres[i % 4]], i % 4 if i % 5 else (i + 1) % 4) for i in range(900)]
    rows += [(1000 + i, rows[10][1], i % 3) for i in range(60)]  # copies, with ties between labels
    return rows + [(2000, [0.0] * 6, 1), (2010, [1.0, 2.0], 1), (2011, [1.0, 2.5], 1), (2012, [1.0, 1.5], 2), rows[20]]


UNUSABLE = [(None, [1.0] * 6, 1), (3000, None, 1), (3010, [1.0] * 6, None), (3020, [], 1), (3030, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1),
            (3040, [math.nan] * 6, 1), (3050, [math.inf] * 6, 1)]


@pytest.mark.parametrize("scale, low, high", [(1.0, Fraction(1, 2), Fraction(19, 20)), (1e6, Fraction(9, 10), Fraction(1))])
def test_against_all_pairs(spark, monkeypatch, scale, low, high):
    monkeypatch.setattr(negatives, "_BLOCK", 20)
    rows = vectors(scale)
    table = spark.createDataFrame([(*r, 0) for r in rows + UNUSABLE], "key int, embedding array<double>, label int, rank int").repartition(3)
    whole = {k: ([math.floor(x * 256) for x in v], label) for k, v, label in rows}
    wanted = []
    for a, (v, label) in whole.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in whole.items() if len(v) == len(w))
        for p, i, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fitting = [s for s in scored if s[2] != label and low * -p <= -s[0] <= high * -p]
            wanted += [(a, i, k + 1, s[1], -p, -s[0]) for k, s in enumerate(fitting[:3])]
    got = negatives.mine(table, F.col("id") % 10 == 0, "key", low=low, high=high)
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_boxes_hold_their_vectors_and_searches_skip_some():
    import numpy as np
    rng = np.random.default_rng(1)
    points = rng.normal(size=(5000, 2)).round(2)
    points = points[negatives._packed(points, [0, 1])]
    tree = negatives.Tree(points, np.ones(5000, int), np.arange(5000))
    for box in range(tree.n_leaves):
        inside = points[slice(*tree.children[box])]
        assert (inside >= tree.low[box]).all() and (inside <= tree.high[box]).all()
    assert (tree.low[-1] == points.min(axis=0)).all() and tree.children[-1][1] == len(tree.children) - 1
    assert np.prod(tree.high[: tree.n_leaves] - tree.low[: tree.n_leaves], axis=1).sum() < np.prod(tree.high[-1] - tree.low[-1]) * 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], "id int, embedding array<float>, label int")
    assert negatives.mine(empty, F.col("id") % 2 == 0).count() == 0


def test_anchors_and_tiles_are_not_broadcast(spark):
    # Tables this small are broadcast in any join that leaves the choice to Spark.
    rows = spark.createDataFrame([(i, [float(i), 1.0], i % 2) for i in range(20)], "id bigint, v array<double>, label bigint")
    points = negatives.quantised(rows, "id", "v", "label", 256)
    windows = F.array(F.struct(F.lit(-1 << 40).alias("low"), F.lit(1 << 40).alias("high")))
    found = negatives._search(negatives.tiles(points, 3), points.withColumn("windows", windows), True, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
