"""Hard negatives against brute force, on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termsim.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank int"


def expected(rows: list[tuple]) -> list[tuple]:
    usable = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in vector):
            usable[i] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for a in (i for i in usable if i % 5 == 0):
        score = {i: sum(x * y for x, y in zip(v, usable[a][1])) for i, (_, v) in usable.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == usable[a][0]][:5]:
            fits = [i for i in order if usable[i][0] != usable[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("block, part", [(4096, 65536), (3, 10)])
def test_matches_brute_force(spark, monkeypatch, block, part):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_PART", part)
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0.3, 1) for _ in range(11)], draw.choice([0, 0, 0, 1, 2]), "x", 1) for i in range(120)]
    rows += [(200 + i, rows[7][1], i % 2, "x", 1) for i in range(9)]  # equal vectors: ties by id
    rows += [(300, None, 1, "x", 1), (301, [0.1] * 11, None, "x", 1), (None, [0.1] * 11, 1, "x", 1), (305, [], 1, "x", 1)]
    rows += [(310 + i, [x, *[1.0] * 10], 0, "x", 1) for i, x in enumerate([None, math.nan, math.inf, 1e300])]
    rows += [(320, [2.0, -1.5], 1, "x", 1), rows[5], rows[5]]
    mined = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, mined.select(*columns).collect())) == expected(rows)


def test_cells_meet_in_every_one_of_many_tasks(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0.3, 1) for _ in range(8)], i % 3, "x", 1) for i in range(150)]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        mined = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
        columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, mined.select(*columns).collect())) == expected(rows)
    finally:
        spark.conf.set(setting, before)


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [1, 200, (1 << 27) - 1])
def test_table_lookups_give_exact_inner_products(largest):
    draw = np.random.default_rng(3)
    anchors, candidates = draw.integers(-largest, largest + 1, (2, 40, 24))
    planes = hard_negatives.packed_planes(candidates, int(largest).bit_length() + 1)
    found = hard_negatives.scores(hard_negatives.subset_sums(anchors), planes)
    np.testing.assert_array_equal(found, candidates @ anchors.T)
