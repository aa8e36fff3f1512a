"""Jobs without an SQL statement: checked against exact counts, brute force or held-out accuracy."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from termsim.operators import approximate as AP
from termsim.operators import graph as G
from termsim.operators import similarity as S
from termsim.plans import table_queries as tq


def test_vocabulary_size_within_five_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    estimate = tq.approximate_vocabulary_size(spark, tables).first().n_terms_estimate
    exact = tq.collection_frequency(spark, tables).count()
    assert abs(estimate - exact) <= 0.05 * exact


def test_score_quantiles_rank_error(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    scores = np.sort(np.array([r.similarity for r in tq.cosine_similarity(spark, tables).collect()]))
    n = len(scores)
    for row in tq.approximate_score_quantiles(spark, tables).collect():
        at_or_below = np.searchsorted(scores, row.value, side="right")
        assert n * (row.q - 0.01) <= at_or_below <= n * (row.q + 0.01) + 1


def test_components_equal_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "e"), ("g", "h"), ("c", "a")]
    got = {r.term: (r.component, r.size) for r in G.connected_components(
        spark.createDataFrame(edges, "term_a string, term_b string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    assert got == expected


def test_similar_pairs_lose_nothing(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    got = {(r.term_a, r.term_b): r.similarity for r in tq.approximate_similar_pairs(spark, tables).collect()}
    exact = {(r.term_a, r.term_b): r.similarity for r in tq.standard_similarity(spark, tables)
             .where((F.col("term_a") < F.col("term_b")) & (F.round("similarity", 12) >= 0.8)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) < 1e-9 for k in got)


def test_only_pairs_that_can_reach_the_threshold_are_scored_in_full(spark, monkeypatch):
    # b and c are alike; both share one of their many documents with a.
    vectors = {"a": range(0, 9), "b": range(8, 17), "c": range(8, 17)}
    unit = [(d, term, 1 / 3) for term, docs in vectors.items() for d in docs]
    asked = []
    score = AP.S.score_given_pairs

    def watched(pairs, unit):
        asked.extend(map(tuple, pairs.select("term_a", "term_b").collect()))
        return score(pairs, unit)

    monkeypatch.setattr(AP.S, "score_given_pairs", watched)
    found = AP.similar_pairs(spark.createDataFrame(unit, "doc_id long, term string, u double"), 0.8).collect()
    assert [(r.term_a, r.term_b, round(r.similarity, 9)) for r in found] == [("b", "c", 1.0)]
    assert asked == [("b", "c")]
