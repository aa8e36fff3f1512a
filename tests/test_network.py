"""Networks of terms and documents against brute force, on small made-up data."""

import math
import random

import numpy as np
import pytest

from termsim.operators import abstracts, analysis, neighbours, network, vectors

PAIRS = "term_a string, term_b string, similarity double"


def both_orders(links: dict[tuple[str, str], float]) -> list[tuple]:
    return [(x, y, s) for (a, b), s in links.items() for x, y in ((a, b), (b, a))]


def random_links(seed: int, n: int, share: float) -> dict[tuple[str, str], float]:
    draw = random.Random(seed)
    links = {(f"t{i:02}", f"t{j:02}"): draw.uniform(0.01, 1) for i in range(n) for j in range(i + 1, n) if draw.random() < share}
    return links | {("hub", f"t{i:02}"): draw.uniform(0.01, 1) for i in range(n)}


def test_importances_solve_the_equations(spark):
    links = random_links(1, 40, 0.05) | {("far", "away"): 1e-4}
    terms = sorted({t for pair in links for t in pair})
    weights = np.zeros((len(terms), len(terms)))
    for a, b, s in both_orders(links):
        weights[terms.index(a), terms.index(b)] = s
    n = len(terms)
    solved = np.linalg.solve(np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n))
    found = {r.term: r for r in network.hub_terms(spark.createDataFrame(both_orders(links), PAIRS)).collect()}
    assert sorted(found) == terms
    assert [found[t].n_partners for t in terms] == (weights > 0).sum(axis=1).tolist()
    np.testing.assert_allclose([found[t].importance for t in terms], solved, rtol=0.001)
    assert network.hub_terms(spark.createDataFrame([], PAIRS)).count() == 0


def test_hidden_links_match_brute_force(spark, monkeypatch):
    links = random_links(2, 25, 0.2)
    score = {(a, b): s for a, b, s in both_orders(links)}
    terms = sorted({t for pair in links for t in pair})
    expected = {}
    for a in terms:
        for b in terms:
            weaker = {m: min(score.get((a, m), 0), score.get((b, m), 0)) for m in terms}
            via = [m for m in terms if weaker[m] >= 0.3]
            if a < b and via and (a, b) not in score:
                expected[a, b] = (via, pytest.approx(sum(weaker[m] for m in via) / len(via)))
    found = network.hidden_term_links(spark.createDataFrame(both_orders(links), PAIRS)).collect()
    assert {(r.term_a, r.term_b): (r.via, r.strength) for r in found} == expected


@pytest.mark.parametrize("seed, k", [(3, 10), (4, 2)])
def test_related_documents_match_brute_force(spark, seed, k):
    draw = random.Random(seed)
    terms = [f"t{i}" for i in range(40)]
    docs = {i: {t: draw.choice([0.5, 1.0, draw.random()]) for t in draw.choices(terms, [1 / (j + 1) for j in range(40)], k=draw.randint(1, 6))}
            for i in range(300)}
    docs |= {1000 + i: {"t0": 0.5} for i in range(40)} | {2000: {"alone": 1.0}}
    docs |= {3000 + i: docs[7] for i in range(15)}  # more copies than neighbours asked for
    rows = [(d, t, w) for d, vector in docs.items() for t, w in vector.items()]
    length = {d: math.sqrt(sum(w * w for w in v.values())) for d, v in docs.items()}
    expected = []
    for d, v in docs.items():
        scores = {e: sum(w * x.get(t, 0) for t, w in v.items()) / length[d] / length[e] for e, x in docs.items() if e != d}
        best = sorted((-round(s, 12), e) for e, s in scores.items() if s > 0)[:k]
        expected += [(d, i, e, pytest.approx(-s)) for i, (s, e) in enumerate(best, 1)]
    found = neighbours.related_documents(spark.createDataFrame(rows, "doc_id long, term string, weight double"), k)
    assert sorted(map(tuple, found.collect())) == sorted(expected, key=lambda r: r[:2])


def test_related_documents_pair_few_documents_of_a_common_term(spark):
    draw = random.Random(5)
    rows = [(d, t, w) for d in range(2000) for t, w in (("common", 0.1 + draw.random()), (f"rare{d % 100}", 1.0))]
    weights = spark.createDataFrame(rows, "doc_id long, term string, weight double")
    members, _ = neighbours._items(weights, 11)
    unit = neighbours._unit_vectors(weights, members)
    assert neighbours._candidates(unit, neighbours._bars(unit, 10)).count() < 2000 * 2000 / 10


def test_score_changes_count_missing_pairs_as_zero(spark):
    before = both_orders({("a", "b"): 0.5, ("a", "c"): 0.2, ("b", "c"): 0.3})
    after = both_orders({("a", "b"): 0.5 + 1e-9, ("a", "c"): 0.1, ("b", "d"): -0.4})
    found = analysis.score_changes(spark.createDataFrame(before, PAIRS), spark.createDataFrame(after, PAIRS))
    assert sorted((r.term_a, r.term_b, r.previous_similarity, r.current_similarity) for r in found.collect()) == [
        ("a", "c", 0.2, 0.1), ("b", "c", 0.3, 0.0), ("b", "d", 0.0, -0.4)
    ]


def test_blocks_hold_every_posting_once(spark):
    weights = spark.createDataFrame(
        [(f"d{i:03}", t, 1, -0.5 - i) for t, n in (("a", 25), ("b", 10), ("c", 1)) for i in range(n)],
        "doc_id string, term string, term_count long, weight double",
    )
    blocks = vectors.posting_blocks(weights, 10).orderBy("term", "block_no").collect()
    assert [(b.term, b.block_no, b.n_postings) for b in blocks] == [("a", 1, 10), ("a", 2, 10), ("a", 3, 5), ("b", 1, 10), ("c", 1, 1)]
    whole = {r.term: r.postings for r in vectors.term_vectors(weights).collect()}
    assert {t: [p for b in blocks if b.term == t for p in b.postings] for t in whole} == whole
    assert [b.max_weight for b in blocks] == [9.5, 19.5, 24.5, 9.5, 0.5]


def test_tied_revisions_compare_their_status_as_stored(spark):
    rows = [(1, 1, None, None, status, None, None, "text") for status in ("Retracted", "published")]
    schema = "doc_id long, revision int, updated_at timestamp_ntz, ingested_at timestamp_ntz, status string, journal string, title string, body string"
    feed = spark.createDataFrame(rows, schema)
    assert [r.status for r in abstracts.current_abstracts(feed).collect()] == ["published"]
    state = abstracts.merge_into_current(abstracts.merge_into_current(None, feed.limit(1)), feed)
    assert [r.status for r in abstracts.visible_rows(state).collect()] == ["published"]


def test_related_documents_of_a_common_term_are_found_without_writing_their_pairs(spark):
    n, k = 1200, 3
    rows = [(d, "common", 1.0) for d in range(n)] + [(d, f"rare{d % 40}", 0.5 + d / n) for d in range(n)]
    weights = spark.createDataFrame(rows, "doc_id bigint, term string, weight double")
    members, _ = neighbours._items(weights, k + 1)
    unit = neighbours._unit_vectors(weights, members)
    scored = neighbours._candidates(unit, neighbours._bars(unit, k), k + 1)
    blocks = -(-n // neighbours.LEAST_BLOCK_ITEMS)
    assert scored.count() <= n * blocks * (k + 1)  # all pairs would be 1,440,000 rows

    matrix = np.zeros((n, 41))
    for d in range(n):
        matrix[d, 40], matrix[d, d % 40] = 1.0, 0.5 + d / n
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    scores = np.round(matrix @ matrix.T, 12)
    np.fill_diagonal(scores, -1)
    got = {(r.doc_id, r.rank): r.similarity for r in neighbours.related_documents(weights, k).collect()}
    assert len(got) == n * k
    best = -np.sort(-scores, axis=1)[:, :k]
    assert all(abs(got[d, i + 1] - best[d, i]) < 1e-9 for d in range(n) for i in range(k))
