"""Random small corpora: the Spark scores equal a plain-Python computation."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import scores as brute_scores
from termsim.operators import parsing as P
from termsim.operators import similarity as S
from termsim.operators import weighting as W

TOKENS = ["gene_a", "gene_b", "gene_c", "gene_d", "GENE_a", "gene_a,", "word", "other", ""]

corpora = st.lists(
    st.tuples(st.sampled_from(["d1", "d2", "d3", "d4", "d5", " d1"]), st.lists(st.sampled_from(TOKENS), max_size=8)),
    max_size=7,
)


def merged(rows):
    """Distinct (id, body) lines merged per id, as the corpus jobs do.

    A line 'id<TAB>' with nothing after the tab is malformed and is no document.
    """
    docs = {}
    for doc_id, body in set((d, " ".join(t)) for d, t in rows):
        if not body:
            continue
        docs.setdefault(doc_id, []).extend(body.split(" "))
    return docs


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=corpora, mode=st.sampled_from(["compat", "standard"]), cell_terms=st.sampled_from([1, 2, 1024]))
def test_scores_equal_brute_force(spark, rows, mode, cell_terms):
    lines = spark.createDataFrame([(f"{d}\t{' '.join(t)}",) for d, t in rows], "value string")
    corpus = W.corpus_from_lines(P.parse_documents(lines))
    got = {(r.term_a, r.term_b): r.similarity for r in S.score_term_pairs(corpus, mode, cell_terms=cell_terms).collect()}
    expected = brute_scores(merged(rows), "gene_", mode)
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-12)
        assert abs(got[key]) <= 1 + 1e-12
        if mode == "standard":
            assert got[key] > 0
