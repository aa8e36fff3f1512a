"""Text sinks: order across files, refusal to overwrite, and term-vector round trips."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from termsim.operators import parsing as P
from termsim.operators import vectors as V
from termsim.operators import weighting as W
from termsim.plans import jobs
from termsim.sinks import text as sinks

F2 = [
    "d1\tgene_a gene_a gene_b gene_z",
    "d2\tgene_a gene_b gene_n gene_z",
    "d3\tgene_n gene_n gene_n gene_n gene_z gene_z",
    "d4\tplain words only",
]


def stages(spark, values):
    return jobs.corpus_stages(spark.createDataFrame([(v,) for v in values], "value string"))


def read_in_file_order(path):
    lines = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_write_pairs_tuple_lines_in_ascending_order(spark, scratch):
    path = os.path.join(scratch, "pairs")
    written = sinks.write_pairs(stages(spark, F2).pairs("compat").repartition(3), path, style="tuple")
    lines = read_in_file_order(path)
    assert lines == [r.line for r in written.orderBy("position").collect()]
    assert lines[0].startswith("(gene_b, gene_n,-0.1303116728289")
    scores = [float(line.rsplit(",", 1)[1][:-1]) for line in lines]
    assert scores == sorted(scores)
    with pytest.raises(Exception):
        sinks.write_pairs(stages(spark, F2).pairs("compat"), path)


def test_write_pairs_plain_descending(spark, scratch):
    path = os.path.join(scratch, "plain")
    sinks.write_pairs(stages(spark, F2).pairs("compat"), path, style="plain")
    lines = read_in_file_order(path)
    assert lines[0].startswith("gene_a gene_b 0.70710678118654")
    scores = [float(line.split(" ")[2]) for line in lines]
    assert scores == sorted(scores, reverse=True)


def test_term_vector_dump_round_trip(spark, scratch):
    path = os.path.join(scratch, "vectors")
    vectors = V.term_vectors(stages(spark, F2).pruned_weights("compat"))
    sinks.write_term_vectors(vectors, path)
    lines = sorted(read_in_file_order(path))
    assert lines[0].startswith("(gene_a,List((d1,0.1438410362258904")
    assert lines[0].count("(d1,") == 2
    back = {r.term: [(p.doc_id, p.term_count, p.weight) for p in r.postings]
            for r in V.parse_vector_lines(spark.read.text(path)).collect()}
    original = {r.term: [(p.doc_id, p.term_count, p.weight) for p in r.postings] for r in vectors.collect()}
    assert back.keys() == original.keys()
    for term, postings in original.items():
        assert [(d, c) for d, c, _ in back[term]] == [(d, c) for d, c, _ in postings]
        assert [w for _, _, w in back[term]] == pytest.approx([w for _, _, w in postings], rel=1e-12)


def test_ids_with_commas_round_trip(spark):
    # Made-up ids containing commas and parentheses.
    lines = spark.createDataFrame([("(gene_x,List((a,b,0.5), (c),d,-0.25)))",)], "value string")
    row = V.parse_vector_lines(lines).first()
    assert row.term == "gene_x"
    assert [(p.doc_id, p.weight) for p in row.postings] == [("a,b", 0.5), ("c),d", -0.25)]


def test_read_corpus_line_endings(spark, scratch):
    from termsim.sources.corpus import read_corpus

    folder = os.path.join(scratch, "corpus", "day=1")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.tsv"), "wb") as fh:
        fh.write("d1\tgene_a\r\nd2\tgene_b x\rd3\t\n\nd4\tz\n".encode("utf-8"))
    values = sorted(r.value for r in read_corpus(spark, os.path.join(scratch, "corpus")).collect())
    assert values == sorted(["d1\tgene_a", "d2\tgene_b x", "d3\t", "", "d4\tz"])


def test_merge_repeated_documents_sorted_terms(spark):
    lines = spark.createDataFrame([("d1\tgene_b gene_a",), ("d1\tgene_b gene_a",), ("d1\tgene_a x",), ("d2\tnone",)],
                                  "value string")
    rows = {r.doc_id: (r.n_bodies, r.terms) for r in P.merge_repeated_documents(P.parse_documents(lines)).collect()}
    assert rows == {"d1": (2, ["gene_a", "gene_a", "gene_b"]), "d2": (1, [])}
    corpus = W.corpus_from_lines(P.parse_documents(lines))
    lengths = {r.doc_id: r.n_terms for r in W.document_lengths(corpus).collect()}
    assert lengths == {"d1": 3, "d2": 0}
    assert corpus.counts.where(F.col("doc_id") == "d1").count() == 2


def test_text_lines_carry_file_and_line_number(spark, scratch):
    from termsim.sources.corpus import read_corpus_lines

    folder = os.path.join(scratch, "numbered")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.tsv"), "w", encoding="utf-8") as fh:
        fh.write("d1\tgene_a\nbad\n\nd2\tgene_b\n")
    with open(os.path.join(folder, "b.tsv"), "w", encoding="utf-8") as fh:
        fh.write("x\n" * 3 + "d3\tgene_c\n")
    rows = {(os.path.basename(r.source), r.line_no): r.value for r in read_corpus_lines(spark, folder).collect()}
    assert rows == {("a.tsv", 1): "d1\tgene_a", ("a.tsv", 2): "bad", ("a.tsv", 3): "", ("a.tsv", 4): "d2\tgene_b",
                    ("b.tsv", 1): "x", ("b.tsv", 2): "x", ("b.tsv", 3): "x", ("b.tsv", 4): "d3\tgene_c"}


def test_command_line_requires_master_and_input():
    from termsim.__main__ import parse_args

    with pytest.raises(SystemExit):
        parse_args([])
    with pytest.raises(SystemExit):
        parse_args(["local[2]"])
    args = parse_args(["local[2]", "/in", "--output", "/out", "--quarantine", "/q"])
    assert (args.master, args.input_path, args.marker) == ("local[2]", "/in", "gene_")
