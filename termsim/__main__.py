"""Command line: score the marker-term pairs of a corpus of text files.

    python -m termsim <master> <input_path> --output <folder> --quarantine <folder>
                      [--vectors <folder>] [--marker gene_]

Reads every text file under input_path (one ``doc_id<TAB>text`` document per
line), sets malformed lines aside in the quarantine table, and writes the
pairs as '(a, b,score)' lines in ascending score order to the new output
folder. With --vectors, the term vectors are written there first. Output
folders must not exist.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from termsim.operators.parsing import DEFAULT_MARKER
from termsim.plans import jobs
from termsim.session import ensure_checkpoint_dir
from termsim.sources.corpus import read_corpus_lines


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m termsim", description=__doc__.split("\n\n")[0])
    parser.add_argument("master", help="Spark master URL, e.g. local[8] or yarn")
    parser.add_argument("input_path", help="folder or file of corpus text")
    parser.add_argument("--output", required=True, help="new folder for the sorted pair lines")
    parser.add_argument("--quarantine", required=True, help="new folder for malformed lines")
    parser.add_argument("--vectors", help="new folder for the term-vector dump, written before scoring")
    parser.add_argument("--marker", default=DEFAULT_MARKER, help="substring that selects the terms")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.master(args.master).appName("termsim").getOrCreate()
    ensure_checkpoint_dir(spark)
    lines = read_corpus_lines(spark, args.input_path)
    if args.vectors:
        jobs.cluster_term_similarity(lines, args.vectors, args.output, args.quarantine, args.marker)
    else:
        jobs.corpus_term_similarity(lines, args.output, args.quarantine, args.marker)
    return 0


if __name__ == "__main__":
    sys.exit(main())
