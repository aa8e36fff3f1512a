"""Near-duplicate documents by 64-bit SimHash fingerprints, found with a Golay code.

Two fingerprints link when they differ in at most three bits. Then one of
their 32-bit halves differs in at most one bit, and that half is found by a
key that both share:

* its low 23 bits are a word of the perfect (23, 12) Golay code space. Every
  word gets the indices of all codewords within four bits (one or six of
  them): two words that differ in one bit always share one. With the half's
  other nine bits this is a key;
* if the differing bit is among those nine, the 23 bits are equal and serve as
  a key of their own.

Fingerprints that share a key are compared. Within a key's group only links
that connect its members are kept (at most one less than members), never all
pairs; groups of any size are cut into cells of bounded size, and all pairs of
cells are compared. Documents with equal fingerprints are one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsim.operators.graph import component_labels
from termsim.operators.skew import join_key_stats, materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
CELL_SIZE = 20_000  # fingerprints compared with one another in one task
_SEED = 42
# Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if more than half of the shingles' hashes have it."""
    words = text.encode().lower().split()  # bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):  # bounds the memory of the unpacked bits
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint as a (signed) bigint; null and empty texts have fingerprint zero."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = [fingerprint_of(t, shingle_words) for t in texts.fillna("")]
        return pd.Series(np.array(found, dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def _syndromes() -> tuple[np.ndarray, np.ndarray]:
    """Remainders by the generator polynomial, of the low 12 bits and of the high 11 bits of a word."""
    single = []
    for bit in range(23):
        word = 1 << bit
        for top in range(22, 10, -1):
            if word >> top & 1:
                word ^= _GENERATOR << (top - 11)
        single.append(word)
    tables = []
    for bits in (single[:12], single[12:]):
        table = np.zeros(1, dtype=np.int64)
        for remainder in bits:
            table = np.concatenate([table, table ^ remainder])
        tables.append(table)
    return tables[0], tables[1]


def _error_patterns(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each remainder, the patterns of at most four bits that lead to a codeword: one or six."""
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            found[low[pattern & 0xFFF] ^ high[pattern >> 12]].append(pattern)
    return np.array([p + [p[0]] * (6 - len(p)) for p in found], dtype=np.int64)


def golay_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, 14 to a row, some repeated; any two within three bits share a key."""
    low, high = _syndromes()
    patterns = _error_patterns(low, high)
    keys = []
    for half in range(2):
        part = (fingerprints.astype(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        word, rest = part & 0x7FFFFF, part >> 23
        codewords = word[:, None] ^ patterns[low[word & 0xFFF] ^ high[word >> 12]]
        # A codeword's upper 12 bits determine it.
        keys.append((half * 2) << 40 | (codewords >> 11) << 9 | rest[:, None])
        keys.append(((half * 2 + 1) << 40 | word)[:, None])
    return np.concatenate(keys, axis=1)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch.column(0).to_numpy()
        keys = np.sort(golay_keys(fingerprints.view(np.uint64)), axis=1)
        new = np.concatenate([np.ones((len(keys), 1), dtype=bool), keys[:, 1:] != keys[:, :-1]], axis=1)
        yield pa.record_batch({
            "key": pa.array(keys[new]), "fingerprint": pa.array(np.repeat(fingerprints, new.sum(axis=1)))
        })


def connecting_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the values as all links of at most `max_bits` differing bits would."""
    links = []
    left = values
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= max_bits
            if near.any():
                links += [(root, other) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def _links(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            values, ends = groups.flatten().to_numpy().view(np.uint64), np.cumsum(groups.value_lengths().to_numpy())
            found = []
            for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=False):
                found += connecting_links(values[a:b], max_bits)
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"a": pa.array(pairs[:, 0].copy()), "b": pa.array(pairs[:, 1].copy())})

    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, cell_size: int = CELL_SIZE) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints as all pairs within `max_bits` bits would."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints that differ in at most three bits")
    keyed = fingerprints.select("fingerprint").mapInArrow(_keyed, "key bigint, fingerprint bigint")
    cells = F.ceil(F.count(F.lit(1)) / cell_size).cast("int")
    large = keyed.groupBy("key").agg(cells.alias("cells")).where(F.col("cells") > 1)
    # In a large group each fingerprint has a cell, and meets every cell (its own included) in one place.
    cell = F.pmod(F.xxhash64("fingerprint"), F.col("cells")).cast("int")
    places = F.transform(
        F.sequence(F.lit(0), F.col("cells") - 1), lambda other: F.struct(F.least(cell, other), F.greatest(cell, other))
    )
    small = keyed.join(large, "key", "left_anti").groupBy("key").agg(F.collect_list("fingerprint").alias("group"))
    split = (
        keyed.join(large, "key").select("key", "fingerprint", F.explode(places).alias("place"))
        .groupBy("key", "place").agg(F.collect_list("fingerprint").alias("group"))
    )
    groups = small.select("group").unionByName(split.select("group")).where(F.size("group") > 1)
    return groups.mapInArrow(_links(max_bits), "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of `docs`.

    component_id is the smallest document id among all documents that links
    lead to, the document's own included; null ids never become one. Repeated
    rows are repeated in the result.
    """
    hashed = materialize(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fingerprint")))
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    labels = component_labels(fingerprint_links(distinct, max_bits), "a", "b").withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    labelled = materialize(labelled)
    sizes = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("members"))
    stats = join_key_stats(labelled, materialize(sizes), "component", "members").select(
        "fingerprint", "component_id", "copies"
    )
    return join_key_stats(hashed, materialize(stats), "fingerprint", "copies").select(
        "doc_id", "fingerprint", "component_id"
    )
