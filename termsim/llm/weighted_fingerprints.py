"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by its number of occurrences. Every
position of the fingerprint samples one (word, weight level) pair, from gamma
and uniform variables that depend only on the word and the position: two
texts draw the same pair with a probability equal to the generalised Jaccard
similarity of their weights, the sum of minima over the sum of maxima. So the
share of equal positions estimates that similarity, with a standard error of
at most 0.0625 for 64 positions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIONS = 64
CACHED_TERMS = 1 << 17  # half a KB each
_CODE = np.uint64(0xFFFF)  # the bits of a drawn value that identify the (word, weight level) pair


def _mixed(x: np.ndarray) -> np.ndarray:
    """The output function of SplitMix64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(bits: np.ndarray, width: int) -> np.ndarray:
    """Numbers strictly between 0 and 1 from integers of `width` bits."""
    return (bits.astype(np.float32) + np.float32(0.5)) * np.float32(0.5**width)


class Sampler:
    """Fingerprints of texts, with the samples of recent (word, weight) pairs kept for reuse."""

    def __init__(self, positions: int = POSITIONS, cached_terms: int = CACHED_TERMS):
        self.steps = np.arange(1, positions + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        self.cached_terms = cached_terms
        self.index: dict[tuple[str, int], int] = {}
        self.drawn = np.empty((cached_terms, positions))

    def _draw(self, terms: list[tuple[str, int]]) -> np.ndarray:
        """For each (word, weight) and position: the value whose minimum wins, with the pair's code in its last bits."""
        seeds = np.array([xxhash.xxh3_64_intdigest(word) for word, _ in terms], dtype=np.uint64)
        weights = np.log(np.array([weight for _, weight in terms], dtype=np.float32))[:, None]
        first = _mixed(seeds[:, None] + self.steps)
        second = _mixed(first)
        low = np.uint64((1 << 20) - 1)
        # r and c have the gamma distribution of shape 2: sums of two exponentials.
        r = -np.log(_uniform(first & low, 20) * _uniform(first >> np.uint64(20) & low, 20))
        c = -np.log(_uniform(second & np.uint64(0xFFFFFF), 24) * _uniform(second >> np.uint64(40), 24))
        beta = _uniform(first >> np.uint64(40), 24)
        level = np.floor(weights / r + beta)
        value = (np.log(c) - r * (level - beta) - r).astype(np.float64)
        codes = (first ^ level.astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
        return (value.view(np.uint64) & ~_CODE | codes).view(np.float64)

    def fingerprint(self, text: str) -> bytes:
        """Two bytes a position; a text without words has the code 0 everywhere."""
        terms = list(Counter(text.split()).items())
        least = np.zeros(len(self.steps))
        for start in range(0, len(terms), self.cached_terms):
            part = self.drawn[self._rows(terms[start : start + self.cached_terms])].min(axis=0)
            least = np.minimum(least, part) if start else part
        return (least.view(np.uint64) & _CODE).astype("<u2").tobytes()

    def _rows(self, terms: list[tuple[str, int]]) -> list[int]:
        missing = [t for t in terms if t not in self.index]
        if len(self.index) + len(missing) > self.cached_terms:
            self.index.clear()
            missing = terms
        if missing:
            start = len(self.index)
            self.drawn[start : start + len(missing)] = self._draw(missing)
            self.index.update(zip(missing, range(start, start + len(missing)), strict=True))
        return [self.index[t] for t in terms]


def weighted_fingerprint(text: Column, positions: int = POSITIONS) -> Column:
    """The fingerprint of each text as binary; null counts as empty. Equal texts have equal fingerprints."""

    @F.pandas_udf("binary")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler = Sampler(positions)
        for texts in batches:
            yield pd.Series([sampler.fingerprint(t) for t in texts.fillna("")])

    return fingerprints(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated similarity of two fingerprints, 0 to 1: the share of equal positions."""

    @F.pandas_udf("double")
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        pairs = zip(a, b, strict=True)
        return pd.Series([
            None if x is None or y is None else float(np.mean(np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2")))
            for x, y in pairs
        ], dtype="float64")

    return share(left, right)
