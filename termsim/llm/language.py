"""Which language a text is written in, by profiles of random vectors.

Every letter gets a random vector of +1 and -1. An n-gram's vector is the
product of its letters' vectors, each rotated by the letter's place, so that
"ab" and "ba" differ. The vectors of all n-grams of a text add up to the vector
of the text, and the texts of a language add up to the language's profile. A
text belongs to the language whose profile has the largest cosine with it.

N-grams lie within words and include the space at either end. Upper and lower
case count as the same letter; everything else than letters separates words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
NGRAM = 3
MOST_PER_LANGUAGE = 5_000  # labelled texts that a profile is learned from
UNKNOWN = "und"
_SEED = 11
_BATCH_LETTERS = 500_000
_BATCH_TEXTS = 256


@dataclass
class TextVectors:
    """Texts to vectors. Letters get their vectors, a function of their code points, when they first occur."""

    dimensions: int = DIMENSIONS
    ngram: int = NGRAM
    _numbers: np.ndarray = field(default_factory=lambda: np.full(0x110000, -1, np.int32))
    _letters: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._letters.append(self._vector(ord(" ")))

    def _vector(self, code_point: int) -> np.ndarray:
        draw = np.random.default_rng([_SEED, code_point])
        return (2 * draw.integers(0, 2, self.dimensions) - 1).astype(np.int8)

    def _numbered(self, text: str) -> np.ndarray:
        """The text's letters by number, words separated by 0, which is also the first and the last."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        numbers = self._numbers[points]
        if (numbers < 0).any():
            for point in np.unique(points[numbers < 0]).tolist():
                self._numbers[point] = len(self._letters) if chr(point).isalpha() else 0
                if chr(point).isalpha():
                    self._letters.append(self._vector(point))
            numbers = self._numbers[points]
        return numbers

    def _add(self, vectors: np.ndarray, rows: list[int], pieces: list[np.ndarray]) -> None:
        """Add the n-grams of each piece to its row."""
        letters = np.concatenate(pieces).astype(np.int64)
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        n, size = self.ngram, len(letters) - self.ngram + 1
        inside = np.ones(size, bool)  # no space but at the ends; this also keeps texts apart
        keys = np.zeros(size, np.int64)
        for place in range(n):
            column = letters[place : place + size]
            keys = keys * len(self._letters) + column
            if 0 < place < n - 1:
                inside &= column != 0
        keys, owner = keys[inside], owner[:size][inside]
        if not len(keys):
            return
        distinct, which = np.unique(keys, return_inverse=True)
        table, bound = np.stack(self._letters), np.ones((len(distinct), self.dimensions), np.int8)
        for place in range(n - 1, -1, -1):
            distinct, letter = np.divmod(distinct, len(self._letters))
            bound *= np.roll(table, place, axis=1)[letter]
        counts = np.bincount(owner * len(bound) + which, minlength=len(pieces) * len(bound))
        sums = counts.reshape(len(pieces), -1).astype(np.float32) @ bound.astype(np.float32)
        np.add.at(vectors, rows, sums)

    def of(self, texts: list[str | None]) -> np.ndarray:
        """A vector of length 1 for each text; 0 for texts without letters."""
        vectors = np.zeros((len(texts), self.dimensions), np.float32)
        rows, pieces, size = [], [], 0
        for row, text in enumerate(texts):
            letters = self._numbered(text or "")
            # A long text is added piece by piece; neighbours share the letters of the n-grams between them.
            for start in range(0, max(1, len(letters) - self.ngram + 1), _BATCH_LETTERS):
                piece = letters[start : start + _BATCH_LETTERS + self.ngram - 1]
                rows.append(row)
                pieces.append(piece)
                size += len(piece)
                if size >= _BATCH_LETTERS or len(pieces) >= _BATCH_TEXTS:
                    self._add(vectors, rows, pieces)
                    rows, pieces, size = [], [], 0
        if pieces:
            self._add(vectors, rows, pieces)
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors / np.where(lengths > 0, lengths, 1)


@dataclass(frozen=True)
class Profiles:
    """Languages in alphabetical order and their vectors of length 1."""

    languages: list[str]
    vectors: np.ndarray


def _sampled(labelled: DataFrame, most: int) -> DataFrame:
    """About `most` texts of each language at most, drawn by a hash of the text."""
    sizes = labelled.groupBy("lang").agg((F.lit(float(most)) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20)
    return labelled.join(F.broadcast(sizes), "lang").where(draw < F.col("share")).select("lang", "text")


def learn_profiles(
    labelled: DataFrame, text: str = "text", lang: str = "lang", most_per_language: int = MOST_PER_LANGUAGE
) -> Profiles:
    """Profiles from texts with known languages; rows without a text or language are ignored.

    The result has one vector per language, so its size depends on the number
    of languages only. Texts weigh the same whatever their length.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = TextVectors(), {}
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), object)
            of_texts = vectors.of(batch["text"].to_pylist())
            for language in set(languages.tolist()):
                found = of_texts[languages == language].sum(axis=0, dtype=np.float64)
                sums[language] = sums.get(language, 0) + found
        for language, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [language], "vector": [vector.tolist()]})

    parts = _sampled(known, most_per_language).mapInArrow(summed, "lang string, vector array<double>")
    totals = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    rows = totals.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("v")).orderBy("lang").collect()
    vectors = np.array([[x["total"] for x in row["v"]] for row in rows]).reshape(len(rows), DIMENSIONS)
    lengths = np.linalg.norm(vectors, axis=1)
    return Profiles(
        [row["lang"] for row, length in zip(rows, lengths, strict=True) if length > 0],
        (vectors[lengths > 0] / lengths[lengths > 0, None]).astype(np.float32),
    )


def predicted_language(text: Column, profiles: Profiles) -> Column:
    """``struct<lang, score>``: the language with the closest profile, and their cosine (0 if negative).

    Null texts, texts without a letter, and all texts if there are no profiles
    have the language ``und`` and the score 0. Of equally close languages the
    first in alphabetical order counts.
    """
    if not profiles.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def closest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vectors = TextVectors()
        for texts in batches:
            of_texts = vectors.of(texts.tolist())
            cosines = of_texts @ profiles.vectors.T
            best = cosines.argmax(axis=1)
            found = of_texts.any(axis=1)
            scores = np.clip(cosines[np.arange(len(best)), best], 0, 1)
            languages = np.where(found, np.array(profiles.languages, object)[best], UNKNOWN)
            yield pd.DataFrame({"lang": languages, "score": np.where(found, scores, 0).astype(float)})

    return closest(text)
