"""Language prediction on held-out, made-up texts."""

import random

import numpy as np

from termsim.llm import language

SYLLABLES = {"aa": "ka lo mi nu re sa to vi", "bb": "sch ung eit ver ich ein auf zer", "cc": "что это как они был для мир дом"}


def text(lang: str, seed: int, words: int = 30) -> str:
    draw = random.Random(f"{lang}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 3))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    known = [(text(lang, i), lang, "x") for lang in SYLLABLES for i in range(20)] + [(None, "aa", "x"), ("lost", None, "x")]
    profiles = language.learn_profiles(spark.createDataFrame(known, "text string, lang string, vector string"))
    assert profiles.languages == sorted(SYLLABLES)
    new = [(text(lang, i, words), lang) for lang in SYLLABLES for i, words in enumerate([3, 30, 300], 100)]
    odd = [(t, "und") for t in (None, "", " \n", "12:30, 4!")]
    rows = spark.createDataFrame(new + odd, "text string, lang string")
    found = rows.select("lang", language.predicted_language(rows.text, profiles).alias("p")).collect()
    assert [r.p.lang for r in found] == [r.lang for r in found]
    assert all(0 < r.p.score <= 1 if r.lang != "und" else r.p.score == 0 for r in found)


def test_without_profiles_every_language_is_unknown(spark):
    rows = spark.createDataFrame([("ab", None), (None, None)], "text string, lang string")
    profiles = language.learn_profiles(rows)
    assert profiles.languages == []
    assert [tuple(r.p) for r in rows.select(language.predicted_language(rows.text, profiles).alias("p")).collect()] == [("und", 0.0)] * 2


def test_text_vectors_add_up_the_products_of_rotated_letters(monkeypatch):
    monkeypatch.setattr(language, "_BATCH_LETTERS", 7)  # texts are cut, and must add up the same
    vectors = language.TextVectors(dimensions=64)
    texts = ["Abba cab", "x", "abcabcabcabcabcabc"]
    expected = np.zeros((3, 64))
    for row, t in enumerate(texts):
        for word in t.lower().split():
            padded = f" {word} "
            for a, b, c in zip(padded, padded[1:], padded[2:]):
                expected[row] += np.prod([np.roll(vectors._vector(ord(x)).astype(int), i) for i, x in enumerate((a, b, c))], axis=0)
    np.testing.assert_allclose(vectors.of(texts), expected / np.linalg.norm(expected, axis=1, keepdims=True), atol=1e-6)
