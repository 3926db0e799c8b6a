"""Text statistics against plain Python, and the robust fit against a contaminated sample."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quotelake.llm import outliers

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, x0 string"


def _counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_statistics_equal_plain_python(spark):
    random.seed(3)
    parts = ["a", "bb", "é", "😀", "#", "|x", " ", " ", " ", "\n", "\n\n", "\t", "\x0b", "\xa0", "a b a b a b a "]
    texts = [None, "", " \n ", "a b c d e a b c d e", "x " * 30_000, *["".join(random.choices(parts, k=random.randint(1, 60))) for _ in range(400)]]
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    found = frame.select("id", *[value.alias(name) for name, value in outliers.text_statistics(F.col("text")).items()]).collect()
    assert {row.id: tuple(row)[1:] for row in found} == {i: _counts(text) for i, text in enumerate(texts)}


def test_fit_ignores_a_fifth_of_strays(spark):
    draw = np.random.default_rng(4)
    covariance = np.array([[1, 0.6, 0, 0.2], [0.6, 1, 0.1, 0], [0, 0.1, 2, 0], [0.2, 0, 0, 0.5]])
    clean = draw.multivariate_normal([1, 2, 3, 4], covariance, 4000)
    strays = draw.multivariate_normal([9, -9, 9, 30], covariance / 10, 1000)
    rows = spark.createDataFrame(np.concatenate([clean, strays]).tolist(), "x0 double, x1 double, x2 double, x3 double")
    fit = outliers.usual_statistics(rows.withColumn("group", F.lit("g"))).first()
    assert np.allclose([fit[f"m{i}"] for i in range(4)], [1, 2, 3, 4], atol=0.15)
    factor = np.zeros((4, 4))
    for i in range(4):
        factor[i, : i + 1] = [fit[f"f{i}{j}"] for j in range(i + 1)]
    # the core holds three quarters of all rows, nearly all of the clean ones, so the spread comes out somewhat larger
    ratio = np.linalg.eigvals(factor @ covariance @ factor.T).real
    assert (ratio > 0.5).all() and (ratio < 1.1).all()


def test_junk_goes_and_prose_stays(spark):
    # made-up texts in two languages, one of them in a source too small for a group of its own
    random.seed(5)

    def prose(letters: int) -> str:
        return " ".join("".join(random.choices("abcdefgh", k=random.randint(letters, letters + 3))) for _ in range(random.randint(15, 300)))

    clean = [(i, prose(3 if i % 2 else 6), "en" if i % 2 else "de", "small" if i < 20 else "web", None, None) for i in range(900)]
    junk = [(i, "$$$ ".join(prose(3).split()), "en", "web", "x", "x") for i in range(900, 940)]
    odd = [(950, None, "en", "web", None, None), (951, "too few words", None, None, None, None), (952, "a b c d e f " * 9, "en", None, None, None),
           (None, prose(3), None, None, None, None), clean[0]]
    frame = spark.createDataFrame([*clean, *junk, *odd], SCHEMA).repartition(3)
    rows = outliers.judge_quality(frame).collect()
    assert len(rows) == len(clean) + len(junk) + len(odd)
    kept = Counter(row.doc_id for row in rows if row.kept)
    assert sum(i in kept for i in range(900)) >= 897 and kept[0] == 2 and kept[None] == 1
    assert not any(i in kept for i in range(900, 953))
    assert {row.doc_id for row in rows if row.base_failed} == {950, 951, 952}
    assert outliers.judge_quality(frame.limit(0)).count() == 0
    few = outliers.judge_quality(frame.filter("doc_id IN (1, 900)")).collect()
    assert all(row.kept and row.distance is None for row in few)
