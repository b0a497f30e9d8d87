"""Near words and their usual spellings against comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from logtally.llm.spelling import spelling_variants
from pyspark.sql import functions as F


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain(texts: list[str | None], letters: int, least: int, ratio: int) -> dict:
    """What ``spelling_variants`` returns, by comparing all words."""
    lower = ("".join(c.lower() if c.isascii() else c for c in t or "") for t in texts)
    counts = Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: k for w, k in counts.items() if len(w) >= letters and k >= least}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    root = {}
    for w in n:
        end = w
        while form[end]:
            end = form[end]
        root[w] = end
    return {w: (form[w], root[w], n[w], len(near[w]), n.get(form[w])) for w in n}


def check(spark, texts, letters, least, ratio, parts):
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumns({"word": F.lit("x"), "n": F.lit(1), "root": F.lit(0)})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spelling_variants(df.repartition(parts), letters, least, ratio).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = plain(texts, letters, least, ratio)
    assert len(rows) == len(want) and {r.word: tuple(r)[1:] for r in rows} == want
    return want


def test_equals_comparing_all_words(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("aab") for _ in range(rng.randrange(1, 9))) for _ in range(2500)]
    want = check(spark, texts, 3, 1, 2, 3)
    assert max(k for *_, k, _ in want.values()) > 8


def test_spellings_of_texts(spark):
    # Misspellings made up for the test.
    words = ["Government", "Straße", "straßen", "ÉTUDIANTS", "étudiants", "étudiante", "letters", "lettters"]
    rng = random.Random(6)
    texts = [None, "", "short", "9" * 50, "a" * 5000, "a" * 5001, "a" * 5001, "a" * 5000]
    for w in words:
        texts += [f"1{w} {w}-{w.upper()}" for _ in range(rng.randrange(1, 30))]
        for _ in range(40):
            i, wrong = rng.randrange(len(w)), rng.choice("eéÉßz")
            texts.append(" ".join(rng.choice([w, w[:i] + w[i + 1 :], w[:i] + wrong + w[i:], w[:i] + wrong + w[i + 1 :]]) for _ in range(20)))
    want = check(spark, texts, 7, 2, 10, 5)
    assert sum(form is not None for form, *_ in want.values()) > 20
    assert want["a" * 5000] == (None, "a" * 5000, 2, 1, None)


def test_chains_of_forms(spark):
    texts = ["abcdefg " * 1000, "abcdefx " * 100, "abcdeyx " * 10, "abcdzyx " * 1]
    assert check(spark, texts, 7, 1, 10, 1)["abcdzyx"][:2] == ("abcdeyx", "abcdefg")
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
