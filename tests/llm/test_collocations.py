"""Frequent phrases against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from logtally.llm import collocations as module
from logtally.llm.collocations import collocations
from logtally.llm.hash_filter import hash_filter
from pyspark.sql import functions as F

WORDS = ["red", "Red", "green", "blue", "old", "house", "é", "New", "york", "the", "of"]


def plain(rows: list[tuple], least: int, covered: int, top: int) -> list[tuple]:
    """What ``collocations`` returns, by counting every phrase of up to four words."""
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\v\f\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            found = re.findall(r"[^ \t]+", piece)
            n[lang] += len(found)
            f.update((lang, *found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    kept = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *phrase), a in kept.items():
        longer = [b for (other, *q), b in kept.items() if other == lang and len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
        if any(100 * b >= covered * a for b in longer):
            continue
        parts = [(f[lang, *phrase[:k]], f[lang, *phrase[k:]]) for k in range(1, len(phrase))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
        out.append((lang, -score, -a, " ".join(phrase).encode(), l, r))
    ranks = Counter()
    result = []
    for lang, score, a, phrase, l, r in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase.decode(), -a, l, r, n[lang], -score))
    return result


def made_up_texts() -> list[tuple]:
    rng = random.Random(3)
    rows = [
        (rng.choice(["en", "en", "de", None]), "".join(rng.choice(WORDS) + rng.choice(["  ", " ", " ", " ", "\t", ", ", "\n"]) for _ in range(rng.randrange(40))))
        for _ in range(300)
    ]
    return [*rows, *[("en", "copy of a copy")] * 40, ("en", None), ("fr", ""), ("fr", " . "), ("en", "New York " * 3000), ("en", "end"), ("en", "of")]


@pytest.mark.parametrize(("least", "covered", "top"), [(30, 80, 2000), (3, 50, 25)])
def test_equals_counting_every_phrase(spark, least, covered, top):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "lang string, text string").withColumns({"phrase": F.lit("x"), "f": F.lit(1), "n": F.lit(2)})
    found = sorted(map(tuple, collocations(df.repartition(5), least=least, covered=covered, top=top).collect()))
    assert found == plain(rows, least, covered, top) and len({r[0] for r in found}) == 3
    assert collocations(df.limit(0)).count() == 0


def test_phrases_with_one_fingerprint_stay_apart(spark, monkeypatch):
    rows = made_up_texts()
    monkeypatch.setattr(module, "mix", lambda x: x & np.uint64(7))
    df = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations(df, least=20).collect())) == plain(rows, 20, 80, 2000)


def test_filter_keeps_every_key(spark):
    keys = spark.range(70_000).select(F.xxhash64("id").alias("key"))
    known = hash_filter(keys)
    assert known.maybe(np.array([k for (k,) in keys.collect()])).all()
    others = spark.range(100_000, 170_000).select(F.xxhash64("id").alias("key")).collect()
    assert known.maybe(np.array([k for (k,) in others])).mean() < 0.08
    assert not hash_filter(keys.limit(0)).maybe(np.arange(100)).any()
