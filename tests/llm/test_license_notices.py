"""License notices against comparing every block with every template."""

from __future__ import annotations

import random
import re

import pytest
from logtally.llm.license_notices import LEAST_STEP, NOTICES, PHRASES, find_notices
from pyspark.sql import functions as F


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text: str | None, notices: dict, phrases: dict, threshold: int) -> tuple:
    """Words, places and blocks of one text."""
    own = split(text)
    places = sorted((label, i) for label, group in phrases.items() for p in map(split, group) for i in range(len(own)) if own[i : i + len(p)] == p)
    blocks = []
    for label, group in notices.items():
        for template in map(split, group):
            step = LEAST_STEP
            while step < len(template):
                step *= 2
            for start in range(0, len(own), step):
                block = own[start : start + 2 * step]
                shared = len(set(template) & set(block))
                if 100 * shared >= threshold * len(set(template)):
                    blocks.append((label, start, len(block), shared / len(set(template))))
    return len(own), places, sorted(blocks)


@pytest.mark.parametrize("threshold", [90, 60, 100, 30])
def test_equals_comparing_every_block(spark, threshold):
    rng = random.Random(threshold)
    sentences = [t for group in [*NOTICES.values(), *PHRASES.values()] for t in group]
    pool = sorted({w for s in sentences for w in s.split()}) + ["straße", "été", "2024", "no"]
    texts = [None, "", "...", "CC-BY cc by CC\nBY", "all rights\nreserved " * 3000, "ALL RIGHTS RESERVEDÉ", "x " * 40_000 + "General PUBLIC-License"]
    for _ in range(250):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            notice = rng.choice(sentences).split()
            for _ in range(rng.randrange(3)):
                notice[rng.randrange(len(notice))] = rng.choice(pool)
            parts += [*rng.choices(pool, k=rng.randrange(20)), *notice]
        texts.append(rng.choice([" ", "\n", ", "]).join(parts))
    rows = [(i // 2 if i else None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumns({"places": F.lit("x"), "n_words": F.lit(1), "id": F.lit(0)})
    found = find_notices(df.repartition(3), threshold=threshold).collect()
    got = sorted((r.doc_id or 0, r.n_words, sorted(map(tuple, r.places)), sorted(map(tuple, r.notices))) for r in found)
    assert got == sorted((i or 0, *plain(t, NOTICES, PHRASES, threshold)) for i, t in rows)


def test_small_cases(spark):
    df = spark.createDataFrame([(1, "Released under the MIT\nlicense.")], "doc_id long, text string")
    (row,) = find_notices(df).collect()
    assert [(n.label, n.contained) for n in row.notices] == [("mit", 1.0)] and row.places == []
    assert find_notices(df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="needs a word"):
        find_notices(df, notices={"none": ["..."]})
