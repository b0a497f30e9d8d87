"""Phrase searches against a plain scan of made-up texts."""

from __future__ import annotations

import random
import re
from pathlib import Path

from logtally.operators import phrases
from logtally.operators.phrases import find_phrases, write_phrase_index


def test_phrases_of_any_length(spark, tmp_dir):
    rng = random.Random(4)
    lines = [(f"f{f}", n, " ".join(rng.choices("ab", k=rng.randrange(4)))) for f in range(3) for n in range(1, 60)]
    lines += [("f0", 60, None), ("f0", 61, "\tB\u00a0b  b,\r"), ("f9", 5, "a")]
    rng.shuffle(lines)
    texts = {}
    for name, n, line in sorted(lines, key=lambda r: r[:2]):
        texts.setdefault(name, []).extend((word, n) for word in re.findall("[^ \\t\\n\\r\\f]+", line or ""))
    asked = {" ".join(rng.choices("ab", k=k)) for k in range(1, 9) for _ in range(6)} | {"a c", "B\u00a0b b,", "b a B\u00a0b", "a b"}
    want = set()
    for phrase in asked:
        words = phrase.split(" ")
        for name, text in texts.items():
            at = [text[i][1] for i in range(len(text) - len(words) + 1) if [w for w, _ in text[i : i + len(words)]] == words]
            if at:
                want.add((phrase, name, len(at), at[0]))
    write_phrase_index(spark.createDataFrame(lines, "src_file string, line_no long, line string"), f"{tmp_dir}/index", stretch_words=7)
    index = spark.read.parquet(f"{tmp_dir}/index")
    rows = find_phrases(index, spark.createDataFrame([(p,) for p in [*asked, "  a\tb ", "", None]], "phrase string")).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert any(len(p.split(" ")) > 5 for p, *_ in want)


def test_index_parts_follow_the_size_of_the_text(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(phrases, "_PART_BYTES", 100)
    lines = spark.createDataFrame([(f"f{f}", n, "a b c d e") for f in range(20) for n in range(20)], "src_file string, line_no long, line string")
    write_phrase_index(lines, f"{tmp_dir}/index")
    assert len(list(Path(f"{tmp_dir}/index").glob("*.parquet"))) > 10
    assert spark.read.parquet(f"{tmp_dir}/index").count() == 2000
