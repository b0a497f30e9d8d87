"""Vector links, sharding, language-model scores, passages and the pipeline on small made-up rows."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from logtally.llm import queries, sharding
from logtally.llm.language_model import find_keys, pack_keys, score_texts
from logtally.llm.repeated_passages import chains, repeated_passages
from logtally.llm.sharding import shard_by_bytes
from logtally.llm.similar_vectors import similar_vectors
from pyspark.sql import functions as F

from tests.llm.test_near_duplicates import smallest_reachable


def test_vector_links_match_comparing_all(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((60, 32))
    rows = []
    for i in range(400):
        v = base[i % 60] + rng.standard_normal(32) * rng.choice([0.0, 0.1, 0.3, 0.45])
        rows.append((i * 2, [float(x) for x in v * rng.choice([1e-3, 1.0, 50.0])], i % 3 if i % 50 else None))
    bad = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    rows += [(2001 + i, v, 1) for i, v in enumerate(bad)]
    good = [(i, np.array(v), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [
        (a, b)
        for k, (a, x, p) in enumerate(good)
        for b, y, q in good[:k]
        if p == q and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93
    ]
    counts = Counter(i for link in links for i in link)
    group = smallest_reachable([r[0] for r in rows], links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("cap", F.lit("x"))
    out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(df).collect()}
    assert links and out == {i: (counts[i], group[i], group[i] == i) for i, *_ in rows}
    assert similar_vectors(df.limit(0)).count() == 0


def test_shards(spark):
    rng = random.Random(9)
    rows = [(i, f"{i} " + "x" * rng.randrange(300)) for i in range(3000)] + [(10_000 + i, "copy " * 20) for i in range(1500)] + [(20_000, None), (20_001, ""), (None, "é")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("old"))
    out = shard_by_bytes(df, carry=("text",)).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in out) == sorted((i or -1, t or "") for i, t in rows)
    sizes, slots = Counter(), {}
    for r in out:
        assert r.size == len((r.text or "").encode()) + 1
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    mean = sum(sizes.values()) / 16
    assert sorted(sizes) == list(range(16)) and all(abs(s - mean) < 0.03 * mean + 300 for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_by_bytes(df.limit(0)).count() == 0


def test_equal_texts_share_a_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_BYTES", 5_000)
    rng = random.Random(11)
    # 60 texts with up to 150 copies each, and one that alone exceeds a shard.
    texts = [t for i in range(60) for t in [f"text {i} " * 9] * rng.randrange(1, 150)] + ["hot " * 20] * 2000 + [f"{i}" * 30 for i in range(2000)]
    out = shard_by_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), carry=("text",)).collect()
    assert sorted((r.doc_id, r.text) for r in out) == list(enumerate(texts))
    shards_of, slots, sizes = {}, {}, Counter()
    for r in out:
        shards_of.setdefault(r.text, set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r.size
    assert [t for t, found in shards_of.items() if len(found) > 1] == ["hot " * 20]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Each of its two borders moves by half of the largest group that may not be divided.
    assert all(abs(s - sum(sizes.values()) / 16) <= 150 * 73 + 1000 for s in sizes.values()) and len(sizes) == 16


def test_shard_digests_are_those_of_the_texts_in_the_shards(spark, sf0001, monkeypatch):
    moved = lambda *args, **options: shard_by_bytes(*args, **options).withColumn("text", F.lit("other"))
    monkeypatch.setattr(queries, "shard_by_bytes", moved)
    out = queries.sharded_documents(spark, sf0001).select("size", "text_crc32").distinct().collect()
    assert [tuple(r) for r in out] == [(6, zlib.crc32(b"other"))]


@pytest.mark.parametrize("n", [0, 1, 2, 700])
def test_packed_keys(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(0, 1 << 58, n, dtype=np.uint64))
    wanted = np.concatenate([keys, keys + np.uint64(1), rng.integers(0, 1 << 63, 50, dtype=np.uint64)])
    at = {k: i for i, k in enumerate(keys.tolist())}
    assert find_keys(*pack_keys(keys), wanted).tolist() == [at.get(k, -1) for k in wanted.tolist()]


def test_language_model(spark):
    rng = random.Random(10)
    follow = {i: rng.sample(range(50), 3) for i in range(50)}

    def text() -> str:
        word, out = rng.randrange(50), []
        for _ in range(rng.randrange(5, 60)):
            out.append(f"W{word}")
            word = rng.choice(follow[word])
        return " ".join(out)

    rows = [(i, text()) for i in range(300)] + [(300, None), (301, ""), (302, "unknown words"), (None, "w1 w2")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    out = score_texts(df, learn=F.col("doc_id") < 200).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    c = Counter(w for i, t in tokens.items() if i is not None and i < 200 for w in t)
    total = sum(c.values())
    assert len(out) == len(rows)
    for r in out:
        own = tokens[r.doc_id]
        want = sum(math.log10((c[w] + 0.5) / (total + 0.5 * (len(c) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in c for w in own), total)
        assert r.base_score == pytest.approx(want) and r.score <= 0 and r.held_out == (r.doc_id is None or r.doc_id >= 200)
    held = [r for r in out if r.held_out]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert score_texts(df.limit(0), learn=F.lit(True)).count() == 0
    assert {r.train_tokens for r in score_texts(df, learn=F.lit(False)).collect()} == {0}


def test_model_in_a_mounted_folder_is_not_copied_to_executors(spark):
    before = set(spark.sparkContext.listFiles)
    df = spark.createDataFrame([(1, "a word"), (2, "a word")], "doc_id long, text string")
    assert {r.train_tokens for r in score_texts(df, learn=F.lit(True)).collect()} == {6}
    assert set(spark.sparkContext.listFiles) == before


def test_word_pairs_seen_once_count(spark):
    rows = [(1, "p q"), (2, "r s"), (10, "p q"), (11, "p s")]
    out = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), learn=F.col("doc_id") < 10).collect()}
    # Six tokens of five kinds; "q" follows "p" the only time, and is discounted by three quarters.
    single = {"p": 1.5 / 9, "q": 1.5 / 9, "end": 2.5 / 9}
    want = math.prod([0.25 / 2 + 0.75 * single["p"], 0.25 + 0.75 * single["q"], 0.25 + 0.75 * single["end"]])
    assert out[10].score == pytest.approx(math.log10(want), abs=0.01)
    assert out[10].base_score == pytest.approx(out[11].base_score) and out[10].score > out[11].score + 0.3


def test_best_chain_against_all_chains():
    rng = random.Random(11)
    for _ in range(40):
        places = np.array(sorted({(rng.randrange(60), rng.randrange(60)) for _ in range(rng.randrange(1, 9))}))

        def best_from(i: int) -> float:
            later = [best_from(j) - 0.1 * float((places[j] - places[i]).sum()) for j in range(len(places)) if (places[j] > places[i]).all()]
            return 5 + max([0.0, *later])

        chain = chains(places)[0]
        assert (np.diff(chain, axis=0) > 0).all()
        assert 5 * len(chain) - 0.1 * (chain[-1] - chain[0]).sum() == pytest.approx(max(map(best_from, range(len(places)))))


def test_repeated_passages(spark):
    rng = random.Random(12)
    draw = lambda n: [f"w{rng.randrange(9000)}" for _ in range(n)]
    passage = draw(70)
    altered = [w for i, w in enumerate(passage) if i != 30]
    altered[50] = "other"
    rows = [(i, draw(100) + (altered if i % 2 else passage) + draw(100)) for i in range(1, 30)]
    rows += [(50 + i, draw(200)) for i in range(20)] + [(90, passage[:40] + draw(50)), (91, []), (92, ["the"] * 5000)]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(93, None), (None, " ".join(passage))], "doc_id long, text string")
    out = repeated_passages(df.withColumn("seed", F.lit(1))).collect()
    assert {r.doc_id for r in out} == set(range(2, 30))
    assert all(abs(r.first_word - 100) <= 3 and 66 <= r.n_words <= 75 and r.similarity > 0.9 for r in out)
    assert repeated_passages(df.limit(0)).count() == 0


def test_passage_whose_parts_stand_in_earlier_documents(spark):
    rng = random.Random(13)
    draw = lambda n: [f"w{rng.randrange(9000)}" for _ in range(n)]
    whole = draw(60)
    rows = [(1, draw(40) + whole[:30] + draw(40)), (2, draw(40) + whole[30:] + draw(40)), (3, draw(70) + whole + draw(9)), (4, whole + draw(80))]
    # A document can hold the parts before the whole passage, too.
    other = draw(60)
    rows += [(5, other[:30] + draw(50) + other[30:] + draw(50) + other), (6, other)]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    out = {(r.doc_id, r.first_word, r.n_words, r.other_doc_id, r.other_first_word) for r in repeated_passages(df).collect()}
    assert out == {(4, 0, 60, 3, 70), (6, 0, 60, 5, 160)}


def test_altered_passage_whose_parts_stand_in_earlier_documents(spark):
    rng = random.Random(15)
    draw = lambda n: [f"w{rng.randrange(9000)}" for _ in range(n)]
    whole = draw(60)
    altered = [*whole]
    altered[12] = altered[45] = "other"
    # Each part comes first in a document of its own, so no seed is first held by the whole passage.
    rows = [(i, draw(40) + whole[at : at + 20] + draw(40)) for i, at in enumerate(range(0, 50, 10), 1)]
    rows += [(8, draw(70) + whole + draw(9)), (9, draw(30) + altered + draw(30))]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    assert {(r.doc_id, r.first_word, r.n_words, r.other_doc_id, r.other_first_word) for r in repeated_passages(df).collect()} == {(9, 30, 60, 8, 70)}


def test_word_said_over_and_over_first_said_too_few_times(spark):
    rng = random.Random(16)
    draw = lambda n: [f"w{rng.randrange(9000)}" for _ in range(n)]
    # The first two documents hold the start of the passage, but not 50 words of it.
    rows = [(i, draw(30) + ["and"] * n + draw(30)) for i, n in enumerate((30, 49, 60, 50, 80), 1)]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    assert {(r.doc_id, r.other_doc_id) for r in repeated_passages(df).collect()} == {(4, 3), (5, 3)}


def test_passages_with_many_altered_words(spark):
    rng = random.Random(14)
    draw = lambda n: [f"w{rng.randrange(9000)}" for _ in range(n)]
    rows = []
    for i in range(400):
        passage = draw(60)
        altered = list(passage)
        for at in rng.sample(range(60), 7):
            altered[at] = "other"
        rows += [(2 * i, draw(50) + passage + draw(50)), (2 * i + 1, draw(80) + altered + draw(20))]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    out = {(r.doc_id, r.other_doc_id) for r in repeated_passages(df).collect()}
    assert out <= {(2 * i + 1, 2 * i) for i in range(400)} and len(out) >= 392


def test_pipeline(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns, name
    assert [r.n_tokens > 0 for r in corpus_pipeline.run(spark, odd_dir).limit(5).collect()]
    assert corpus_pipeline.encode(spark, docs.limit(0), odd_dir).count() == 0
