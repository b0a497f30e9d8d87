"""Encoding, pseudonyms, page texts, quality and benchmark search on small made-up rows."""

from __future__ import annotations

import os
import pickle
import random
import re

import pytest
import sentencepiece
from logtally.llm.contamination import benchmark_passages, drop_contaminated
from logtally.llm.main_text import extract_main_text, main_text, minimum_cut
from logtally.llm.pieces import PieceTable, decode_ids, encode_texts, share_pieces
from logtally.llm.pseudonyms import luhn_digit, permute, pseudonymise, pseudonymise_text
from logtally.llm.quality import score_quality, tree_rules
from pyspark.sql import functions as F

KEY = b"key of the test"


@pytest.fixture(scope="module")
def model() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_library(model):
    with open(model, "rb") as f:
        data = f.read()
    pieces, library = PieceTable(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    rng = random.Random(2)
    parts = [" ", "    ", "a", "the ", "ing", "er", "\n", "\t", "é", "漢", "😀", "▁", "12", "　", "ﬁ", "==", "\x00", "</s>", "<0x0A>", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(20_000)] + ["a" * 5000, " " * 777, "ab " * 3000]
    assert [pieces.encode(t) for t in texts] == library.encode(texts)
    assert pieces.encode(None) == []


def test_words_share_one_encoding_and_decoding_needs_no_tables(model):
    with open(model, "rb") as f:
        pieces = pickle.loads(pickle.dumps(PieceTable(f.read())))
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.model)
    text = "the mat. the mat, the mat"
    assert pieces.decode(library.encode(text)) == text
    assert not hasattr(pieces, "lefts")
    assert pieces.encode(text) == library.encode(text)
    assert sorted(pieces._known) == [",", ".", "▁mat", "▁the"]
    assert pickle.loads(pickle.dumps(pieces)).encode(text) == library.encode(text)


def test_encoding_and_decoding_whole_rows(spark, model):
    rows = [(1, "The cat sat.\nOn  the mat ", "x"), (2, None, None), (None, "", "y"), (1, "The cat sat.\nOn  the mat ", "x")]
    pieces = share_pieces(spark, model)
    out = decode_ids(encode_texts(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), pieces), pieces)
    assert sorted((r.doc_id or 0, r.decoded) for r in out.collect()) == [(0, ""), (1, rows[0][1]), (1, rows[0][1]), (2, "")]
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), pieces).count() == 0


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(permute(i, size, KEY, "test") for i in range(size)) == list(range(size))


def test_pseudonyms_keep_format_and_link_equal_values():
    # All values are made up for the test.
    card = "453201511283036"
    card += luhn_digit(card)
    text = f"Mail ann.b1@post.example.org, call +1 (212) 555-0100 {card} or {card}; born 29.02.2004, host 10.20.30.40."
    new, counts = pseudonymise_text(text, KEY)
    assert counts == {"email": 1, "card": 2, "date": 1, "address": 1, "phone": 1}
    cards = re.findall(r"[0-9]{16}", new)
    assert cards[0] == cards[1] != card and luhn_digit(cards[0][:-1]) == cards[0][-1]
    assert "ann.b1" not in new and "555-0100" not in new and "29.02.2004" not in new and "10.20.30.40" not in new
    assert re.fullmatch(r"Mail [a-z]{3}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.org, call \+1 \(\d{3}\) \d{3}-\d{4} \d{16} or .*", new)
    assert pseudonymise_text(text, KEY)[0] == new != pseudonymise_text(text, b"other")[0]


@pytest.mark.parametrize("text", [None, "", "plain words, no data: none", "4532015112830367 999.1.2.3 31.02.2004", "3.14 and 1,000 = 2"])
def test_look_alikes_stay(text):
    assert pseudonymise_text(text, KEY) == (text, {})


# Card and account numbers made up for the test.
@pytest.mark.parametrize(
    "before,value,after",
    [
        ("card ", "4532015112830366", " 12/25"),
        ("card ", "4532 0151 1283 0366", " 123"),
        ("no. 12 ", "4532-0151-1283-0366", " 99"),
        ("", "378282246310005", " 1234"),
        ("", "BE68 5390 0754 7034", " EUR"),
        ("TO AB12 CDEF ", "BE68539007547034", " PAID 2000 EURO"),
    ],
)
def test_values_next_to_other_digits_and_words(before, value, after):
    new, counts = pseudonymise_text(f"{before}{value}{after}", KEY)
    assert sum(counts.values()) == 1 and new.startswith(before) and new.endswith(after)
    own = new[len(before) : len(new) - len(after)]
    assert own != value and len(own) == len(value)
    assert pseudonymise_text(value, KEY)[0] == own
    assert pseudonymise_text(f"{value} {value}", KEY) == (f"{own} {own}", {next(iter(counts)): 2})


def test_rows_of_numbers_stay():
    text = "sizes 12 15 18 21 24 27 30 33 36 39 42 45 48 51 54 57 60 63 66 69 72 75 78 81 84"
    assert pseudonymise_text(text, KEY) == (text, {})


def test_pseudonymised_rows(spark):
    rows = [(1, "a@b.example.com", 5), (1, "a@b.example.com", 5), (None, None, None), (3, "", 0)]
    out = pseudonymise(spark.createDataFrame(rows, "doc_id long, text string, replaced int"), KEY)
    assert out.columns == ["doc_id", "text", "replaced"]
    texts = [r.text for r in out.orderBy("doc_id").collect()]
    assert texts[0] is None and texts[1] == texts[2] != "a@b.example.com" and texts[3] == ""


PAGE = """<html><head><title>T</title><script>var a="<p>x</p>";</script></head><body><header>Site name</header>
<nav><a href=/>Home</a> <a href=/n>News</a></nav><div class="cookie-notice">We use cookies to make this site better.</div>
<article><h1>A  title</h1><p>First &amp; <b>second</b>\nline.<br>More<p>Tiny<ul><li>One<li>Two</ul>
<div class=share>Share this with all your friends now.</div></article><aside>More to read here every day.</aside>
<form>Your name and address please.</form><section id=comments><p>A long comment of a reader who has a lot to say.</p></section><footer>&copy; 2020</footer>"""


def test_main_text():
    assert main_text(PAGE) == "A title\nFirst & second line. More\nTiny\nOne\nTwo"
    assert [main_text(h) for h in (None, "", "<p>", "<nav>Home</nav>")] == [""] * 4
    assert main_text("<p>" + "word " * 50_000) == ("word " * 50_000).strip()


def test_main_text_weighs_text_against_names():
    ruling = "The court has ruled today that the law on markets is void."
    inside = f'<article><p>First of all.</p><div class="legal-news"><p>{ruling}</p></div><div class="ad"><p>{ruling}</p></div></article>'
    assert main_text(inside) == f"First of all.\n{ruling}"
    assert main_text(f'<article>Text.</article><div class="legal">{ruling * 3}</div>') == "Text."
    # However many and long, comments stay comments.
    comments = "<p>I have thought so for a very long time, and my neighbours do too.</p>" * 50
    assert main_text(f"<article><p>Text.</p><div id=comments>{comments}</div></article>") == "Text."


def test_main_text_without_named_parts():
    links = "".join(f"<li><a href=/{i}>Page {i}</a>" for i in range(8))
    story = "It was a dark and stormy night, and the rain fell in torrents."
    page = f"<div><ul>{links}</ul></div><div><h1>A story</h1><p>{story}</p><p>Really</p><p>{story}</p></div><div><a href=/i>Imprint</a></div>"
    assert main_text(page) == f"A story\n{story}\nReally\n{story}"


def test_main_text_keeps_sentences_whole():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math>"
    assert main_text(f"<form><article><p>Let {formula} be <script>f()</script>given.</article></form>") == "Let x=2 be given."


def test_minimum_cut_against_all_labellings():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randrange(1, 8)
        terminals = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(own: list[bool]) -> float:
            against = sum(abs(t) for i, t in enumerate(terminals) if (t > 0) != own[i])
            return against + sum(c for a, b, c in edges if own[a] != own[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(minimum_cut(terminals, edges)) == pytest.approx(best)


def test_page_rows(spark):
    rows = [(1, PAGE, "old"), (None, None, None), (1, PAGE, "old")]
    out = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted(len(r.text) for r in out) == [0, 46, 46]
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_quality_on_held_out_rows(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(400)]

    def text(good: bool) -> str:
        words = rng.choices(vocabulary, k=rng.randrange(30, 200))
        return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, ""), (None, "abc")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1000, None), (None, 1)], "doc_id long, quality int")
    out = score_quality(docs.withColumn("stats", F.lit(1)), labels, held_out=F.col("doc_id") % 5 == 0).collect()
    assert len(out) == 403 and all(0 <= r.score <= 1 for r in out)
    held = [r for r in out if r.held_out and r.doc_id < 1000]
    assert len(held) == 80 and sum(r.predicted == int(r.doc_id % 4 > 0) for r in held) >= 78


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, none).collect()] == [0.5, 0.5]
    assert score_quality(docs.limit(0), none).count() == 0


def test_tree_rules():
    forest = "  Tree 0 (weight 1.0):\n    If (feature 1 <= 0.5)\n     If (feature 1 <= 0.25)\n      Predict: 0.0\n     Else (feature 1 > 0.25)\n      Predict: 1.0\n    Else (feature 1 > 0.5)\n     Predict: 0.0\n"
    inf = float("inf")
    assert tree_rules(forest) == [((1, -inf, 0.5),), ((1, -inf, 0.25),), ((1, 0.25, 0.5),), ((1, 0.5, inf),)]


def test_benchmark_items_in_documents(spark):
    rng = random.Random(7)
    draw = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, draw(rng.randrange(12, 60))) for i in range(60)]
    noise = lambda: draw(rng.randrange(0, 300))
    rows, want = [], set()
    for i, item in items:
        near = list(item)
        near[0] = "Changed"
        rows.append((i, noise() + [w.upper() for w in item] + noise()))
        rows.append((100 + i, noise() + near + noise()))
        rows.append((200 + i, noise() + item[: len(item) // 2] + noise()))
        want |= {(i, i), (100 + i, i)}
    rows += [(300, []), (301, items[0][1][1:]), (302, ["tiny", "item"]), (303, ["a", "tiny", "item", "b"]), (304, draw(20_000) + items[1][1])]
    want |= {(301, 0), (302, 900), (303, 900), (304, 1)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(305, None)], "doc_id long, text string")
    items += [(900, ["Tiny", "item"]), (901, []), (None, items[2][1])]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(902, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs, bench).collect()} == want
    left = {r.doc_id for r in drop_contaminated(docs, bench).collect()}
    assert left == {i for i, _ in rows} - {d for d, _ in want} | {305}
    assert benchmark_passages(docs, bench.limit(0)).count() == 0
    assert benchmark_passages(docs.limit(0), bench).count() == 0
