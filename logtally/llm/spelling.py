"""Group words that differ by one letter under the spelling most texts use.

All words make a trie, and all words read backwards another.  A word with one
letter left out is a pair of numbers: the trie node where its beginning ends
and the backward node where its rest begins.  Two words that have such a pair
in common differ in that letter alone, and a word whose own beginning and rest
make the pair lacks the letter.  So neighbours are found by grouping pairs of
numbers, and a group holds no more words than there are letters.

Tries are numbered in sorted order: a word takes the nodes of the word before
it as far as both agree.  Nodes that reach over the border of two partitions
get their numbers beforehand, from the words at the borders.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks
from logtally.session import checkpoint_root

ship_with_tasks(__name__)

LETTERS = "A-Za-zÀ-ÿ"
# Distinct words that a task counts before it passes them on.
GATHERED = 1 << 16


def spelling_variants(
    documents: DataFrame, least_letters: int = 7, least: int = 2, ratio: int = 10, text_column: str = "text"
) -> DataFrame:
    """Every word with the usual spelling it may be a variant of: ``word, form, root, n, n_near, form_n``.

    Words are unbroken runs of letters with A-Z lower-cased, ``least_letters``
    or longer, that occur ``n`` times, ``least`` or more.  Two words are near
    if one letter inserted, deleted or replaced makes them equal; ``n_near``
    counts a word's near words.  ``form`` is the most frequent of them (of
    equally frequent ones the first in code-point order) if it occurs
    ``ratio`` times as often or more, else null.  ``root`` follows forms to
    the last one and is the word itself where it has none.

    Repeated rows count, null and empty texts have no words, an empty table
    gives no rows, and other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    words = _count(documents.select(F.coalesce(text_column, F.lit("")).alias("text")), least_letters, least).checkpoint()
    near = _near_words(words).groupBy("word").agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))
    known = (
        words.join(near, "word", "left")
        .withColumn("form_n", F.expr(f"case when -best.minus_n >= {int(ratio)} * cast(n as decimal(19, 0)) then -best.minus_n end"))
        .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
        .checkpoint()
    )
    roots = _roots(known.where("form is not null").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _count(texts: DataFrame, least_letters: int, least: int) -> DataFrame:
    """``word, n`` of all long enough words."""
    pattern = re.compile(f"[{LETTERS}]{{{int(least_letters)},}}")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # Bytes lower-case A-Z alone.
                counts.update(pattern.findall(text.as_py().encode().lower().decode()))
                if len(counts) >= GATHERED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return texts.mapInArrow(found, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _common(a: str, b: str) -> int:
    """Letters that both words begin with."""
    return sum(takewhile(bool, map(eq, a, b)))


def _trie_nodes(words: DataFrame, name: str) -> DataFrame:
    """``word`` (a column of distinct words) with the numbers of its trie nodes by depth.

    The root is 0.  Nodes stop where no other word has the same beginning.
    """
    ordered = words.repartitionByRange("word").sortWithinPartitions("word").checkpoint()
    # Two words for each partition.
    ends = ordered.groupBy(F.spark_partition_id().alias("part")).agg(F.min("word").alias("first"), F.max("word").alias("last")).orderBy("part").collect()
    borders: dict[int, tuple[str, list[int], int, str, list[int]]] = {}
    before, left, made = "", [0], 0
    for at, (part, _, last) in enumerate(ends):
        after = ends[at + 1].first if at + 1 < len(ends) else ""
        # Nodes that the last word shares with the next partition: some may begin further left.
        right = left[: _common(before, last) + 1]
        new = _common(last, after) + 1 - len(right)
        right = [*right, *range(made + 1, made + 1 + new)][: _common(last, after) + 1]
        made += max(0, new)
        borders[part] = (before, left, last, after, right)
        before, left = last, right

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = None, 0
        held: tuple[str, list[int], int] | None = None
        for batch in batches:
            out = []
            for word, part in zip(batch["word"].to_pylist(), batch["part"].to_pylist()):
                before, nodes, last, after, right = borders[part]
                if held:
                    before, nodes, shared = held
                    common = _common(before, word)
                    out.append((before, nodes[: max(shared, common) + 1]))
                else:
                    common = _common(before, word)
                nodes = nodes[: common + 1]
                nodes += right[len(nodes) : _common(word, last) + 1]
                new = len(word) + 1 - len(nodes)
                nodes += range((part + 1 << 40) + made, (part + 1 << 40) + made + new)
                made += new
                held = (word, nodes, common)
            yield rows(out)
        if held:
            word, nodes, shared = held
            yield rows([(word, nodes[: max(shared, _common(word, borders[part][3])) + 1])])

    def rows(out: list[tuple[str, list[int]]]) -> pa.RecordBatch:
        found, nodes = zip(*out) if out else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(nodes, pa.list_(pa.int64()))], names=["word", name])

    return ordered.select("word", F.spark_partition_id().alias("part")).mapInArrow(number, f"word string, {name} array<long>")


def _near_words(words: DataFrame) -> DataFrame:
    """Per word and pair of nodes with near words their number ``others`` and the most frequent of them, ``best``."""
    starts = _trie_nodes(words.select("word"), "starts")
    rests = _trie_nodes(words.select(F.reverse("word").alias("word")), "rests").withColumn("word", F.reverse("word"))
    # The pairs of a word with and without a letter left out; a pair that only this word can have is not made.
    size = F.char_length("word")
    with_nodes = words.join(starts, "word").join(rests, "word").withColumn("left_out", F.explode(F.array(F.lit(0), F.lit(1))))
    rest = size - F.col("left_out")
    pairs = (
        with_nodes.withColumn("low", F.greatest(F.lit(0), rest - F.size("rests") + 1))
        .withColumn("high", F.least(rest, F.size("starts") - 1))
        .where("low <= high")
        .withColumn("at", F.explode(F.sequence("low", "high")))
        .select(
            F.get("starts", F.col("at")).alias("start"),
            F.get("rests", rest - F.col("at")).alias("rest"),
            # Leaving out either of two equal letters gives one word, so only the last one counts.
            F.struct(
                (-F.col("n")).alias("minus_n"),
                "word",
                (F.col("left_out") == 1).alias("less"),
                F.expr("substring(word, at + 1, 1) <> substring(word, at + 2, 1)").alias("last"),
            ).alias("own"),
        )
    )
    near = "filter(words, x -> x.word <> own.word and (x.less and own.less or x.less and x.last or own.less and own.last))"
    return (
        pairs.groupBy("start", "rest")
        .agg(F.collect_list("own").alias("words"))
        .where("size(words) > 1")
        .withColumn("own", F.explode("words"))
        .withColumn("near", F.expr(near))
        .where("size(near) > 0")
        .select("own.word", F.size("near").alias("others"), F.expr("array_min(transform(near, x -> struct(x.minus_n, x.word)))").alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` with each word's root moved on to the end of its chain; every step is more frequent, so chains are short."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        forms = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms
