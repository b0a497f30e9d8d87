"""Find phrases whose words stand together more often than their parts would suggest.

Every run of words gets a Rabin-Karp fingerprint: with the sums of word hashes
times powers of a base kept for each place of a text, the fingerprint of any
run is one subtraction and one multiplication, done in NumPy for whole batches
of texts.  Spark adds up the fingerprints.  Longer runs are counted only where
all the pairs in them are frequent, which no frequent run fails.  The last pass
cuts out the words of frequent fingerprints alone, compares every occurrence
with the text its fingerprint points at, and counts by text, so two phrases
with one fingerprint stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks
from logtally.llm.hash_filter import HashFilter, hash_filter
from logtally.llm.scratch import ScratchTables
from logtally.llm.shared import share
from logtally.llm.words import mix

ship_with_tasks(__name__)

NO_LANGUAGE = "und"
SCALE = 2_000_000
# Bytes of text that are hashed at once, unless a single text has more.
CHUNK_BYTES = 1 << 19
# Fingerprints that a task gathers before it adds up equal ones and passes them on.
GATHERED = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WORD, _BLANK, _STOP = range(3)
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\v\f\r")] = _STOP
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def collocations(
    documents: DataFrame,
    least: int = 30,
    longest: int = 4,
    covered: int = 80,
    top: int = 2000,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language as ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words of one piece of text and occurs ``a``
    times, ``least`` or more.  Pieces end at punctuation and line ends, words
    at spaces and tabs, and A-Z count as a-z.  ``l`` and ``r`` are the
    occurrences of the two parts where cutting the phrase gives the lowest
    ``score``, ``a`` relative to the mean of ``l`` and ``r`` in millionths;
    ``n`` counts all words of the language.  A phrase is left out if a longer
    one of the same kind contains it and has ``covered`` percent of its
    occurrences.  Equal scores are ordered by ``a``, then by the phrase's bytes.

    Every row counts, repeated ones too.  Null texts are empty, a null language
    is ``und``, an empty table gives no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    scratch = ScratchTables(spark)
    phrases = _frequent_phrases(documents, least, longest, text_column, language_column, scratch)
    candidates = phrases.where("words > 1").select("lang", "words", "phrase", F.col("f").alias("a"))
    parts = phrases.where("words > 0").select("lang", F.col("phrase").alias("part"), "f")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumn(
        "first", F.expr("substring_index(phrase, ' ', k)")
    )
    scored = (
        cuts.withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
        .join(parts.withColumnsRenamed({"part": "first", "f": "l"}), ["lang", "first"])
        .join(parts.withColumnsRenamed({"part": "rest", "f": "r"}), ["lang", "rest"])
        # Decimals, as the products may pass 64 bits.
        .withColumn("score", F.expr(f"cast({SCALE} as decimal(10, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.expr(
        "filter(flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1),"
        " i -> array_join(slice(split_words, i, k), ' ')))), x -> x <> phrase)"
    )
    containers = (
        candidates.where("words > 2")
        .withColumn("split_words", F.split("phrase", " "))
        .select("lang", "a", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = phrases.where("words = 0").select("lang", F.col("f").alias("n"))
    result = (
        scored.join(containers, ["lang", "phrase"], "left")
        .where(f"longer is null or cast(longer as decimal(19, 0)) * 100 < cast(a as decimal(19, 0)) * {int(covered)}")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .checkpoint()
    )
    scratch.clear()
    return result


def _frequent_phrases(
    documents: DataFrame, least: int, longest: int, text_column: str, language_column: str, scratch: ScratchTables
) -> DataFrame:
    """``lang, words, phrase, f`` of all runs of up to ``longest`` words with ``f >= least``; ``words = 0`` counts all words."""
    spark = documents.sparkSession
    texts = documents.select(
        F.coalesce(language_column, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text")
    )

    def frequent(lengths: range, known: HashFilter | None) -> DataFrame:
        pairs = share(spark, known)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gathered, size = [], 0
            for batch in batches:
                for words in _chunks(batch):
                    gathered += [keys[whole] for n in lengths for keys, whole in [_runs(words, n, pairs())]]
                    size += sum(map(len, gathered[-len(lengths) :]))
                    if size >= GATHERED:
                        yield _summed(gathered)
                        gathered, size = [], 0
            if size:
                yield _summed(gathered)

        counted = texts.mapInArrow(count, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
        return scratch.write(counted.where(F.col("f") >= least).select("key"))

    short = frequent(range(1, 3), None)
    known = hash_filter(short)
    if longest > 2:
        known = hash_filter(short.union(frequent(range(3, longest + 1), known)))
    wanted = share(spark, known)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _chunks(batch):
                yield _phrases(words, longest, wanted())

    rows = texts.mapInArrow(cut, "lang string, words int, phrase string, f long")
    counted = rows.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f"))
    return scratch.write(counted.where((F.col("f") >= least) | (F.col("words") == 0)))


@dataclass
class _Words:
    """The words of several texts: where they start and end in ``data``, their piece, language and hash.

    ``powers`` are those of the base and of its inverse modulo 2 ** 64.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    languages: np.ndarray
    names: list[str]
    hashes: np.ndarray
    powers: np.ndarray


def _chunks(batch: pa.RecordBatch) -> Iterator[_Words]:
    """The words of the texts in ``batch``, about ``CHUNK_BYTES`` of text at a time."""
    texts = batch["text"].cast(pa.large_string())
    languages = batch["lang"].dictionary_encode()
    names, codes = languages.dictionary.to_pylist(), languages.indices.to_numpy()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    ends = [0]
    while ends[-1] < len(texts):
        row = ends[-1]
        ends.append(max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1))
    bounds = list(zip(ends, ends[1:]))
    powers = _powers(max((int(offsets[b] - offsets[a]) for a, b in bounds), default=0) + 1)
    for a, b in bounds:
        yield _words(data[offsets[a] : offsets[b]], offsets[a:b] - offsets[a], codes[a:b], names, powers)


def _powers(size: int) -> np.ndarray:
    """Powers of the base, and of its inverse, modulo 2 ** 64."""
    powers = np.ones((2, size), np.uint64)
    powers[0, 1:], powers[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return np.cumprod(powers, axis=1, out=powers)


def _sums(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Sums of ``values`` times powers of the base before each place."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[0, : len(values)], out=out[1:])
    return out


def _words(data: np.ndarray, firsts: np.ndarray, codes: np.ndarray, names: list[str], powers: np.ndarray) -> _Words:
    """The words of texts that start at ``firsts`` in ``data``."""
    data = _LOWER[data]
    kinds = _KINDS[data]
    new = np.zeros(len(data) + 1, bool)
    new[firsts] = True
    inside = kinds == _WORD
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | new[1:-1]
    end[:-1] &= ~inside[1:] | new[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    pieces = np.cumsum((kinds == _STOP) | new[:-1], dtype=np.int32)[starts]
    sums = _sums(data.astype(np.uint64) + np.uint64(1), powers)
    hashes = mix((sums[ends] - sums[starts]) * powers[1, starts])
    languages = codes[np.searchsorted(firsts, starts, "right") - 1]
    return _Words(data, starts, ends, pieces, languages, names, hashes, powers)


def _runs(words: _Words, length: int, pairs: HashFilter | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the runs of ``length`` words from each place, and whether one lies in a single piece.

    With ``pairs`` only runs count whose every two neighbouring words are in it.
    """
    n = len(words.starts) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, bool)
    seeds = np.array([xxhash.xxh3_64_intdigest(name.encode(), length) for name in words.names], np.uint64)
    sums = _sums(words.hashes, words.powers)
    keys = mix((sums[length:] - sums[:n]) * words.powers[1, :n] + seeds[words.languages[:n]]).view(np.int64)
    whole = words.pieces[:n] == words.pieces[length - 1 :]
    if pairs is not None:
        known = pairs.maybe(_runs(words, 2)[0])
        for i in range(length - 1):
            whole &= known[i : i + n]
    return keys, whole


def _summed(gathered: list[np.ndarray]) -> pa.RecordBatch:
    """Each fingerprint once, with its number."""
    keys, counts = np.unique(np.concatenate(gathered), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts.astype(np.int64))], names=["key", "f"])


def _equal_words(words: _Words) -> np.ndarray:
    """A number per word that only equal words share: the place of the first word with its hash, or its own."""
    _, first, group = np.unique(words.hashes, return_index=True, return_inverse=True)
    ids = first[group]
    sizes = words.ends - words.starts
    same = sizes == sizes[ids]
    sizes = np.where(same, sizes, 0)
    begins = np.cumsum(sizes) - sizes
    within = np.arange(sizes.sum()) - np.repeat(begins, sizes)
    differ = words.data[np.repeat(words.starts, sizes) + within] != words.data[np.repeat(words.starts[ids], sizes) + within]
    same[np.repeat(np.arange(len(sizes)), sizes)[differ]] = False
    return np.where(same, ids, np.arange(len(ids)))


def _phrases(words: _Words, longest: int, wanted: HashFilter) -> pa.RecordBatch:
    """Runs of words that are ``wanted``, with their text and number, and the number of all words by language."""
    text = words.data.tobytes()
    starts, ends, names = words.starts.tolist(), words.ends.tolist(), words.names
    totals = np.bincount(words.languages, minlength=len(names)).tolist()
    rows = [(name, 0, "", n) for name, n in zip(names, totals) if n]
    ids = _equal_words(words)
    for length in range(1, longest + 1):
        keys, whole = _runs(words, length)
        at = np.flatnonzero(whole & wanted.maybe(keys))
        _, first, group, counts = np.unique(keys[at], return_index=True, return_inverse=True, return_counts=True)
        pointed = at[first][group]
        same = words.languages[at] == words.languages[pointed]
        for i in range(length):
            same &= ids[at + i] == ids[pointed + i]
        # An occurrence that only has the fingerprint of another phrase counts by itself.
        counts -= np.bincount(group[~same], minlength=len(counts))
        found = [*zip(at[first].tolist(), counts.tolist()), *((i, 1) for i in at[~same].tolist())]
        for i, n in found:
            phrase = b" ".join([text[starts[j] : ends[j]] for j in range(i, i + length)])
            rows.append((names[words.languages[i]], length, phrase.decode(), n))
    types = (pa.string(), pa.int32(), pa.string(), pa.int64())
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "words", "phrase", "f"])
