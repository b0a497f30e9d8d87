"""Score texts with a word-pair model kept in compact, memory-mapped levels.

Words are numbered by 64-bit hashes.  The first level lists every word of the
training texts with its count, the second every word that followed it, each
with a quantised discounted probability.  Both levels are
monotone sequences cut in two as Elias and Fano do: the upper bits become a
directory of where each of their values begins, the lower bits are packed
without gaps.  A word pair is looked up as successor among the followers of
its first word only.

Tasks build the model in parts by hash, and Spark writes the parts to the
session's shared folder, where every worker maps the same pages; if that folder
is not mounted, the files are handed to all executors first.  No part of the
model passes through the driver's memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks
from logtally.llm.words import word_hashes, words
from logtally.session import scratch_path

ship_with_tasks(__name__)

# The model is built in 2 ** PART_BITS parts; more parts take less memory each.
PART_BITS = 6
DISCOUNT = 0.75
# Probabilities are stored as 16-bit steps of their logarithm, down to 1e-13.
_STEP = 13 / 65535
_CHUNK_WORDS = 400_000
_START, _END = word_hashes([b" ", b"\n"])  # no word holds white space


def pack_keys(keys: np.ndarray) -> list[np.ndarray]:
    """Ascending unsigned 64-bit numbers as settings, directory and packed lower bits."""
    n = len(keys)
    span = int(keys[-1]).bit_length() if n else 1
    low = min(56, max(1, span - max(0, n.bit_length() - 3)))  # about 4 to 8 keys for each value of the upper bits
    upper = (keys >> np.uint64(low)).astype(np.int64)
    starts = np.searchsorted(upper, np.arange((int(upper[-1]) if n else 0) + 2)).astype(np.uint32)
    bits = np.zeros(n * low + 64, np.uint8)
    rest = keys & np.uint64((1 << low) - 1)
    at = np.arange(n) * low
    for b in range(low):
        bits[at + b] = (rest >> np.uint64(b)) & np.uint64(1)
    return [np.array([n, low], np.int64), starts, np.packbits(bits, bitorder="little")]


def find_keys(settings: np.ndarray, starts: np.ndarray, packed: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted number, or -1."""
    n, low = (int(x) for x in settings)
    words_at = np.ndarray(len(packed) - 7, "<u8", packed, strides=(1,))
    mask = np.uint64((1 << low) - 1)
    upper = np.minimum(wanted >> np.uint64(low), np.uint64(len(starts) - 1)).astype(np.int64)
    known = upper < len(starts) - 1
    upper[~known] = 0
    first, last = starts[upper].astype(np.int64), starts[np.minimum(upper + 1, len(starts) - 1)].astype(np.int64)
    end, rest = last.copy(), wanted & mask

    def lower(i: np.ndarray) -> np.ndarray:
        bit = i * low
        return (words_at[bit >> 3] >> (bit & 7).astype(np.uint64)) & mask

    while (open_ones := np.flatnonzero(first < last)).size:  # successor search among keys with equal upper bits
        middle = (first[open_ones] + last[open_ones]) >> 1
        less = lower(middle) < rest[open_ones]
        first[open_ones[less]] = middle[less] + 1
        last[open_ones[~less]] = middle[~less]
    inside = np.flatnonzero(known & (first < end))
    found = np.full(len(wanted), -1)
    hit = inside[lower(first[inside]) == rest[inside]]
    found[hit] = first[hit]
    return found


def _quantise(p: np.ndarray) -> np.ndarray:
    """Steps below 1 of the logarithm, rounded so that probabilities never grow."""
    return np.minimum(np.ceil(-np.log10(np.maximum(p, 1e-13)) / _STEP), 65535).astype(np.uint16)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their total counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _stream(batch_texts: list) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of texts as word hashes with an end after each text, the hash before each, and text lengths."""
    chunk, size = [], 0
    for i, text in enumerate(batch_texts):
        chunk.append(np.append(word_hashes(words(text)), _END))
        size += len(chunk[-1])
        if size >= _CHUNK_WORDS or i == len(batch_texts) - 1:
            tokens, lengths = np.concatenate(chunk), np.array([len(c) for c in chunk])
            before = np.concatenate([[_START], tokens[:-1]])
            before[np.cumsum(lengths)[:-1]] = _START
            yield tokens, before, lengths
            chunk, size = [], 0


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Upper half of the first word's hash, then that of the second."""
    return (before & np.uint64(0xFFFFFFFF00000000)) | (tokens >> np.uint64(32))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and word pairs, summed over a chunk of texts and cut into parts."""
    borders = np.arange(1, 1 << PART_BITS, dtype=np.uint64) << np.uint64(64 - PART_BITS)
    for batch in batches:
        for tokens, before, _ in _stream(batch["text"].to_pylist()):
            columns = [list(range(1 << PART_BITS))]
            for keys in (tokens, _pair_keys(before, tokens)):
                keys, counts = np.unique(keys, return_counts=True)
                cuts = np.searchsorted(keys, borders)
                columns.append([x.tobytes() for x in np.split(keys, cuts)])
                columns.append([x.tobytes() for x in np.split(counts.astype(np.uint32), cuts)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                names=["part", "words", "word_counts", "pairs", "pair_counts"],
            )


def _build(part: pd.DataFrame) -> pd.DataFrame:
    """One part of the model, as bytes."""
    joined = {c: b"".join(part[c]) for c in part.columns[1:]}
    keys, counts = _summed(np.frombuffer(joined["words"], np.uint64), np.frombuffer(joined["word_counts"], np.uint32))
    pairs, times = _summed(np.frombuffer(joined["pairs"], np.uint64), np.frombuffer(joined["pair_counts"], np.uint32))
    contexts, of = np.unique(pairs >> np.uint64(32), return_inverse=True)
    totals = np.bincount(of, times, len(contexts))
    steps = _quantise((times - DISCOUNT) / totals[of])
    left = 1 - np.bincount(of, 10.0 ** (-_STEP * steps), len(contexts))
    # Followers are numbered within their context: its place, then the word.
    children = (of.astype(np.uint64) << np.uint64(32)) | (pairs & np.uint64(0xFFFFFFFF))
    inside = np.uint64((1 << 64 - PART_BITS) - 1)
    within = np.uint64((1 << 32 - PART_BITS) - 1)
    arrays = [
        np.array([part["part"].iat[0], counts.sum(), len(keys)], np.int64),
        *pack_keys(keys & inside),
        counts.astype(np.uint32) if counts.max(initial=0) < 1 << 32 else counts,
        *pack_keys(contexts & within),
        _quantise(left),
        *pack_keys(children),
        steps,
    ]
    return pd.DataFrame({"data": [_to_bytes(arrays)]})


def _to_bytes(arrays: list[np.ndarray]) -> bytes:
    """Arrays after a header with the length of all and each one's item type and length."""
    bodies = [a.tobytes() + bytes(-a.nbytes % 8) for a in arrays]
    header = np.array([[ord(a.dtype.kind) << 8 | a.itemsize, len(a)] for a in arrays], np.int64).ravel()
    size = 16 + header.nbytes + sum(map(len, bodies))
    return np.array([size, len(arrays)], np.int64).tobytes() + header.tobytes() + b"".join(bodies)


def _from_bytes(data: np.ndarray) -> list[list[np.ndarray]]:
    """The array lists that a file holds one after another, each followed by a line end; nothing is copied."""
    found, at = [], 0
    while at < len(data):
        size, n = (int(x) for x in data[at : at + 16].view(np.int64))
        header, start, arrays = data[at + 16 : at + 16 + 16 * n].view(np.int64).reshape(-1, 2), at + 16 + 16 * n, []
        for kind, length in header.tolist():
            nbytes = (kind & 255) * length
            arrays.append(data[start : start + nbytes].view(f"{chr(kind >> 8)}{kind & 255}"))
            start += nbytes + -nbytes % 8
        found.append(arrays)
        at += size + 1
    return found


class PairModel:
    """The mapped parts of a model."""

    def __init__(self, files: list[str]) -> None:
        self.parts = {}
        for name in files:
            path = SparkFiles.get(name)  # a full path stays as it is
            if os.path.getsize(path):
                self.parts.update({int(p[0][0]): p for p in _from_bytes(np.memmap(path, np.uint8, "r"))})
        self.tokens = sum(int(p[0][1]) for p in self.parts.values())
        self.types = sum(int(p[0][2]) for p in self.parts.values())

    def _by_part(self, keys: np.ndarray, bits: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        part_of = (keys >> np.uint64(bits - PART_BITS)).astype(np.int64)
        order = np.argsort(part_of, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part_of[order])) + 1):
            if len(own) and (part := self.parts.get(int(part_of[own[0]]))):
                yield part, own

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """How often each word occurred in training."""
        out = np.zeros(len(keys), np.int64)
        for part, own in self._by_part(keys, 64):
            at = find_keys(*part[1:4], keys[own] & np.uint64((1 << 64 - PART_BITS) - 1))
            out[own[at >= 0]] = part[4][at[at >= 0]]
        return out

    def pair_terms(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Own probability of each pair, and the share of its first word that is left to single words."""
        own_share, left = np.zeros(len(tokens)), np.ones(len(tokens))
        first, second = before >> np.uint64(32), tokens >> np.uint64(32)
        for part, own in self._by_part(first, 32):
            context = find_keys(*part[5:8], first[own] & np.uint64((1 << 32 - PART_BITS) - 1))
            own, context = own[context >= 0], context[context >= 0]
            left[own] = 10.0 ** (-_STEP * part[8][context])
            at = find_keys(*part[9:12], (context.astype(np.uint64) << np.uint64(32)) | second[own])
            own_share[own[at >= 0]] = 10.0 ** (-_STEP * part[12][at[at >= 0]])
        return own_share, left


def score_texts(documents: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row as ``<id>, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows for which ``learn`` holds.  A text is its
    words and an end, so null and empty texts have one token.  ``base_score``
    sums log10((c + 0.5) / (N + 0.5 (V + 1))) over tokens, from counts of
    single words; ``score`` is the log10 probability under the word-pair
    model, which discounts what followed the word before and leaves the rest
    to the single words.  Without training rows N and V are 0.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(~learn, F.lit(True)).alias("held_out")
    )
    counted = rows.where("not held_out").select("text").mapInArrow(
        _count, "part int, words binary, word_counts binary, pairs binary, pair_counts binary"
    )
    path = scratch_path(spark, "word-pairs")
    # The text writer puts the bytes of a value as they are, and a line end.
    counted.groupBy("part").applyInPandas(_build, "data binary").select(F.col("data").cast("string")).write.text(path)
    files = spark.read.format("binaryFile").load(path).inputFiles()
    if all(f.startswith("file:") for f in files):
        # Every executor sees the shared folder, so a mounted one needs no copies.
        names = [unquote(urlsplit(f).path) for f in files]
    else:
        for file in files:
            spark.sparkContext.addFile(file)
        names = [os.path.basename(f) for f in files]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PairModel(names)
        total = model.tokens + 0.5 * (model.types + 1)
        for batch in batches:
            parts = []
            for tokens, before, lengths in _stream(batch["text"].to_pylist()):
                distinct, of = np.unique(tokens, return_inverse=True)
                counts = model.counts(distinct)[of]
                single = (counts + 0.5) / total
                own, left = model.pair_terms(before, tokens)
                starts = np.cumsum(lengths) - lengths
                sums = (np.add.reduceat(x, starts) for x in (np.log10(single), np.log10(own + left * single)))
                parts.append([lengths, np.add.reduceat((counts > 0).astype(np.int64), starts), *sums])
            n, known, base, scores = map(np.concatenate, zip(*parts)) if parts else [np.empty(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"], batch["held_out"], pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                    pa.array(np.full(len(n), model.tokens), pa.int64()), pa.array(base, pa.float64()), pa.array(scores, pa.float64()),
                ],
                names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", id_column)
