"""Find benchmark items inside documents, also slightly altered ones.

Every stretch of a document that is as long as a benchmark item gets a
64-bit SimHash of its words.  Items within ``RADIUS`` bits are looked up by
blocks: two fingerprints at most 15 bits apart differ by at most one bit in
one of eight 8-bit blocks, so listing each item under all such values of each
block misses none.  What is found is confirmed by the exact similarity of the
two five-word shingle lists, counting repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks
from logtally.llm.shared import share
from logtally.llm.words import SHINGLE_WORDS, shingles, word_hashes, words
from logtally.operators.joins import lookup_bytes

ship_with_tasks(__name__)

RADIUS = 15
_BLOCKS = 8
# Bytes of benchmark text that are sent to the tasks at once; a larger
# benchmark is searched part by part.
PART_BYTES = 16 << 20


class PassageIndex:
    """Benchmark items by length and fingerprint block."""

    def __init__(self, items: list[tuple[int, str]], threshold: int = 75) -> None:
        self.threshold = threshold
        self.ids, self.prints, self.counts = [], [], []
        self.by_block: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        known = defaultdict(list)
        lengths = defaultdict(set)
        for item, text in items:
            hashes = word_hashes(words(text))
            n = len(hashes)
            if not n:
                continue
            found = shingles(hashes)
            size = min(n, SHINGLE_WORDS)
            known[size].append(found)
            lengths[size].add(n)
            mark = fingerprints(bit_sums(hashes), np.array([0]), n)
            for block, value in enumerate(mark.view(np.uint8)):
                for near in (int(value), *(int(value) ^ 1 << bit for bit in range(8))):
                    self.by_block[n, block, near].append(len(self.ids))
            self.ids.append(item)
            self.prints.append(mark[0])
            self.counts.append(np.unique(found, return_counts=True))
        self.prints = np.array(self.prints, np.uint64)
        self.known = {k: np.unique(np.concatenate(v)) for k, v in known.items()}
        self.lengths = {k: sorted(v) for k, v in lengths.items()}

    def search(self, text: str | None) -> dict[int, tuple[float, int, int]]:
        """Per item found: best similarity, first word and words of that stretch."""
        best: dict[int, tuple[float, int, int]] = {}
        hashes = word_hashes(words(text))
        sums = None
        for size, lengths in self.lengths.items():
            if len(hashes) < size:
                continue
            own = shingles(hashes, size)
            known = self.known[size]
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            hits = known[at] == own
            if not hits.any():
                continue
            # A stretch can't be alike enough unless that share of its
            # shingles occurs in some item.
            upto = np.concatenate([[0], np.cumsum(hits)])
            for length in lengths:
                n = min(length, len(hashes))
                span = n - size + 1
                starts = np.flatnonzero(100 * (upto[span:] - upto[:-span]) >= self.threshold * span)
                if not len(starts):
                    continue
                sums = bit_sums(hashes) if sums is None else sums
                for start, mark in zip(starts, fingerprints(sums, starts, n)):
                    for i in self._near(length, mark):
                        alike = self._similarity(i, own[start : start + span])
                        if 100 * alike >= self.threshold and alike > best.get(i, (0,))[0]:
                            best[i] = (alike, int(start), n)
        return {self.ids[i]: found for i, found in sorted(best.items())}

    def _near(self, length: int, mark: np.uint64) -> list[int]:
        """Items of this length whose fingerprint is within the radius."""
        blocks = np.array([mark]).view(np.uint8)
        found = sorted({i for b, v in enumerate(blocks) for i in self.by_block.get((length, b, int(v)), ())})
        return [i for i in found if int(self.prints[i] ^ mark).bit_count() <= RADIUS]

    def _similarity(self, item: int, window: np.ndarray) -> float:
        """Shared shingle occurrences over all occurrences."""
        values, counts = self.counts[item]
        own, times = np.unique(window, return_counts=True)
        _, a, b = np.intersect1d(values, own, assume_unique=True, return_indices=True)
        both = int(np.minimum(counts[a], times[b]).sum())
        return both / (int(counts.sum()) + len(window) - both)


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running count of set bits, per bit position, over the words so far."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def fingerprints(sums: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """SimHash of each stretch of ``n`` words: the bits that most of its words have."""
    return np.packbits(2 * (sums[starts + n] - sums[starts]) > n, axis=1).view(np.uint64).ravel()


def _indexes(benchmark: DataFrame, id_column: str, text_column: str, threshold: int) -> Iterator[PassageIndex]:
    """Indexes over parts of the benchmark of bounded size."""
    items = benchmark.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    parts = 1 + lookup_bytes(items) // PART_BYTES
    for part in range(parts):
        own = items if parts == 1 else items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part)
        yield PassageIndex([tuple(r) for r in own.orderBy("id", "text").collect()], threshold)


def benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    threshold: int = 75,
) -> DataFrame:
    """``<id>, <item>, similarity, first_word, n_words`` for each item found in a document.

    The best matching stretch is reported, the earliest of equally good ones.
    Null and blank texts and items match nothing; items without an id are left
    out; a repeated document row is reported as often as it occurs.  An item
    of fewer than five words is found where exactly its words stand.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item long, similarity double, first_word int, n_words int"

    def found_in(index: PassageIndex) -> DataFrame:
        shared = share(documents.sparkSession, index)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [
                    (at, item, *match)
                    for at, text in enumerate(batch["text"].to_pylist())
                    for item, match in shared().search(text).items()
                ]
                at, *columns = zip(*found) if found else [()] * 5
                types = (pa.int64(), pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(at, pa.int64())), *map(pa.array, columns, types)],
                    names=["id", "item", "similarity", "first_word", "n_words"],
                )

        return rows.mapInArrow(search, schema)

    found = reduce(DataFrame.unionByName, map(found_in, _indexes(benchmark, item_column, item_text, threshold)))
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", threshold: int = 75) -> DataFrame:
    """The rows of ``documents`` in which no benchmark item (``item_id, text``) is found, unchanged."""
    for index in _indexes(benchmark, "item_id", "text", threshold):
        documents = documents.where(_is_clean(share(documents.sparkSession, index))(F.col(text_column)))
    return documents


def _is_clean(shared: Callable[[], PassageIndex]):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: not shared().search(t)).astype(bool)

    return clean
