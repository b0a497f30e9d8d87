"""Near-duplicate documents: MinHash keys combined from two small collections.

Two documents are linked when at least ``threshold`` percent of the five-word
shingles that either has are shared.  Finding candidates with 100 tables of
six minhashes each would take 600 minhashes per document.  Here two
collections of ten keys (three minhashes each) are computed, 60 minhashes in
all, and every pair of one key from each collection is the key of one table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks
from logtally.llm.components import connected_components
from logtally.llm.prefilter import maybe_in, with_texts
from logtally.llm.scratch import ScratchTables, small_batches
from logtally.llm.words import mix, shingle_set
from logtally.session import checkpoint_root

ship_with_tasks(__name__)

# Keys in each of the two collections, and minhashes in a key.  A pair that is
# exactly 75% alike meets in some table with probability 0.99, one that is 80%
# alike with 0.998.
COLLECTION_KEYS = 10
KEY_HASHES = 3
# Minhashes, of 60, that two documents must share before their samples are
# compared across groups; one pair in 10,000 that is just 75% alike shares fewer.
LEAST_SHARED = 33
# A sample holds the lowest shingle hashes of a text: all of them if there are no
# more than this, and then it tells exactly whether two texts are alike enough.
SAMPLE_SIZE = 256
# Points by which larger texts may look less alike in their samples than they
# are: four standard deviations at 75%.
SAMPLE_SLACK = 11
_NO_END = 2**31 - 1
_ROWS = 4096


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: int = 75
) -> DataFrame:
    """One row per document: ``<id>, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the one document that stands for its group.  Documents with fewer than
    five words are one shingle; null, empty and blank texts have none and link
    with nothing.  An id that occurs on several rows is one document that
    links where any of its texts does, with the largest ``n_shingles``; rows
    without an id are left out.  Other columns are ignored.

    Documents with the same shingles are first folded into the smallest id,
    and each other one is compared with the smallest document that shares a
    key of a small collection.  Only where documents under one key are then
    still in different groups do the combined tables matter: there each
    document is compared with one of the lowest and of the highest group, and
    at last with every document of another group.  Samples of their shingles
    rule out most of these pairs, and whole texts confirm the rest.  A large
    group of copies so costs about one comparison per member.  Of two
    documents that are just 75% alike, about 1 pair in 100 meets in no table,
    at 80% 1 in 500; such a link is only missed if no others join the two.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    scratch = ScratchTables(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    schema = "id long, n long, same binary, left array<long>, right array<long>, marks array<int>"
    with small_batches(spark):
        sketches = scratch.write(texts.mapInArrow(_sketch, schema))
        groups = _groups(scratch, sketches, texts, threshold)

    component = F.coalesce("component", "id")
    sizes = sketches.groupBy("id").agg(F.max("n").alias("n_shingles")).checkpoint()
    scratch.clear()
    return sizes.join(groups, "id", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _groups(scratch: ScratchTables, sketches: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """``id, component`` of every document that is linked to a smaller one."""
    classes = sketches.where("n > 0").groupBy("same").agg(F.min("id").alias("first"))
    members = sketches.where("n > 0").join(classes, "same").select("id", "n", "first", "left", "right", "marks")
    copies = members.select(F.col("id").alias("a"), F.col("first").alias("b")).where("a <> b")
    singles = scratch.write(members.where("id = first").drop("first"))

    halves = singles.select("id", F.explode(F.concat("left", "right")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    pairs = halves.join(shared, "half").groupBy(F.col("id").alias("a")).agg(F.min("b").alias("b")).where("a <> b")
    groups = connected_components(copies.unionByName(_alike(scratch.write(pairs), texts, threshold)))
    samples = None
    for pairing in (_with_smallest, _across):
        apart = _apart(scratch, singles, groups)
        if apart.isEmpty():
            break
        if samples is None:
            # Groups only grow, so the second pass meets no document that the first did not.
            met = scratch.write(apart.select("id").distinct())
            near = maybe_in(texts, "id", met, met.count())
            samples = scratch.write(near.join(met, "id").mapInArrow(_sample, "id long, sample array<int>, end int"))
        links = _alike(scratch.write(pairing(apart, singles, samples, threshold)), texts, threshold).checkpoint()
        if not links.isEmpty():
            # What is grouped already is one link to the smallest of its group.
            groups = connected_components(links.unionByName(groups.toDF("a", "b")))
    return groups


def _apart(scratch: ScratchTables, singles: DataFrame, groups: DataFrame) -> DataFrame:
    """``key, id, n, component`` for each table in which a document meets another group.

    A key of one collection that only one group has can't lead to such a
    meeting, so those go before the two collections are combined.  Each step
    is stored, as one plan for all of them would fill the driver's memory.
    """
    known = singles.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))

    def meeting(rows: DataFrame, key: str) -> DataFrame:
        mixed = rows.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return scratch.write(rows.join(mixed.select(key), key))

    left = meeting(known.select("id", "n", "component", F.explode("left").alias("one")), "one")
    right = meeting(known.select("id", "component", F.explode("right").alias("other")), "other").drop("component")
    return meeting(left.join(right, "id").select("id", "n", "component", F.xxhash64("one", "other").alias("key")), "key")


def _with_smallest(apart: DataFrame, singles: DataFrame, samples: DataFrame, threshold: int) -> DataFrame:
    """Each document with one document of the lowest and of the highest group under its key."""
    ends = apart.groupBy("key").agg(
        F.min(F.struct("component", "id", "n")).alias("low"), F.max(F.struct("component", "id", "n")).alias("high")
    )
    met = apart.join(ends, "key").select("id", "n", "component", F.explode(F.array("low", "high")).alias("other"))
    pairs = (
        met.where("component <> other.component")
        .where(_sizes_allow(F.col("n"), F.col("other.n"), threshold))
        .select(F.least("id", "other.id").alias("b"), F.greatest("id", "other.id").alias("a"))
        .distinct()
    )
    one, other = samples.alias("one"), samples.alias("other")
    return (
        pairs.join(one, F.col("a") == F.col("one.id"))
        .join(other, (F.col("b") == F.col("other.id")) & _samples_allow(threshold))
        .select("a", "b")
    )


def _across(apart: DataFrame, singles: DataFrame, samples: DataFrame, threshold: int) -> DataFrame:
    """Every two documents that meet in a table and are in different groups, each pair once."""
    rows = apart.join(singles.select("id", "left", "right", "marks"), "id").join(samples, "id")
    one, other = rows.alias("one"), rows.alias("other")
    # Of all tables in which the two meet, the first one counts.
    common = [F.array_intersect(f"one.{side}", f"other.{side}")[0] for side in ("left", "right")]
    return one.join(
        other,
        (F.col("one.key") == F.col("other.key"))
        & (F.col("one.component") < F.col("other.component"))
        & _sizes_allow(F.col("one.n"), F.col("other.n"), threshold)
        & (F.xxhash64(*common) == F.col("one.key"))
        & (F.size(F.array_intersect("one.marks", "other.marks")) >= LEAST_SHARED)
        & _samples_allow(threshold),
    ).select(F.col("other.id").alias("a"), F.col("one.id").alias("b"))


def _sizes_allow(n, m, threshold: int):
    """Sets of these sizes can be alike enough at all."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * threshold


def _samples_allow(threshold: int):
    """The samples of ``one`` and ``other`` leave it open that their texts are alike enough.

    Up to the lower of the two ends both samples are complete, and the part of
    hashes they share there is an estimate for the whole sets.  One hash more is
    granted, as two shingles of a text may have the same short hash.
    """
    end = F.least("one.end", "other.end")
    within = sum(F.size(F.filter(f"{side}.sample", lambda x: x <= end)) for side in ("one", "other"))
    least = threshold - F.when(end < _NO_END, SAMPLE_SLACK).otherwise(0)
    # shared / (within - shared) >= least / 100, with the shared hashes counted once.
    return (F.size(F.array_intersect("one.sample", "other.sample")) + 1) * (100 + least) >= least * within


def _alike(pairs: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """The ``pairs``, a stored table, whose whole shingle sets reach the threshold."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, own = None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for a, b in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist()):
                if b != text:
                    text, own = b, shingle_set(b)
                other = own if a == b else shingle_set(a)
                both = len(np.intersect1d(other, own, assume_unique=True))
                either = len(other) + len(own) - both
                keep.append(both > 0 and 100 * both >= threshold * either)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_texts(pairs.select("a", "b"), texts, pairs.count()).select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest short hashes of each text's shingles, and up to where they are complete."""
    for batch in batches:
        samples, ends = [], []
        for text in batch["text"].to_pylist():
            lowest = np.unique(shingle_set(text).astype(np.uint32).view(np.int32))
            samples.append(lowest[:SAMPLE_SIZE])
            ends.append(int(lowest[SAMPLE_SIZE - 1]) if len(lowest) > SAMPLE_SIZE else _NO_END)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(samples, pa.list_(pa.int32())), pa.array(ends, pa.int32())], names=["id", "sample", "end"]
        )


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and the two key collections of each text's shingle set."""
    count = 2 * COLLECTION_KEYS * KEY_HASHES
    steps = mix(np.arange(1, count + 1, dtype=np.uint64))
    factors, terms = steps | np.uint64(1), mix(steps)
    collection = np.arange(2 * COLLECTION_KEYS, dtype=np.uint64)
    for batch in batches:
        sizes, digests, left, right, marks = [], [], [], [], []
        for text in batch["text"].to_pylist():
            found = shingle_set(text)
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            if not len(found):
                left.append([])
                right.append([])
                marks.append([])
                continue
            lowest = np.full(count, np.iinfo(np.uint64).max, np.uint64)
            for at in range(0, len(found), _ROWS):
                lowest = np.minimum(lowest, (found[at : at + _ROWS, None] * factors + terms).min(axis=0))
            keys = collection
            for part in lowest.reshape(-1, KEY_HASHES).T:
                keys = mix(keys + part)
            keys = keys.view(np.int64)
            left.append(keys[:COLLECTION_KEYS])
            right.append(keys[COLLECTION_KEYS:])
            marks.append(mix(lowest + steps).astype(np.uint32).view(np.int32))
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(left, longs), pa.array(right, longs), pa.array(marks, pa.list_(pa.int32())),
            ],
            names=["id", "n", "same", "left", "right", "marks"],
        )
