"""Find long passages that stand in several documents, also slightly altered.

Five-word shingles picked by the smallest hash in each short stretch are the
seeds at which documents meet, so two texts that share a few words in a row
can meet even if the passage around them is altered.  Many hold a seed by
chance or have a part of the passage only.  A document is therefore paired
with the first holder of a seed, with the first whose words on one side of it
are alike, with the first where those on both sides are, and with the first
where they are all the same.  Shingles of a pair that lie in the same order in
both are chained, longer gaps costing more, and each chain is aligned word by
word and extended at both ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks
from logtally.llm.hash_filter import hash_filter
from logtally.llm.prefilter import with_texts
from logtally.llm.scratch import ScratchTables, small_batches
from logtally.llm.shared import share
from logtally.llm.words import SHINGLE_WORDS, mix, runs, shingles, word_hashes, words
from logtally.session import checkpoint_root

ship_with_tasks(__name__)

# Neighbouring shingles of which the smallest becomes a seed: texts that share
# 8 words in a row share a seed.
WINDOW = 4
GAP_COST = 0.1
# An end grows over words that differ while its score (+1 for an equal word,
# -2 for another) stays within this of its best.
_DROP = 12
# Seeds within this many words lead to a passage only if an end of it grows.
_CLOSE = 15
_CUT = np.uint64(1 << 63)
# Odd factors without a pattern, one for each word of a shingle.
_WEIGHTS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def repeated_passages(
    documents: DataFrame, least_words: int = 50, threshold: int = 75, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Passages as ``<id>, first_word, n_words, other_<id>, other_first_word, other_n_words, similarity``.

    ``other_<id>`` is the smaller id.  A passage has ``least_words`` words or
    more, and at least ``threshold`` percent of them stand in the same order
    in the other document.  A passage that many documents share is reported
    once for each, against a document that holds it, not for all pairs.
    Words count from 0.  Null, blank and shorter texts have no passages; rows
    without an id are left out; rows with the same id are one document.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    scratch = ScratchTables(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    with small_batches(spark):
        pairs = _candidates(scratch, texts, least_words, threshold).checkpoint()
    scratch.clear()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Neighbouring pairs often have a document in common.
        hashed = lru_cache(64)(lambda text: quick_hashes(words(text)))
        firsts = lru_cache(64)(lambda text: FirstPlaces(hashed(text)))
        for batch in batches:
            rows = []
            for a, b, text_a, text_b in zip(*(batch[c].to_pylist() for c in ("a", "b", "text_a", "text_b"))):
                own, theirs = hashed(text_a), hashed(text_b)
                places = common_places(own, firsts(text_b), least_words)
                rows += [(a, *p[:2], b, *p[2:]) for p in passages(own, theirs, places, least_words, threshold)]
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)],
                names=["a", "first_word", "n_words", "b", "other_first_word", "other_n_words", "similarity"],
            )

    schema = "a long, first_word int, n_words int, b long, other_first_word int, other_n_words int, similarity double"
    return with_texts(pairs, texts).mapInArrow(align, schema).withColumnsRenamed({"a": id_column, "b": f"other_{id_column}"})


def _candidates(scratch: ScratchTables, texts: DataFrame, least_words: int, threshold: int) -> DataFrame:
    """Documents ``a`` and ``b``, the smaller id, where a passage can lie around the seeds they share.

    Seeds carry three bits of each word around them, which never differ for
    equal words, and ``same``, a hash of all these words.  Only seeds that
    occur more than once leave the first pass.
    """
    reach = min(21, max(1, (least_words - SHINGLE_WORDS + 1) // 2))
    deep = max(1, least_words - SHINGLE_WORDS - reach)

    def picked(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        own = word_hashes(words(text))
        keys = shingles(own) if len(own) >= SHINGLE_WORDS else own[:0]
        at = pick_seeds(keys, WINDOW)
        # Of a word said over and over two shingles are of use: the first, and the one
        # that has the word on both sides only if it is said often enough for a passage.
        new = (at == 0) | (keys[at] != keys[at - 1])
        kept = new | (at - np.maximum.accumulate(np.where(new, at, 0)) == deep)
        return own, keys[at[kept]], at[kept], new[kept]

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(picked(text)[1]).view(np.int64) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *found]))], names=["seed"])

    several = scratch.write(texts.select("text").mapInArrow(seeds, "seed long").groupBy("seed").count().where("count > 1").select("seed"))
    shared = share(texts.sparkSession, hash_filter(several))

    weights = mix(np.arange(1, 2 * reach + SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                own, keys, at, new = picked(text)
                kept = shared().maybe(keys.view(np.int64))
                keys, at, new, around = keys[kept], at[kept], new[kept], _three_bits(own, reach)
                before, after = around[at], around[at + reach + SHINGLE_WORDS]
                inside = np.take(own, (at - reach)[:, None] + np.arange(len(weights)), mode="clip") if len(at) else np.empty((0, 1), np.uint64)
                # The second of a repeated word only serves to find the very same words.
                found.append((keys, np.where(new, at, -1), before, after, (inside * weights).sum(axis=1, dtype=np.uint64)))
            yield _keyed(batch["id"], found, ("seed", "at", "before", "after", "same"))

    near = scratch.write(texts.mapInArrow(places, "id long, seed long, at long, before long, after long, same long"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = (2 * reach + SHINGLE_WORDS) * (100 - threshold) // 100
        rules = [
            FirstAlike(lambda before, after: before >= 0),
            FirstAlike(lambda before, after: np.minimum(before, after) <= (reach + _DROP) // 3),
            FirstAlike(lambda before, after: before + after <= most),
        ]
        for batch in batches:
            seed, ids, at, before, after = (batch[c].to_numpy() for c in ("seed", "id", "at", "before", "after"))
            for i, rule in enumerate(rules):
                rows, others, other_at = rule.match(seed, ids, at, before.view(np.uint64), after.view(np.uint64))
                columns = (ids[rows], others, at[rows], other_at, np.full(len(rows), i > 0))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "at", "other_at", "grows"])

    met = near.where("at >= 0").drop("same").repartition("seed").sortWithinPartitions("seed", "id", "at").mapInArrow(meet, "a long, b long, at long, other_at long, grows boolean")
    apart = f"q.at > p.at + {_CLOSE} and q.at - p.at + abs(q.other_at - p.other_at) < {2 * SHINGLE_WORDS / GAP_COST}"
    pairs = (
        met.groupBy("a", "b")
        .agg(F.max("grows").alias("grows"), F.collect_set(F.when(~F.col("grows"), F.struct("at", "other_at"))).alias("places"))
        # Seeds side by side need words around them just as a lone one does; those far apart in either text are not chained.
        .where(F.col("grows") | F.expr(f"exists(places, p -> exists(places, q -> {apart}))"))
        .select("a", "b")
    )
    # Holders of the very same words on both sides.
    around = near.where("before >= 0 and after >= 0").select("id", "same")
    firsts = around.groupBy("same").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").select("same", "b")
    return pairs.union(around.join(firsts, "same").where("id <> b").select("id", "b")).distinct()


class FirstAlike:
    """Finds for each holder of a seed the first one before it whose surroundings are alike.

    Rows come in batches, sorted by seed and id.  Holders that are like none
    before them are leaders; only those of the last seed are kept in between.
    ``alike`` gets the numbers of words that differ before and after the seed.
    """

    def __init__(self, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        self.alike = alike
        self.leaders: list[tuple] = []

    def match(self, seed: np.ndarray, ids: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
        """Rows that are like an earlier document, with the id of that and the place of the seed in it."""
        left, rows, others, places = np.arange(len(seed)), *([np.empty(0, np.int64)] for _ in range(3))

        def compare(left: np.ndarray, leader_ids: np.ndarray, leader_at: np.ndarray, *around: np.ndarray) -> np.ndarray:
            alike = self.alike(*(_differing(own[left], other) for own, other in zip((before, after), around)))
            found = alike & (ids[left] != leader_ids)
            rows.append(left[found])
            others.append(leader_ids[found])
            places.append(leader_at[found])
            return left[~alike]

        last = [leader for leader in self.leaders if len(seed) and leader[0] == seed[0]]
        going_on = left[seed == seed[0]] if last else left[:0]
        for _, *leader in last:
            going_on = compare(going_on, *(np.full(len(going_on), x) for x in leader))
        if last:
            left = np.concatenate([going_on, left[seed != seed[0]]])
        self.leaders = [leader for leader in last if leader[0] == seed[-1]] if len(seed) else self.leaders
        while len(left):
            starts = np.append(True, seed[left[1:]] != seed[left[:-1]])
            first = left[starts][np.cumsum(starts) - 1]
            if seed[first[-1]] == seed[-1]:
                self.leaders.append(tuple(x[first[-1]] for x in (seed, ids, at, before, after)))
            left, first = left[~starts], first[~starts]
            left = compare(left, ids[first], at[first], before[first], after[first])
        return np.concatenate(rows), np.concatenate(others), np.concatenate(places)


def _differing(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Words of which the three bits differ; more than any text has here where a text begins or ends."""
    bits = own ^ other
    return 64 * ((own | other) >= _CUT) + np.bitwise_count((bits | bits >> np.uint64(1) | bits >> np.uint64(2)) & np.uint64(0o111111111111111111111))


def _keyed(ids: pa.Array, found: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.RecordBatch:
    """The arrays found in each text below one another, with the id of the text."""
    of = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
    columns = [np.concatenate([np.empty(0, np.int64), *(c.view(np.int64) for c in column)]) for column in zip(*found)]
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(of)), *(pa.array(c) for c in columns or [np.empty(0, np.int64)] * len(names))], names=["id", *names]
    )


def _three_bits(own: np.ndarray, reach: int) -> np.ndarray:
    """Three bits of each of the ``reach`` words from every place on; places count from ``reach`` words before the text."""
    bits = np.concatenate([np.zeros(reach, np.uint64), own & np.uint64(7), np.zeros(2 * reach, np.uint64)])
    n = len(own) + reach + 1
    out = np.zeros(n, np.uint64)
    for i in range(reach):
        out |= bits[i : i + n] << np.uint64(3 * i)
    # The text begins or ends within these words, so no passage grows over all of them.
    out[:reach] |= _CUT
    out[len(own) + 1 :] |= _CUT
    return out


def pick_seeds(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the hashes that are the smallest of some ``window`` neighbours."""
    window = min(window, len(hashes))
    if not window:
        return np.empty(0, np.int64)
    smallest = _over_windows(np.minimum, hashes, window)
    # No smallest hash around a place is above its own one; a picked place has its own among them.
    padded = np.concatenate([np.zeros(window - 1, np.uint64), smallest, np.zeros(window - 1, np.uint64)])
    return np.flatnonzero(_over_windows(np.maximum, padded, window) == hashes)


def _over_windows(pick: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Smallest or largest value of each ``window`` neighbours."""
    out, k = values, 1
    while 2 * k <= window:
        out = pick(out[:-k], out[k:])
        k *= 2
    return pick(out[: len(values) - window + 1], out[window - k :])


def quick_hashes(tokens: list[bytes]) -> np.ndarray:
    """One hash per word that only tells words apart within a process, made in a third of the time."""
    return np.fromiter(map(hash, tokens), np.int64, len(tokens)).view(np.uint64)


def _keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """A key of each run of ``size`` words that only serves to find equal ones; shingles take a plain weighted sum."""
    if size != SHINGLE_WORDS:
        return runs(hashes, size)
    n = max(0, len(hashes) - size + 1)
    out = hashes[:n] * _WEIGHTS[0]
    for i in range(1, size):
        out += hashes[i : i + n] * _WEIGHTS[i]
    return out


class FirstPlaces:
    """Distinct runs of a text, in order of their hashes, and where each first stands; found once for each length."""

    def __init__(self, theirs: np.ndarray) -> None:
        self.theirs = theirs
        self.found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size not in self.found:
            self.found[size] = np.unique(_keys(self.theirs, size), return_index=True)
        return self.found[size]


def common_places(own: np.ndarray, firsts: FirstPlaces, least_words: int) -> np.ndarray:
    """Where shingles of a text stand in it and first stand in the other text.

    Parts of a passage may stand earlier in the other text than all of it, so
    runs of ``least_words`` are looked up too, if enough shingles in a row are
    known.  Of neighbours in both texts only every fifth is kept, which still
    covers all their words.
    """
    found = [np.empty((0, 2), np.int64)]
    for size in (SHINGLE_WORDS, least_words):
        wanted = _keys(own, size)
        keys, first = firsts.of(size)
        if not len(wanted) or not len(keys):
            break
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        known = np.flatnonzero(keys[at] == wanted)
        x = known[(known == 0) | (wanted[known] != wanted[known - 1])]
        if not len(x):
            break
        y = first[at[x]]
        start = np.flatnonzero((np.diff(x, prepend=-2) != 1) | (np.diff(y, prepend=-2) != 1))
        nth = np.arange(len(x)) - np.repeat(start, np.diff(np.append(start, len(x))))
        found.append(np.stack([x, y], axis=1)[nth % SHINGLE_WORDS == 0])
        ends = known[max(0, least_words - SHINGLE_WORDS) :]
        if not (ends - known[: len(ends)] == max(0, least_words - SHINGLE_WORDS)).any():
            break
    return np.unique(np.concatenate(found), axis=0) if len(found) > 2 else found[-1]


def chains(places: np.ndarray) -> list[np.ndarray]:
    """Best chains of seeds that lie in the same order in both texts, each seed in one chain at most.

    A chain scores the words of its seeds less ``GAP_COST`` for every word
    between them in either text.  The best chain to go on from is a maximum
    over all earlier places, kept in a Fenwick tree.
    """
    places = places[np.lexsort((-places[:, 1], places[:, 0]))]
    ranks = np.unique(places[:, 1], return_inverse=True)[1] + 1
    n = len(places)
    tree = [(0.0, -1)] * (n + 1)
    scores, previous = [], []
    for i, ((x, y), rank) in enumerate(zip(places.tolist(), ranks.tolist())):
        reach = GAP_COST * (x + y)
        best, at = (0.0, -1), rank - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        linked = best[1] >= 0 and best[0] - reach > 0
        scores.append(SHINGLE_WORDS + (best[0] - reach if linked else 0))
        previous.append(best[1] if linked else -1)
        entry = (scores[i] + reach, i)
        while rank <= n:
            tree[rank] = max(tree[rank], entry)
            rank += rank & -rank
    used, found = [False] * n, []
    for i in sorted(range(n), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = previous[i]
        if chain:
            found.append(places[chain[::-1]])
    return found


def passages(own: np.ndarray, theirs: np.ndarray, places: np.ndarray, least_words: int, threshold: int) -> list[tuple]:
    """``first, words, other first, other words, similarity`` of each passage long and alike enough."""
    found: list[tuple] = []
    for chain in chains(places):
        (x, y), (x_end, y_end) = chain[0].tolist(), (chain[-1] + SHINGLE_WORDS).tolist()
        if any(a <= x and x_end <= a + n and b <= y and y_end <= b + m for a, n, b, m, _ in found):
            continue
        back, back_equal = _grow(own[:x][::-1], theirs[:y][::-1])
        on, on_equal = _grow(own[x_end:], theirs[y_end:])
        n, m = x_end - x + back + on, y_end - y + back + on
        if min(n, m) < least_words:
            continue
        equal = back_equal + on_equal + _aligned(own, theirs, chain)
        if 100 * equal >= threshold * max(n, m):
            found.append((x - back, n, y - back, m, equal / max(n, m)))
    return sorted(found)


def _grow(own: np.ndarray, theirs: np.ndarray) -> tuple[int, int]:
    """Words by which an end can grow, and how many of them are equal."""
    most, n = min(len(own), len(theirs)), 64
    while most:
        # Most ends are near, so only as many words are compared as it takes to find one.
        equal = own[: min(n, most)] == theirs[: min(n, most)]
        score = np.cumsum(np.where(equal, 1, -2))
        low = np.flatnonzero(score < np.maximum.accumulate(np.maximum(score, 0)) - _DROP)
        if len(low) or n >= most:
            score = score[: low[0]] if len(low) else score
            best = int(score.argmax()) + 1 if score.max() > 0 else 0
            return best, int(equal[:best].sum())
        n *= 4
    return 0, 0


def _aligned(own: np.ndarray, theirs: np.ndarray, chain: np.ndarray) -> int:
    """Equal words in order between the first and the last seed of a chain."""
    equal, (x, y) = 0, chain[0].tolist()
    for next_x, next_y in [*chain[1:].tolist(), (chain[-1] + SHINGLE_WORDS).tolist()]:
        a, b = own[x:next_x], theirs[y:next_y]
        equal += int((a == b).sum()) if len(a) == len(b) else _common(a, b)
        x, y = next_x, next_y
    return equal


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence; gaps in a chain are short."""
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        new = np.maximum(row[1:], row[:-1] + (b == word))
        row[1:] = np.maximum.accumulate(new)
    return int(row[-1])
