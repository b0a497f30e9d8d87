"""Link embedding vectors with a high cosine, found through spherical caps.

A vector is turned and cut into blocks, and each block has a small random
code of unit vectors.  A filter direction is one code vector from every block,
so a few short codes stand for a great many directions.  Each vector is listed
under all directions whose cap it lies in, which the block products give
without trying every combination: those whose product with it is nearly that
of its best one.  Close vectors lie in several caps together; each common cap
is a place to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks
from logtally.llm.components import connected_components
from logtally.session import checkpoint_root

ship_with_tasks(__name__)

# Turns, blocks of a turned vector and code vectors of a block: 4 * 256 ** 2 directions.
TURNS = 4
BLOCKS = 2
CODE = 256
# Share of the best product from which on a vector lies in a cap.  About 30
# caps hold a vector; two with cosine 0.93 had at least 2 in common, mostly 10,
# in each of 3,000 random trials.
CAP = 0.92
# Vectors of one cap that are compared at once, and rows in a task's group.
TILE = 1024
_GROUP_ROWS = 20_000


def similar_vectors(
    vectors: DataFrame,
    least: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """One row per vector: ``<id>, n_links, component_id, kept``.

    Vectors with equal labels and a cosine of ``least`` or more are linked;
    ``n_links`` counts the others linked directly, ``component_id`` is the
    smallest id reachable and ``kept`` marks it.  Vectors that are null, empty,
    zero or hold a null or non-finite component, and those without a label,
    link with nothing; vectors of different lengths aren't compared.  Rows
    without an id are left out, and a repeated id counts as one vector for
    each of its rows, except that it never links with itself.

    Equal vectors are folded into one first, which counts for all of them.
    The members of a crowded cap are dealt into tiles that are compared two at
    a time, so no task holds a whole group.  A link is counted in the first
    cap that both ends share.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("v"),
        F.col(label_column).alias("label"),
    ).where("id is not null")
    usable = F.expr(
        "label is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(double(x)) < double('infinity')) and exists(v, x -> x <> 0)"
    )
    good = rows.where(F.coalesce(usable, F.lit(False)))
    same = good.groupBy("label", "v").agg(F.min("id").alias("first"), F.countDistinct("id").alias("copies")).checkpoint()
    # The smallest id can stand for several vectors, so a class has a number of its own.
    classes = same.select(F.monotonically_increasing_id().alias("class"), "label", "v", "first", "copies").checkpoint()

    kind = classes.schema["v"].dataType.simpleString()
    listed = classes.mapInArrow(_list_caps, f"class long, label string, v {kind}, copies long, caps array<int>, cap int").checkpoint()
    crowds = listed.groupBy("label", "cap").agg(F.count("*").alias("n")).where("n > 1")
    tiles = crowds.select("label", "cap", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    placed = listed.join(tiles, ["label", "cap"]).withColumn("tile", F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int"))
    # A tile meets itself and every other tile of its cap.
    dealt = placed.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).select(
        F.xxhash64("label", "cap", F.least("tile", "other"), F.greatest("tile", "other")).alias("meeting"),
        "cap", "tile", "class", "v", "copies", "caps",
    )
    # Several meetings share a group, as most are small.
    groups = 1 + listed.count() // _GROUP_ROWS

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return _links_in(group, least)

    met = (
        dealt.groupBy(F.pmod("meeting", F.lit(groups)).alias("group"))
        .applyInPandas(compare, "class long, n long, near long")
        .checkpoint()
    )
    counts = met.groupBy("class").agg(F.sum("n").alias("n"))
    first = classes.select("class", "first")
    ends = met.where("near <> class").select("class", "near").distinct()
    links = (
        ends.join(first, "class")
        .join(first.select(F.col("class").alias("near"), F.col("first").alias("near_first")), "near")
        .select(F.col("first").alias("a"), F.col("near_first").alias("b"))
    )
    members = good.join(classes, ["label", "v"]).select("id", "class", "first", "copies").checkpoint()
    groups = connected_components(links.unionByName(members.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    linked = members.join(counts, "class", "left").groupBy("id").agg(
        F.sum(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.coalesce("component", "id")
    return (
        rows.select("id").distinct()
        .join(linked, "id", "left")
        .join(groups, "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
    )


def caps_of(vectors: np.ndarray) -> list[np.ndarray]:
    """Numbers of the caps in which each unit vector lies, ascending; never none."""
    size = vectors.shape[1]
    blocks = min(BLOCKS, size)
    found: list[list[np.ndarray]] = [[] for _ in vectors]
    for turn in range(TURNS):
        rng = np.random.default_rng(turn)
        turned = vectors @ np.linalg.qr(rng.standard_normal((size, size)))[0]
        products = []
        for part in np.array_split(turned, blocks, axis=1):
            # Few dimensions have room for few directions.
            code = rng.standard_normal((min(CODE, 4 ** part.shape[1]), part.shape[1]))
            products.append(part @ (code / np.linalg.norm(code, axis=1)[:, None]).T)
        best = np.array([p.max(axis=1) for p in products])
        for caps, *each, tops in zip(found, *products, best.T):
            numbers, sums = np.full(1, turn, np.int64), np.zeros(1)
            for at, own in enumerate(each):
                # Only what the best of the remaining blocks can lift over the bound goes on.
                total = sums[:, None] + own
                row, column = np.nonzero(total + tops[at + 1 :].sum() >= CAP * tops.sum())
                numbers, sums = numbers[row] * CODE + column, total[row, column]
            caps.append(numbers)
    return [np.sort(np.concatenate(caps)).astype(np.int32) for caps in found]


def _units(lists: list) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    units = np.array(lists, np.float64)
    units /= np.abs(units).max(axis=1)[:, None]  # so that squares neither vanish nor overflow
    return units / np.linalg.norm(units, axis=1)[:, None]


def _list_caps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector once for every cap in which it lies."""
    for batch in batches:
        lists = batch["v"].to_pylist()
        for size in sorted({len(v) for v in lists}):
            rows = np.array([i for i, v in enumerate(lists) if len(v) == size])
            caps = caps_of(_units([lists[i] for i in rows]))
            at = np.repeat(np.arange(len(rows)), [len(c) for c in caps])
            own = batch.take(pa.array(rows[at]))
            yield pa.RecordBatch.from_arrays(
                [
                    own["class"],
                    pa.array([f"{x}/{size}" for x in own["label"].to_pylist()]),
                    own["v"],
                    own["copies"],
                    pa.array(caps, pa.list_(pa.int32())).take(pa.array(at)),
                    pa.array(np.concatenate(caps), pa.int32()),
                ],
                names=["class", "label", "v", "copies", "caps", "cap"],
            )


def _links_in(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within each meeting: per vector how many others it links, and one vector that it hangs together with."""
    found = [pd.DataFrame({"class": [], "n": [], "near": []}, dtype="int64")]
    group = group.sort_values(["meeting", "class"], ignore_index=True)
    meeting, classes, tiles = (group[c].to_numpy() for c in ("meeting", "class", "tile"))
    edges = np.flatnonzero(np.diff(meeting, prepend=meeting[0] - 1, append=meeting[-1] + 1))
    for size in {len(v) for v in group["v"]}:
        same = np.array([len(v) == size for v in group["v"]])
        units = np.zeros((len(group), size))
        units[same] = _units(list(group["v"][same]))
        for start, end in zip(edges, edges[1:]):
            if end - start < 2 or not same[start]:
                continue
            own = slice(start, end)
            close = units[own] @ units[own].T >= least
            np.fill_diagonal(close, False)
            if tiles[own].min() != tiles[own].max():  # two tiles: only what crosses them is new here
                close &= tiles[own][:, None] != tiles[own]
            if close.any():
                found.append(_linked(close, classes[own], group.iloc[own]))
    return pd.concat(found)


def _linked(close: np.ndarray, classes: np.ndarray, met: pd.DataFrame) -> pd.DataFrame:
    # A pair counts in the first cap that both share, so not where they share an earlier one.
    earlier = [caps[caps < met["cap"].iat[0]] for caps in met["caps"]]
    known, at = np.unique(np.concatenate(earlier), return_inverse=True)
    lies_in = np.zeros((len(classes), len(known)), np.float32)
    lies_in[np.repeat(np.arange(len(classes)), [len(caps) for caps in earlier]), at] = 1
    counted = close & (lies_in @ lies_in.T == 0)
    lowest = np.arange(len(classes))
    while True:  # the first vector that each one reaches within the meeting
        reached = np.minimum(lowest, np.where(close, lowest, len(classes)).min(axis=1))
        if (reached == lowest).all():
            break
        lowest = reached
    return pd.DataFrame({"class": classes, "n": counted @ met["copies"].to_numpy(), "near": classes[lowest]})
