"""Usage segments: k-means over per-subscriber traffic volumes.

Volumes span many orders of magnitude, so each subscriber is placed at
``(log1p(up), log1p(down))`` (negative corrections count as zero).  Spark ML's
distributed k-means (k-means|| start, Lloyd iterations) runs until no centre
moves more than ``tol`` or ``max_iter`` is reached.  Segments are numbered
from the lightest centre to the heaviest so that labels are stable between
runs.
"""

from __future__ import annotations

from itertools import chain

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import checkpoint_root


def usage_segments(totals: DataFrame, k: int = 4, max_iter: int = 50, tol: float = 1e-4, seed: int = 7, key: str = "msisdn") -> DataFrame:
    """Add ``segment`` (0 = lightest usage) to per-subscriber totals ``(msisdn, up, down, ...)``."""
    # Computed once: the model and the labels both need them.
    checkpoint_root(totals.sparkSession)
    totals = totals.checkpoint()
    feats = totals.withColumn("_lu", F.log1p(F.greatest(F.col("up"), F.lit(0)).cast("double"))).withColumn(
        "_ld", F.log1p(F.greatest(F.col("down"), F.lit(0)).cast("double"))
    )
    vec = VectorAssembler(inputCols=["_lu", "_ld"], outputCol="_features").transform(feats)
    model = KMeans(
        k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="_features", predictionCol="_cluster"
    ).fit(vec)
    centres = model.clusterCenters()
    order = sorted(range(len(centres)), key=lambda i: float(centres[i].sum()))
    relabel = F.create_map(*chain.from_iterable((F.lit(old), F.lit(new)) for new, old in enumerate(order)))
    out = model.transform(vec).withColumn("segment", relabel[F.col("_cluster")].cast("int"))
    return out.drop("_lu", "_ld", "_features", "_cluster")
