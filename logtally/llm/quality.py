"""Text quality by a sparse ensemble of rules over text statistics.

A random forest is grown on statistics of the labelled texts.  Every path
from a root to a node is a rule: a conjunction of bounds on statistics.  A
lasso-penalised logistic regression then weighs the rules and drops most of
them, and the remaining ones are compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import reduce
from operator import add, and_, eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally._shipping import ship_with_tasks
from logtally.llm.prefilter import maybe_in
from logtally.session import checkpoint_root

ship_with_tasks(__name__)

# Statistics of a text, each between 0 and 1 or a small count or length.
STATISTICS = (
    "word_length",  # mean bytes in a word
    "line_words",  # mean words in a line
    "distinct_words",  # distinct words per word
    "repeated_words",  # words equal to the one before, per word
    "commonest_word",  # share of the commonest word
    "upper_case",  # upper-case among ASCII letters
    "digits",  # digits per byte
    "stops",  # full stops and commas per word
    "marks",  # other ASCII punctuation per word
    "log_words",  # logarithm of the number of words
)
TREES = 20
TREE_DEPTH = 3
LASSO = 0.002
# Score from which a text counts as good.
ACCEPTED = 0.7

# Bounds on statistics: index -> (above, at most).
Rule = tuple[tuple[int, float, float], ...]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    """``STATISTICS`` of each text, in that order; zero for null, empty and blank texts."""
    return texts.map(_statistics)


def _statistics(text: str | None) -> list[float]:
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, seen = len(words), Counter(words)
    of = np.bincount(np.frombuffer(data, np.uint8), minlength=128)
    upper, lower, digits = of[65:91].sum(), of[97:123].sum(), of[48:58].sum()
    stops = of[44] + of[46]
    marks = of[33:48].sum() + of[58:65].sum() + of[91:97].sum() + of[123:127].sum() - stops
    return [
        sum(map(len, words)) / n,
        n / (1 + data.strip().count(b"\n")),
        len(seen) / n,
        sum(map(eq, words, words[1:])) / n,
        max(seen.values()) / n,
        float(upper / max(1, upper + lower)),
        float(digits / len(data)),
        float(stops / n),
        float(marks / n),
        float(np.log(n)),
    ]


def fit_quality(labelled: DataFrame, seed: int = 7) -> Callable[[Column], Column]:
    """The score as a function of a statistics column, learnt from ``stats`` and a 0/1 ``label``.

    Rows with another label or none teach nothing.  Where only one label
    occurs the score is that label; without any labelled row it is 0.5.
    """
    rows = labelled.where("label in (0, 1)").select(F.col("label").cast("double").alias("label"), "stats")
    labels = [r.label for r in rows.select("label").distinct().collect()]
    if len(labels) < 2:
        return lambda _: F.lit(labels[0] if labels else 0.5)
    columns = rows.select("label", *(F.col("stats")[i].alias(s) for i, s in enumerate(STATISTICS)))
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(columns)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, featureSubsetStrategy="onethird", seed=seed).fit(features)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        share = float(rows.agg(F.avg("label")).first()[0])
        return lambda _: F.lit(share)
    fires = rows.select("label", *(rule_column(r, F.col("stats")).cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    inputs = VectorAssembler(inputCols=fires.columns[1:], outputCol="features").transform(fires)
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60).fit(inputs)
    weighed = [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w]

    def score(stats: Column) -> Column:
        terms = (rule_column(r, stats).cast("double") * w for r, w in weighed)
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(float(lasso.intercept)))))

    return score


def tree_rules(forest: str) -> list[Rule]:
    """Distinct rules of a printed forest: the bounds on the way to each node below a root."""
    rules, path = {}, []
    for depth, index, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", forest, re.M):
        path = [(d, *rest) for d, *rest in path if d < len(depth)] + [(len(depth), int(index), sign, float(value))]
        bounds: dict[int, tuple[float, float]] = {}
        for _, i, s, v in path:
            low, high = bounds.get(i, (-np.inf, np.inf))
            bounds[i] = (low, min(high, v)) if s == "<=" else (max(low, v), high)
        rules[tuple((i, *b) for i, b in sorted(bounds.items()))] = None
    return list(rules)


def rule_column(rule: Rule, stats: Column) -> Column:
    """Whether the statistics are within all bounds of the rule."""
    tests = [stats[i] > low for i, low, _ in rule if low > -np.inf]
    tests += [stats[i] <= high for i, _, high in rule if high < np.inf]
    return reduce(and_, tests)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    held_out: Column | None = None,
) -> DataFrame:
    """``<id>, held_out, score, predicted`` for every row of ``documents``.

    ``score`` (0 to 1) rises with the likelihood of label 1, and ``predicted``
    is 1 from ``ACCEPTED`` on.  Only the text is judged: ids, languages and sources are
    no inputs.  Rows for which ``held_out`` holds teach the model nothing.
    Null and empty texts are scored like any other; rows without an id get a
    score but never teach, and a repeated id is scored row by row.
    """
    checkpoint_root(documents.sparkSession)
    fold = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    stats = documents.select(
        F.col(id_column), fold.alias("held_out"), text_statistics(F.col(text_column)).alias("stats")
    ).checkpoint()
    score = fit_quality(_labelled(stats.where("not held_out"), labels, id_column, label_column))
    return stats.select(id_column, "held_out", score(F.col("stats")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int")
    )


def keep_accepted(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that a model of their own labels (``doc_id, quality``) accepts, unchanged."""
    checkpoint_root(documents.sparkSession)
    stats = text_statistics(F.col("text"))
    taught = maybe_in(documents.select("doc_id", "text"), "doc_id", labels.select("doc_id"), labels.count())
    score = fit_quality(_labelled(taught.select("doc_id", stats.alias("stats")), labels, "doc_id", "quality"))
    measured = documents.withColumn("text statistics", stats)
    return measured.where(score(F.col("text statistics")) >= ACCEPTED).select(*documents.columns)


def _labelled(stats: DataFrame, labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    known = labels.select(F.col(id_column), F.col(label_column).alias("label")).where("label in (0, 1)")
    return stats.join(known, id_column).select("stats", "label").checkpoint()
