"""Prepare a document table for training: filter, de-duplicate, clean and encode it.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``.
Each stage takes ``(spark, docs, folder)`` and works on what the one before
it kept; its result is written to the session's shared folder and read again,
so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.contamination import drop_contaminated
from logtally.llm.near_duplicates import near_duplicates
from logtally.llm.pieces import decode_ids, encode_texts, share_pieces
from logtally.llm.pseudonyms import pseudonymise, session_key
from logtally.llm.quality import keep_accepted
from logtally.llm.queries import piece_model
from logtally.session import scratch_path
from logtally.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Bytes of rows that a Python worker gets at once.  Workers and executors keep
# the memory of their largest batch, and long texts would make that very large.
BATCH_BYTES = 2 << 20


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with small batches set for the session, as its result is computed only after it returns."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, folder)

    return run_stage


@in_small_batches
def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learnt from ``labels`` accepts."""
    return keep_accepted(docs, read_table(spark, folder, "labels"))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; documents without an id stay."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no item of ``benchmark`` stands."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


@in_small_batches
def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms of the same format."""
    hidden = pseudonymise(docs, session_key(spark))
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Per document its SentencePiece ids and the text they decode to."""
    pieces = share_pieces(spark, piece_model())
    encoded = encode_texts(docs.select("doc_id", "text"), pieces).drop("text")
    return decode_ids(encoded, pieces).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
