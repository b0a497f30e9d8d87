"""Named corpus queries over a folder of Parquet tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.collocations import collocations
from logtally.llm.contamination import benchmark_passages
from logtally.llm.language_model import score_texts
from logtally.llm.license_notices import find_notices
from logtally.llm.main_text import extract_main_text
from logtally.llm.near_duplicates import near_duplicates
from logtally.llm.pieces import decode_ids, encode_texts, share_pieces
from logtally.llm.pseudonyms import pseudonymised, session_key
from logtally.llm.quality import score_quality
from logtally.llm.repeated_passages import repeated_passages
from logtally.llm.sharding import shard_by_bytes
from logtally.llm.similar_vectors import similar_vectors
from logtally.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _fold(column: str, folds: int):
    """Fold of a row by the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string")) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    return score_quality(documents, labels, held_out=_fold("doc_id", 4) == 2)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding vector the number of vectors with a cosine of 0.93 or more, and its group of them."""
    return similar_vectors(read_table(spark, folder, "embeddings"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a word-pair model learnt from four fifths of them."""
    return score_texts(read_table(spark, folder, "documents"), learn=_fold("doc_id", 5) != 1)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with where they stand and how alike they are."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its shingle count, its group of near copies and whether it stands for the group."""
    return near_duplicates(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of its SentencePiece ids, and digests of the ids and of the text decoded from them."""
    pieces = share_pieces(spark, piece_model())
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), pieces).drop("text")
    return decode_ids(encoded, pieces).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values of each kind there were."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    made = documents.select("doc_id", pseudonymised(F.col("text"), session_key(spark)).alias("made"))
    return made.select("doc_id", "made.text", "made.replaced")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of equal bytes, with size and checksum of the text that arrived there."""
    sharded = shard_by_bytes(read_table(spark, folder, "documents"), carry=("text", "lang", "source", "n_chars"))
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return repeated_passages(read_table(spark, folder, "documents"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the licenses it names: by set phrases alone, and with the notices found in it.

    ``score`` is the largest share of a notice's words that stands in one
    block of the document, 1 for a set phrase and 0 where nothing was found.
    """
    found = find_notices(read_table(spark, folder, "documents"))
    first_words, phrases = F.col("places.first_word"), F.col("places.label")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(first_words).alias("first_word"),
        F.array_max(first_words).alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.concat(phrases, F.col("notices.label"))).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max("notices.contained"), F.lit(0.0))).alias("score"),
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language the 2,000 phrases of two to four words that hold together most, of those that occur 30 times or more."""
    return collocations(read_table(spark, folder, "documents"))
