"""Queries over the text corpus (``corpus_lines``: src_file, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import phrases, sketches
from logtally.operators import text as T
from logtally.session import scratch_path
from logtally.sinks import text as sinks
from logtally.sources.tables import read_table

# Words of a line in DuckDB terms, for checking the Spark queries against DuckDB.
_WORDS_SQL = "unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+'))"
_SPACE_TOKENS_SQL = (
    "unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END)"
)

TOKENIZE_SQL = f"SELECT src_file, line_no, {_WORDS_SQL} AS word FROM corpus_lines WHERE line IS NOT NULL"
TOKENIZE_SPACE_SQL = f"SELECT src_file, line_no, {_SPACE_TOKENS_SQL} AS word FROM corpus_lines WHERE line IS NOT NULL"
WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM (SELECT {_WORDS_SQL} AS word FROM corpus_lines) GROUP BY word"
WORD_COUNT_SPACE_SQL = (
    f"SELECT word, count(*) AS n FROM (SELECT {_SPACE_TOKENS_SQL} AS word FROM corpus_lines WHERE line IS NOT NULL) GROUP BY word"
)
# The delivered files hold exactly the counts.
WORD_COUNT_REPORT_SQL = WORD_COUNT_SQL
WORD_COUNT_SHARDED_SQL = WORD_COUNT_SQL
WORD_COUNT_SPACE_REPORT_SQL = WORD_COUNT_SPACE_SQL
WORD_TOP_K_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n "
    f"FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100"
)
WORD_FILE_FREQUENCY_SQL = (
    "SELECT word, count(DISTINCT src_file) AS files, count(*) AS n "
    f"FROM (SELECT src_file, {_WORDS_SQL} AS word FROM corpus_lines) GROUP BY word"
)
WORD_INVERTED_INDEX_SQL = (
    "SELECT word, list_sort(list(DISTINCT src_file)) AS files "
    f"FROM (SELECT src_file, {_WORDS_SQL} AS word FROM corpus_lines) GROUP BY word"
)
TEXT_FILE_STATS_SQL = """
SELECT src_file,
       count(*) AS lines,
       count(*) FILTER (WHERE line IS NULL OR len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) = 0) AS blank_lines,
       coalesce(sum(len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+'))), 0)::BIGINT AS words,
       coalesce(sum(length(line)), 0)::BIGINT AS chars
FROM corpus_lines GROUP BY src_file
"""
REPEATED_LINE_REPORT_SQL = """
SELECT line, count(*) AS n, count(DISTINCT src_file) AS files
FROM corpus_lines
WHERE line IS NOT NULL AND rtrim(line, ' ') <> ''
GROUP BY line HAVING count(*) >= 2
"""
PHRASE_SEARCH_SQL = """
WITH lines AS (SELECT src_file, line_no, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS words FROM corpus_lines WHERE line IS NOT NULL),
words AS (SELECT src_file, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM lines),
places AS (
  SELECT src_file, line_no, row_number() OVER w AS position, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
  FROM words WINDOW w AS (PARTITION BY src_file ORDER BY line_no, i)
)
SELECT phrase, src_file, count(*) AS n, min(line_no) AS first_line
FROM places WHERE phrase IN (SELECT phrase FROM places WHERE position = 1) GROUP BY phrase, src_file
"""
APPROX_DISTINCT_WORDS_EXACT_SQL = f"SELECT count(DISTINCT word)::DOUBLE AS words FROM (SELECT {_WORDS_SQL} AS word FROM corpus_lines)"


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence of the corpus with its file and line number."""
    return T.tokenize(_corpus(spark, folder))


def tokenize_space(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-cut token of the corpus with its file and line number."""
    return T.tokenize_space(_corpus(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word of the corpus."""
    return T.word_count(_corpus(spark, folder))


def word_count_space(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every space-cut token of the corpus."""
    return T.word_count_space(_corpus(spark, folder))


def _report(spark: SparkSession, counts: DataFrame, name: str, key: str, num_shards: int = 1) -> DataFrame:
    out = scratch_path(spark, name)
    sinks.write_sharded(counts, out, key, ["n"], num_shards=num_shards, mode="error")
    back = sinks.read_records(spark, out, ["n"])
    return back.select(F.col("key").alias(key), F.col("n").cast("bigint").alias("n"))


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts delivered as one ``word TAB n`` file sorted by word; returns the file's rows."""
    return _report(spark, T.word_count(_corpus(spark, folder)), "word_count_report", "word")


def word_count_space_report(spark: SparkSession, folder: str) -> DataFrame:
    """Space-token counts delivered as one ``token TAB n`` file sorted by token."""
    return _report(spark, T.word_count_space(_corpus(spark, folder)), "word_count_space_report", "word")


def word_count_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written as four key-sorted shards, each word in exactly one shard."""
    return _report(spark, T.word_count(_corpus(spark, folder)), "word_count_sharded", "word", num_shards=4)


def word_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent words, ranked."""
    return T.top_words(T.word_count(_corpus(spark, folder)), 100)


def word_file_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: in how many corpus files it occurs and its total occurrences."""
    return T.word_file_frequency(_corpus(spark, folder))


FILE_KEYWORDS_SQL = f"""
WITH counts AS (
  SELECT src_file, word, count(*) AS n FROM (SELECT src_file, {_WORDS_SQL} AS word FROM corpus_lines) GROUP BY 1, 2
), spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word)
, total AS (SELECT count(DISTINCT src_file) AS n FROM counts)
, scored AS (
  SELECT c.src_file, c.word, c.n, s.files, round(c.n * ln(t.n / s.files), 6) AS score
  FROM counts c JOIN spread s USING (word), total t WHERE s.files < t.n
)
SELECT src_file, row_number() OVER (PARTITION BY src_file ORDER BY score DESC, word)::INTEGER AS rank, word, n, files, score
FROM scored QUALIFY rank <= 10
"""


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus file the ten words that best tell it apart from the others."""
    return T.file_keywords(_corpus(spark, folder))


def word_inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: the sorted files containing it."""
    return T.inverted_index(_corpus(spark, folder))


def text_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus file: lines, blank lines, words and characters."""
    return T.text_file_stats(_corpus(spark, folder))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines occurring more than once, with occurrences and files."""
    return T.repeated_lines(_corpus(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++, about 1% standard error)."""
    return sketches.approx_distinct(T.tokenize(_corpus(spark, folder), keep=()), "word", "words")


def approx_word_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding at least 0.1% of all occurrences, counted to within 0.01% of the total."""
    return sketches.heavy_hitters(T.tokenize(_corpus(spark, folder), keep=()), "word", threshold=0.001, slack=0.0001)


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that open the corpus files (three words each): which files contain them, how often and on which line first."""
    path = scratch_path(spark, "phrase_search")
    phrases.write_phrase_index(_corpus(spark, folder), path)
    index = spark.read.parquet(path)
    openings = index.where("position = 0 and third is not null").select(F.concat_ws(" ", *phrases.WORDS).alias("phrase"))
    return phrases.find_phrases(index, openings)
