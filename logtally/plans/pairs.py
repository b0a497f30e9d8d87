"""Queries over integer pairs (``number_pairs``: src_file, line_no, line ``K V [extra]``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import pairs as P
from logtally.operators import records as R
from logtally.session import scratch_path
from logtally.sinks import tables
from logtally.sources.tables import read_table

# Valid pairs in DuckDB terms, for checking the Spark queries against DuckDB.
VALID_PAIRS_CTE = """
WITH parsed AS (
  SELECT src_file, line_no, string_split(line, ' ') AS f FROM number_pairs
), typed AS (
  SELECT src_file, line_no,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS k,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS v
  FROM parsed WHERE len(f) >= 2
), valid AS (
  SELECT * FROM typed WHERE k IS NOT NULL AND v IS NOT NULL
)
"""
PAIR_INGEST_TYPED_SQL = VALID_PAIRS_CTE + "SELECT DISTINCT src_file, line_no, k, v FROM valid"
PAIR_SORT_VALID_SQL = VALID_PAIRS_CTE + """
SELECT row_number() OVER (ORDER BY k DESC, v ASC) AS pos, k, v FROM (SELECT DISTINCT k, v FROM valid)
"""
PAIR_SORT_REPORT_SQL = PAIR_SORT_VALID_SQL.replace("number_pairs", "pairs_checked")
PAIR_SORT_PARTITIONED_SQL = PAIR_SORT_VALID_SQL
SORT_PAIRS_ASCENDING_SQL = VALID_PAIRS_CTE + """
SELECT row_number() OVER (ORDER BY k ASC, v ASC) AS pos, k, v FROM (SELECT DISTINCT k, v FROM valid)
"""
DISTINCT_PAIRS_SQL = VALID_PAIRS_CTE + "SELECT DISTINCT k, v FROM valid"
PAIR_KEY_SUMMARY_SQL = VALID_PAIRS_CTE + """
SELECT k, count(*) AS lines, count(DISTINCT v) AS distinct_v, min(v) AS min_v, max(v) AS max_v FROM valid GROUP BY k
"""
PAIR_VALUE_GROUPS_SQL = VALID_PAIRS_CTE + "SELECT k, list_sort(list(DISTINCT v)) AS vs FROM valid GROUP BY k"
PAIR_DUPLICATE_REPORT_SQL = VALID_PAIRS_CTE + "SELECT k, v, count(*) AS n FROM valid GROUP BY k, v HAVING count(*) >= 2"


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "number_pairs")


def valid_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pairs of the valid lines, every row kept."""
    return R.valid_only(R.parse_pairs(_pairs(spark, folder)))


def pair_ingest_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed pair table, one row per landed line; malformed lines go to a quarantine table."""
    parsed = R.parse_pairs(_pairs(spark, folder))
    narrow = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    out = scratch_path(spark, "pair_ingest_typed")
    cols = ["src_file", "line_no", "k", "v"]
    tables.write_typed_and_quarantine(R.dedupe_lines(narrow), out, cols)
    return tables.read_typed(spark, out, cols)


def pair_sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pairs written as one ``k TAB v`` file, k descending then v ascending; fails on a malformed line."""
    strict = R.strict_pair_records(read_table(spark, folder, "pairs_checked"))
    out = scratch_path(spark, "pair_sort_report")
    return P.write_sorted_pairs(spark, strict, out, num_files=1, mode="overwrite")


def pair_sort_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid pairs written as one ordered output (range-split files), k descending, v ascending."""
    out = scratch_path(spark, "pair_sort_valid")
    return P.write_sorted_pairs(spark, valid_pairs(spark, folder), out)


def pair_sort_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid pairs written as eight range-split, individually ordered files."""
    out = scratch_path(spark, "pair_sort_partitioned")
    return P.write_sorted_pairs(spark, valid_pairs(spark, folder), out, num_files=8)


def sort_pairs_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid pairs in the alternative order: both numbers ascending."""
    out = scratch_path(spark, "sort_pairs_ascending")
    return P.write_sorted_pairs(spark, valid_pairs(spark, folder), out, ascending=(True, True))


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid pairs, unordered."""
    return P.distinct_pairs(valid_pairs(spark, folder))


def pair_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per first number: lines, distinct second numbers, their minimum and maximum."""
    return P.key_summary(valid_pairs(spark, folder))


def pair_value_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per first number: its distinct second numbers, ascending."""
    return P.value_groups(valid_pairs(spark, folder))


def pair_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs occurring on more than one line, with their count."""
    return P.duplicate_pairs(valid_pairs(spark, folder))
