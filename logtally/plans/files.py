"""Queries over a raw file tree (``file_store``: path, modified_at, length, content, one row per file).

Text files are read with the same rules everywhere: hidden files (name
starting with ``.`` or ``_``) are skipped, ``.gz`` files are decompressed, a
leading byte-order mark is dropped, invalid UTF-8 becomes U+FFFD and lines
end at LF, CRLF or a bare CR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import compaction
from logtally.operators import files as FO
from logtally.operators import text as T
from logtally.operators import tree_import
from logtally.session import scratch_path
from logtally.sources import files as S
from logtally.sources.tables import read_table

FILE_MANIFEST_SQL = """
SELECT path, length, modified_at,
       (starts_with(string_split(path, '/')[-1], '.') OR starts_with(string_split(path, '/')[-1], '_')) AS hidden
FROM file_store
"""
FILE_TREE_LOAD_SQL = """
SELECT path, length, content FROM file_store
WHERE length > 0 AND NOT (starts_with(string_split(path, '/')[-1], '.') OR starts_with(string_split(path, '/')[-1], '_'))
"""
DUPLICATE_CONTENT_FILES_SQL = """
WITH g AS (SELECT content, min(path) AS group_path FROM file_store WHERE length > 0 GROUP BY content HAVING count(*) >= 2)
SELECT f.path, f.length, g.group_path FROM file_store f JOIN g ON f.content = g.content WHERE f.length > 0
"""
DIRECTORY_SUMMARY_SQL = """
WITH d AS (
  SELECT path, length, unnest(range(1, len(string_split(path, '/')))) AS i, string_split(path, '/') AS parts FROM file_store
)
SELECT array_to_string(parts[1:i], '/') AS dir, count(*) AS files, sum(length)::BIGINT AS bytes
FROM d WHERE array_to_string(parts[1:i], '/') <> '' GROUP BY 1
"""


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_store")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every visible file of the tree: ``path, line``."""
    return S.file_lines(_files(spark, folder))


def file_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in every visible file, empty files included."""
    return FO.line_counts(_files(spark, folder))


def file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over all visible text of the tree."""
    return T.word_count(S.file_lines(_files(spark, folder)))


def file_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Leading-word event counts over the ``.log`` / ``.log.gz`` files of the tree."""
    logs = _files(spark, folder).where(FO.is_log_file())
    return T.event_count(S.file_lines(logs))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored file with size, modification time and hidden flag; contents are never read."""
    return S.manifest(_files(spark, folder))


def file_tree_load(spark: SparkSession, folder: str) -> DataFrame:
    """Visible, non-empty files with their stored size and bytes."""
    return FO.loadable_files(_files(spark, folder))


def duplicate_content_files(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty files whose bytes equal another file's, with the smallest path of their group."""
    return FO.duplicate_contents(_files(spark, folder))


def directory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes beneath every directory of the tree."""
    return FO.directory_sizes(_files(spark, folder))


def raw_tree_import(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed file tree imported into typed traffic, event and text tables: per file its lines, loaded and rejected.

    The tables themselves are read with ``tree_import.read_imported``.
    """
    table = scratch_path(spark, "raw_tree_import")
    tree_import.import_files(spark, _files(spark, folder), table)
    return tree_import.imported_files(spark, table).drop("load")


def small_file_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the tree, hidden and empty ones too, packed into containers of up to 1,000,000 bytes and read back from them."""
    table = scratch_path(spark, "small_file_compaction")
    compaction.pack_files(_files(spark, folder), table, limit=1_000_000)
    return compaction.read_packed(spark, table)
