"""Import a tree of mixed raw files into typed tables, file by file.

The name of a file tells what its lines are: traffic records (``.dat``),
application events (``.log``) or text (``.txt``), each also as ``.gz``.  One
pass over the files fills all tables.  They are stored in two parts:

* ``loads/load=<n>/table=<name>/``: the typed and quarantined lines that run
  ``n`` read;
* ``files/v=<n>/``: one small row per file that was ever imported, naming the
  load that holds its lines, with its line counts.

A line counts only if its file's row names its load, so importing a file
again replaces all its lines at once.  A run that is stopped before its
``files`` version is committed has changed nothing; the next run writes the
same load again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import records as R
from logtally.operators.joins import join_lookup
from logtally.sinks import tables
from logtally.sources.files import file_lines, visible_files

TRAFFIC, EVENT, TEXT, QUARANTINE = "traffic", "event", "text", "quarantine"
SUFFIXES = {".dat": TRAFFIC, ".log": EVENT, ".txt": TEXT}
COLUMNS = {
    TRAFFIC: ["path", "line_no", "msisdn", "up", "down"],
    EVENT: ["path", "line_no", "event", "ts", "host", "user", "ms"],
    TEXT: ["path", "line_no", "line"],
    QUARANTINE: ["path", "line_no", "kind", "line", "reason"],
}
FILES_SCHEMA = "path string, kind string, load bigint, lines bigint, loaded bigint, rejected bigint"


def file_kind(path: str | Column = "path") -> Column:
    """``traffic``, ``event`` or ``text`` by the ending of the name before a final ``.gz``; null for other files."""
    plain = F.regexp_replace(path, r"\.gz\z", "")
    return F.coalesce(*(F.when(plain.endswith(suffix), F.lit(kind)) for suffix, kind in SUFFIXES.items()))


def parse_mixed_lines(lines: DataFrame) -> DataFrame:
    """The typed columns of all kinds for lines ``path, line_no, line``, and the ``table`` that each belongs to.

    Only the columns of a line's own kind have values.  Every text line is
    valid; a malformed traffic or event line belongs to ``quarantine``.
    """
    key = ("path", "line_no", "kind", "raw")
    own = lines.select("path", F.col("line_no").cast("long"), file_kind().alias("kind"), F.col("line").alias("raw")).select(
        *key, *(F.when(F.col("kind") == kind, F.col("raw")).alias(f"{kind}_line") for kind in (TRAFFIC, EVENT))
    )
    traffic = R.parse_traffic(own, f"{TRAFFIC}_line", (*key, f"{EVENT}_line")).drop("line").withColumnRenamed("reason", "traffic_reason")
    both = R.parse_events(traffic, f"{EVENT}_line", (*key, "msisdn", "up", "down", "traffic_reason")).drop("line")
    reason = F.when(F.col("kind") == TRAFFIC, F.col("traffic_reason")).when(F.col("kind") == EVENT, F.col("reason"))
    placed = both.withColumn("reason", reason).withColumn("table", F.when(F.col("reason").isNotNull(), F.lit(QUARANTINE)).otherwise(F.col("kind")))
    typed = ("msisdn", "up", "down", "event", "ts", "host", "user", "ms")
    return placed.select(
        "path",
        "line_no",
        "kind",
        *(F.when(F.col("table") != QUARANTINE, F.col(c)).alias(c) for c in typed),
        F.when(F.col("table").isin(TEXT, QUARANTINE), F.col("raw")).alias("line"),
        "reason",
        "table",
    )


LINE_SCHEMA = (
    "path string, line_no long, kind string, msisdn string, up long, down long, event string, ts timestamp, host string,"
    " user string, ms long, line string, reason string, load long, table string"
)


def import_files(spark: SparkSession, files: DataFrame, table_path: str) -> int:
    """Import the visible files of a known kind, each path once in ``files``, and return the number of the run.

    Files that were imported before are replaced; those not in ``files`` stay.
    """
    index = f"{table_path}/files"
    run = max(tables.committed_versions(spark, index), default=-1) + 1
    wanted = visible_files(files).where(file_kind().isNotNull())
    load = f"{table_path}/loads/load={run}"
    parse_mixed_lines(file_lines(wanted, with_line_no=True)).write.mode("overwrite").partitionBy("table").parquet(load)
    counts = (
        spark.read.schema(LINE_SCHEMA.replace(", load long", ""))
        .parquet(load)
        .groupBy("path")
        .agg(F.count("*").alias("lines"), F.count_if(F.col("table") == QUARANTINE).alias("rejected"))
    )
    lines, rejected = (F.coalesce(c, F.lit(0)) for c in ("lines", "rejected"))
    imported = wanted.select("path", file_kind().alias("kind"), F.lit(run).cast("long").alias("load")).join(counts, "path", "left").select(
        "path", "kind", "load", lines.alias("lines"), (lines - rejected).alias("loaded"), rejected.alias("rejected")
    )
    earlier = tables.read_latest(spark, index, FILES_SCHEMA)
    tables.write_version(earlier.join(imported.select("path"), "path", "left_anti").unionByName(imported), index, run)
    return run


def imported_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Every imported file: ``path, kind, load, lines, loaded, rejected``, with ``lines = loaded + rejected``."""
    return tables.read_latest(spark, f"{table_path}/files", FILES_SCHEMA)


def read_imported(spark: SparkSession, table_path: str, name: str) -> DataFrame:
    """The current lines of one table: ``traffic``, ``event``, ``text`` or ``quarantine``."""
    current = imported_files(spark, table_path).select("path", "load")
    rows = spark.read.schema(LINE_SCHEMA).parquet(f"{table_path}/loads").where(F.col("table") == name)
    return join_lookup(rows, current, on=["path", "load"], how="left_semi").select(*COLUMNS[name])
