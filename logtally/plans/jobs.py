"""Path-to-path batch jobs: text files in, record files out.

These are the complete jobs a team schedules: read landed text files, parse
or tokenise, aggregate, and deliver record files.

* ``word_count``: ``word TAB n`` lines, sorted by word;
* ``word_count_space``: ``token TAB n`` lines, sorted by token;
* ``event_count``: ``event TAB n`` lines, sorted by event;
* ``traffic_totals``: ``msisdn TAB up TAB down TAB total`` (or ``msisdn TAB
  up down total``) lines, sorted by msisdn;
* ``traffic_by_area``: ``msisdn TAB up down total`` lines, one sorted output
  per home area;
* ``pair_sort``: ``k TAB v`` lines, k descending then v ascending.

Every job refuses an existing output path unless the caller passes
``mode="overwrite"``, which replaces it.  Traffic and pair jobs validate
every line and fail on the first malformed one, writing no part files;
with ``skip_malformed=True`` they leave malformed lines out instead.  An
output path that holds one of the inputs is rejected before anything is read
or replaced.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from logtally.operators import pairs as P
from logtally.operators import records as R
from logtally.operators import text as T
from logtally.operators import traffic as TR
from logtally.sinks import text as sinks
from logtally.sources.lines import read_lines


def _traffic(spark: SparkSession, paths: list[str], skip_malformed: bool):
    lines = read_lines(spark, paths)
    if skip_malformed:
        return R.valid_only(R.parse_traffic(lines)).select("msisdn", "up", "down")
    return R.strict_traffic_records(lines)


def _paths(inputs: str | Iterable[str]) -> list[str]:
    return [inputs] if isinstance(inputs, str) else list(inputs)


def _check_output(spark: SparkSession, inputs: list[str], output: str) -> None:
    """Refuse an output path equal to, or containing, one of the inputs."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()

    def qualified(p: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(p)
        return path.getFileSystem(conf).makeQualified(path).toString().rstrip("/")

    def matched(p: str) -> list[str]:
        """The paths that a pattern stands for now."""
        path = jvm.org.apache.hadoop.fs.Path(p)
        found = path.getFileSystem(conf).globStatus(path)
        return [s.getPath().toString().rstrip("/") for s in found or ()]

    out = qualified(output)
    for i in inputs:
        for q in [qualified(i), *matched(i)]:
            if q == out or q.startswith(out + "/"):
                raise ValueError(f"output path {output} holds input {i}")


def word_count(spark: SparkSession, inputs: str | Iterable[str], output: str, num_shards: int = 1, mode: str = "error") -> None:
    """Count whitespace-delimited words of text files into sorted ``word TAB n`` files."""
    paths = _paths(inputs)
    _check_output(spark, paths, output)
    sinks.write_sharded(T.word_count(read_lines(spark, paths)), output, "word", ["n"], num_shards=num_shards, mode=mode)


def word_count_space(spark: SparkSession, inputs: str | Iterable[str], output: str, num_shards: int = 1, mode: str = "error") -> None:
    """Count single-space-cut tokens of text files into sorted ``token TAB n`` files."""
    paths = _paths(inputs)
    _check_output(spark, paths, output)
    sinks.write_sharded(T.word_count_space(read_lines(spark, paths)), output, "word", ["n"], num_shards=num_shards, mode=mode)


def event_count(spark: SparkSession, inputs: str | Iterable[str], output: str, num_shards: int = 1, mode: str = "error") -> None:
    """Count log lines per leading event name into sorted ``event TAB n`` files."""
    paths = _paths(inputs)
    _check_output(spark, paths, output)
    sinks.write_sharded(T.event_count(read_lines(spark, paths)), output, "event", ["n"], num_shards=num_shards, mode=mode)


def traffic_totals(
    spark: SparkSession,
    inputs: str | Iterable[str],
    output: str,
    value_sep: str = "\t",
    num_shards: int = 1,
    mode: str = "error",
    skip_malformed: bool = False,
) -> None:
    """Per-subscriber upload, download and total bytes into msisdn-sorted record files."""
    paths = _paths(inputs)
    _check_output(spark, paths, output)
    totals = TR.traffic_totals(_traffic(spark, paths, skip_malformed))
    sinks.write_sharded(totals, output, "msisdn", ["up", "down", "total"], num_shards=num_shards, value_sep=value_sep, mode=mode)


def traffic_by_area(spark: SparkSession, inputs: str | Iterable[str], output: str, mode: str = "error", skip_malformed: bool = False) -> None:
    """Per-subscriber totals delivered as one msisdn-sorted output per home area (``area=<n>/``)."""
    paths = _paths(inputs)
    _check_output(spark, paths, output)
    totals = TR.traffic_totals_by_area(_traffic(spark, paths, skip_malformed))
    sinks.write_by_area(totals, output, "msisdn", ["up", "down", "total"], value_sep=" ", mode=mode)


def pair_sort(
    spark: SparkSession,
    inputs: str | Iterable[str],
    output: str,
    ascending: tuple[bool, bool] = (False, True),
    num_files: int = 1,
    mode: str = "error",
    skip_malformed: bool = False,
) -> None:
    """Distinct integer pairs in total order as ``k TAB v`` files (one by default)."""
    paths = _paths(inputs)
    _check_output(spark, paths, output)
    lines = read_lines(spark, paths)
    if skip_malformed:
        pairs = R.valid_only(R.parse_pairs(lines)).select("k", "v")
    else:
        pairs = R.strict_pair_records(lines)
    P.write_sorted_pairs(spark, pairs, output, ascending=ascending, num_files=num_files, mode=mode)
