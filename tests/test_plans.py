"""Physical plan shape: built-in expressions only, partial aggregation, pruned scans, checked broadcasts."""

from __future__ import annotations

from logtally.operators.records import dedupe_lines
from logtally.operators.segments import usage_segments
from logtally.plans import corpus, files, landing, traffic


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_traffic_totals_stay_in_the_jvm_with_partial_aggregation(spark, sf001):
    p = plan(traffic.traffic_totals_dedup(spark, sf001))
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "partial_sum(" in p
    assert "hashpartitioning(msisdn" in p


def test_word_count_partial_aggregate(spark, sf001):
    p = plan(corpus.word_count(spark, sf001))
    assert "partial_count(1)" in p and "explode(" in p and "EvalPython" not in p


def test_manifest_never_reads_content(spark, sf001):
    p = plan(files.file_manifest(spark, sf001))
    read_schema = [ln for ln in p.splitlines() if ln.startswith("ReadSchema")]
    assert read_schema and all("content" not in ln for ln in read_schema)


def test_area_table_is_broadcast(spark, sf001):
    p = plan(traffic.traffic_totals_by_area_table(spark, sf001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_filters_reach_the_scan(spark, sf001):
    p = plan(landing.late_file_report(spark, sf001))
    assert "IsNotNull(landed_at)" in [ln for ln in p.splitlines() if ln.startswith("PushedFilters")][0]


def test_top_k_per_area_limits_before_the_exchange(spark, sf001):
    p = plan(traffic.top_subscribers_by_area(spark, sf001))
    assert "WindowGroupLimit" in p


def test_lookup_broadcast_depends_on_measured_size(spark):
    from logtally.operators import joins

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(i, "x" * 50) for i in range(100)], "k bigint, v string")
    digits = sum(len(str(i)) for i in range(100))
    assert joins.lookup_bytes(small) == digits + 100 * 8 + 100 * (50 + 8)
    assert "BroadcastExchange" in plan(joins.join_lookup(big, small, on="k"))


def steps(df) -> list[str]:
    """The operators of the plan, the scan last."""
    return plan(df).split("\n\n")[0].splitlines()


def test_lines_are_dealt_before_copies_are_looked_for(spark):
    lines = spark.range(9).selectExpr("CAST(id % 3 AS string) AS src_file", "id AS line_no", "CAST(id AS string) AS line")
    found = [s for s in steps(dedupe_lines(lines)) if "HashAggregate" in s or "Exchange" in s]
    assert "Exchange" in found[-1] and sum("Exchange" in s for s in found) == 1


def test_hours_are_dealt_before_repeated_ones_are_looked_for(spark, sf001):
    p = plan(landing.subscriber_first_last_seen(spark, sf001))
    assert "hashpartitioning(msisdn" in p and "REPARTITION_BY_COL" in p


def test_subtotals_repeat_no_rows_of_subscribers(spark, sf001):
    expand = plan(landing.traffic_subtotals(spark, sf001)).split(") Expand\n")[1].split("\n\n")[0]
    assert "collector" in expand and "msisdn" not in expand


def test_segments_compute_the_totals_once(spark):
    totals = spark.range(40).selectExpr("CAST(id AS string) AS msisdn", "id AS up", "id * id AS down").distinct()
    p = plan(usage_segments(totals, k=2))
    assert "ExistingRDD" in p and "HashAggregate" not in p
