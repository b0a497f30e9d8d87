"""Each named query against the DuckDB SQL that states its result, on small and odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.oracle import assert_same

MODULES = ["corpus", "events", "traffic", "pairs", "landing", "files", "streams"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"logtally.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and isinstance(getattr(mod, name), str):
                fn = name[: -len("_SQL")].lower()
                if callable(getattr(mod, fn, None)):
                    out.append((m, fn))
    return sorted(out)


CASES = _cases()


def test_every_plan_module_has_checked_queries():
    assert {m for m, _ in CASES} == set(MODULES)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_query_matches_sql(spark, data_dir, scale, module, name):
    mod = importlib.import_module(f"logtally.plans.{module}")
    folder = os.path.join(data_dir, scale)
    assert_same(getattr(mod, name)(spark, folder), folder, getattr(mod, name.upper() + "_SQL"))


@pytest.mark.parametrize(
    "module,name",
    [("events", "event_count_hourly"), ("landing", "collector_volume"), ("landing", "traffic_daily_upsert"), ("landing", "late_file_report")],
)
def test_day_and_hour_do_not_depend_on_session_zone(spark, data_dir, module, name):
    mod = importlib.import_module(f"logtally.plans.{module}")
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(getattr(mod, name)(spark, folder), folder, getattr(mod, name.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
