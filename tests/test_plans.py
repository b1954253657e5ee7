"""Physical plans keep the properties the jobs rely on at scale: a run's
filter reaches the Parquet scan, and each line table is scanned at most once
per job (one shuffle of the lines, shared by every branch)."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from barlake.operators.lines import scan_all_bars
from barlake.queries import analytics, files, quality
from barlake.sources.lake import TABLE_SCHEMAS, Lake


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _scans(plan: str) -> Counter:
    return Counter(re.findall(r"/([a-z_]+)\.parquet\]", plan))


def test_filters_on_bars_do_not_parse_lines_again(spark, lake_small):
    plan = quality.bar_sanity_violations(spark, lake_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2  # one test of a whole line for each provider


def test_large_lakes_are_dealt_out_in_more_partitions(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
    listed = [(1, "stooq", f"S{i}.csv", 1 << 30, None) for i in range(2)]
    tables["landings"] = spark.createDataFrame(listed, TABLE_SCHEMAS["landings"])
    tables["stooq_lines"] = spark.createDataFrame([(1, "S0.csv", 2, "2021-01-04,1,1,1,1,1")], TABLE_SCHEMAS["stooq_lines"])
    plan = scan_all_bars(Lake(**tables))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(provider" in plan and re.search(r"file_name#\d+, 128\), REPARTITION_BY_NUM", plan)


def test_yahoo_analytics_do_not_read_stooq_lines(spark, lake_small):
    scans = _scans(_final_plan(analytics.daily_returns(spark, lake_small)))
    assert scans["stooq_lines"] == 0 and scans["yahoo_lines"] == 1


def test_top_movers_are_limited_before_the_shuffle(spark, lake_small):
    plan = _final_plan(analytics.top_movers_daily(spark, lake_small))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    final = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Final" in line]
    assert partial and final
    between = lines[final[0]:partial[0]]
    assert any("Exchange hashpartitioning(date" in line for line in between)
