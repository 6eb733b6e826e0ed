"""Physical plans: no Python in the hot path, no Cartesian or nested-loop
joins, lookups broadcast, and scans of the committed build pruned to the
columns and years a report uses."""

from __future__ import annotations

import os

import pytest

from blotter.plans import jobs, queries

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
CHECKED = (
    "rejected_reports",
    "star_orphans",
    "inferred_districts",
    "district_range_overlaps",
    "wide_crimes",
    "area_year_dashboard",
    "crimes_prev_year",
    "top_clusters_frequency",
    "street_hotspots",
    "intersection_hotspots",
    "report_filter_context",
)


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", CHECKED)
def test_plans_have_no_python_and_no_pairwise_joins(spark, sample, name):
    plan = executed_plan(getattr(queries, name)(spark, sample))
    assert not [op for op in FORBIDDEN if op in plan]


def test_reports_read_only_needed_columns_of_the_committed_fact(spark, sample):
    jobs.star_build(spark, sample).count()
    df = queries.total_crimes(spark, sample)
    plan = executed_plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "report_date" in line]
    assert scans, plan
    for line in scans:
        read_schema = line.split("ReadSchema: ")[-1]
        assert "rounded_street" not in read_schema and "latitude" not in read_schema
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    fact_files = [f for f in df.inputFiles() if "/fact/" in f]
    assert fact_files and all(int(f.split("report_year=")[1][:4]) >= 2016 for f in fact_files)
