"""Every query with reference SQL returns the same rows as that SQL run by
DuckDB over the same input tables (order-insensitive, floats rounded)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from blotter.plans import jobs, queries, refresh
from blotter.plans.reference_sql import ORACLE
from blotter.streaming import refresh_stream

MODULES = (queries, jobs, refresh, refresh_stream)
TABLES = ("reports_archive", "reports_current", "reporting_districts", "report_refresh")


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


@pytest.fixture(scope="module")
def sample(data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("name", list(ORACLE))
def test_query_matches_reference_sql(spark, sample, name):
    folder, con = sample
    df = query_function(name)(spark, folder)
    got = sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=sort_key)
    rel = con.sql(ORACLE[name])
    want = sorted((tuple(normalise(v) for v in r) for r in rel.fetchall()), key=sort_key)
    assert df.columns == list(rel.columns)
    assert got == want
