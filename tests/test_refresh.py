"""Weekly refresh: batch upsert and streaming merge on hand-made rows
(made up for the test): latest pull wins, a late older pull never wins,
conflicting latest pulls are quarantined, reapplying changes nothing, and a
stopped stream resumes to the same result."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from blotter import rules
from blotter.plans import jobs
from blotter.plans import refresh as R
from blotter.plans import star as S
from blotter.sources import store
from blotter.sources.extracts import DISTRICT_SCHEMA, RAW_SCHEMA, REFRESH_SCHEMA
from blotter.streaming import refresh_stream as stream
from test_star import archive_rows, current_rows, district_rows, raw

MONDAY = dt.datetime(2021, 3, 1, 6, 0)


def pull(weeks: int, **changes):
    return raw(**changes) + (MONDAY + dt.timedelta(weeks=weeks),)


def refresh_rows():
    return [
        # revised twice; the latest pull (week 2) wins even though it is listed first
        pull(2, dr_no="2000000000001", date_rptd="01/02/2021 12:00:00 AM", crm_cd="522", rpt_dist_no="9901", status="AA"),
        pull(1, dr_no="2000000000001", date_rptd="01/02/2021 12:00:00 AM", crm_cd="522", rpt_dist_no="9901", status="AO"),
        # a weapon filled in, delivered twice identically
        pull(1, weapon_used_cd="200", weapon_desc="KNIFE WITH BLADE", status="AO"),
        pull(1, weapon_used_cd="200", weapon_desc="KNIFE WITH BLADE", status="AO"),
        # two different versions in the same latest pull: quarantined, built row stays
        pull(3, dr_no="1000000000002", status="JA"),
        pull(3, dr_no="1000000000002", status="JO"),
        # a new report, filed late, moving into a new year
        pull(2, dr_no="3000000000001", date_rptd="12/30/2019 12:00:00 AM", crm_cd="900", crm_cd_desc="VIOLATION OF COURT ORDER"),
        # an invalid row is ignored
        pull(2, dr_no="3000000000002", date_rptd=""),
    ]


def frames(spark):
    return (
        spark.createDataFrame(archive_rows(), RAW_SCHEMA),
        spark.createDataFrame(current_rows(), RAW_SCHEMA),
        spark.createDataFrame(district_rows(), DISTRICT_SCHEMA),
        spark.createDataFrame(refresh_rows(), REFRESH_SCHEMA),
    )


def fact_rows(df):
    return {r["crime_key"]: r.asDict() for r in df.collect()}


def label_rows(archive, current, refresh):
    return S.stack_extracts(archive, current).select(*rules.RAW_COLUMNS).unionByName(refresh.select(*rules.RAW_COLUMNS))


def test_latest_pull_wins_and_conflicts_keep_the_built_row(spark):
    archive, current, districts, refresh = frames(spark)
    merged, resolved = R.merged_star(archive, current, districts, refresh)
    fact = fact_rows(merged.fact)
    assert fact[2000000000001]["status"] == 1
    assert fact[1000000000001]["weapon"] == 200 and fact[1000000000001]["status"] == 3
    assert fact[1000000000002]["status"] == 1  # as built
    assert fact[3000000000001]["report_date"] == dt.date(2019, 12, 30)
    assert 3000000000002 not in fact
    conflicts = [r["crime_key"] for r in resolved.where("conflict").collect()]
    assert conflicts == [1000000000002]
    assert 900 in {r["crime"] for r in merged.dim("crime_dim").collect()}
    assert 200 in {r["weapon"] for r in merged.dim("weapon_dim").collect()}


def test_store_merge_rewrites_only_touched_years_and_is_idempotent(spark, scratch_dir):
    archive, current, districts, refresh = frames(spark)
    root = scratch_dir + "/store"
    base = jobs.write_star(spark, archive, current, districts, root)
    before = dict(store.snapshot(spark, root)["fact"]["entries"])
    labels = label_rows(archive, current, refresh)
    R.apply_refresh(spark, root, R.resolve(R.latest_pulls(refresh)), base, labels, districts)
    after = dict(store.snapshot(spark, root)["fact"]["entries"])
    assert after["2018"] != before["2018"] and after["2021"] != before["2021"]
    assert "2019" in after
    lazily, _ = R.merged_star(archive, current, districts, refresh)
    once = fact_rows(jobs.read_star(spark, root).fact)
    assert once == fact_rows(lazily.fact)
    R.apply_refresh(spark, root, R.resolve(R.latest_pulls(refresh)), base, labels, districts)
    assert fact_rows(jobs.read_star(spark, root).fact) == once


def write_pulls(spark, folder, name, rows):
    spark.createDataFrame(rows, REFRESH_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_resumes_after_a_stop_and_matches_the_batch_merge(spark, scratch_dir):
    archive, current, districts, refresh = frames(spark)
    root = scratch_dir + "/store"
    landing = scratch_dir + "/landing"
    os.makedirs(landing)
    base = jobs.write_star(spark, archive, current, districts, root)
    labels = label_rows(archive, current, refresh)
    rows = refresh_rows()
    write_pulls(spark, landing, "part1", rows[:3])
    checkpoint = scratch_dir + "/checkpoint"

    def run():
        source = stream.refresh_source(spark, landing + "/*", max_files=1)
        query = stream.start_refresh_stream(spark, source, root, base, labels, districts, checkpoint=checkpoint)
        query.awaitTermination()

    run()
    midway = fact_rows(jobs.read_star(spark, root).fact)
    assert midway[2000000000001]["status"] == 1
    # the rest arrives after a stop, including an older pull that arrives late
    write_pulls(spark, landing, "part2", rows[3:])
    write_pulls(spark, landing, "part3", [rows[1]])
    run()
    streamed = fact_rows(jobs.read_star(spark, root).fact)
    merged, _ = R.merged_star(archive, current, districts, refresh)
    assert streamed == fact_rows(merged.fact)
    assert streamed[2000000000001]["status"] == 1


def test_stream_reads_a_table_of_part_files_or_a_single_file(spark, scratch_dir):
    archive, current, districts, refresh = frames(spark)
    expected = fact_rows(R.merged_star(archive, current, districts, refresh)[0].fact)
    for kind in ("folder", "file"):
        data_dir = os.path.join(scratch_dir, kind)
        for name, table in (("reports_archive", archive), ("reports_current", current), ("reporting_districts", districts)):
            table.write.parquet(f"{data_dir}/{name}.parquet")
        path = f"{data_dir}/report_refresh.parquet"
        if kind == "folder":
            refresh.repartition(3).write.parquet(path)
        else:
            refresh.toPandas().to_parquet(path, coerce_timestamps="us")
        assert fact_rows(stream.refresh_stream(spark, data_dir)) == expected


def test_status_transitions_and_year_impact_on_the_sample(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    transitions = R.status_transitions(spark, data_dir)
    assert transitions.where(F.col("reports") <= 0).count() == 0
    impact = R.refresh_year_impact(spark, data_dir)
    for r in impact.collect():
        assert r["keys"] <= r["rows"] and r["new_keys"] <= r["keys"]
