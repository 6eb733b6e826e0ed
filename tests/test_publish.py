"""Publishing a merged and purged star, on hand-made rows (made up for the
test): all reports see it, and a failed run changes nothing."""

from __future__ import annotations

import pytest

from blotter.plans import jobs, publish, queries
from blotter.plans import refresh as R
from blotter.sources import store
from blotter.streaming import refresh_stream as stream
from test_refresh import fact_rows, frames


@pytest.fixture()
def folder(spark, scratch_dir):
    names = ("reports_archive", "reports_current", "reporting_districts", "report_refresh")
    for name, table in zip(names, frames(spark), strict=True):
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_reports_run_on_the_published_star(spark, folder):
    before = {(r.area, r.year): r.crimes for r in queries.total_crimes(spark, folder).collect()}
    found = {(r.area, r.year): r for r in publish.publish_changes(spark, folder, (900,)).collect()}
    root = publish.published_root(spark, folder)
    with jobs.reading(root):
        after = {(r.area, r.year): r.crimes for r in queries.total_crimes(spark, folder).collect()}
        assert 900 not in {r.crime for r in queries.crime_dim(spark, folder).collect()}
    assert before == {k: r.crimes_before for k, r in found.items() if r.crimes_before}
    assert after == {k: r.crimes_after for k, r in found.items() if r.crimes_after}
    assert before == {(r.area, r.year): r.crimes for r in queries.total_crimes(spark, folder).collect()}

    merged = fact_rows(R.merged_star(*frames(spark))[0].fact)
    assert merged[3000000000001]["main_crime"] == 900
    assert fact_rows(jobs.read_star(spark, root).fact) == {k: r for k, r in merged.items() if r["main_crime"] != 900}
    version = store.snapshot(spark, root)["fact"]["version"]
    assert publish.publish(spark, folder, root, (900,)) == version == store.snapshot(spark, root)["fact"]["version"]


def test_a_failed_run_leaves_the_published_star(spark, folder, monkeypatch):
    root = publish.published_root(spark, folder)
    publish.publish(spark, folder, root)
    before = store.snapshot(spark, root)

    def broken(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(jobs, "model_entries", broken)
    with pytest.raises(OSError, match="disk full"):
        publish.publish(spark, folder, root, (510,))
    assert store.snapshot(spark, root) == before


def test_an_unreadable_manifest_is_no_empty_store(spark, scratch_dir):
    assert store.snapshot(spark, f"{scratch_dir}/none") == {}
    import os

    os.makedirs(f"{scratch_dir}/store/_manifest")
    with open(f"{scratch_dir}/store/_manifest/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="part-0"):
        store.snapshot(spark, f"{scratch_dir}/store")


def test_replaced_input_makes_a_build_stale(spark, folder):
    import os

    jobs.star_build(spark, folder)
    assert jobs.fresh_snapshot(spark, folder)
    path = f"{folder}/reports_current.parquet"
    part = next(f for f in os.listdir(path) if f.startswith("part-"))
    os.utime(f"{path}/{part}", (1, 1))
    assert jobs.fresh_snapshot(spark, folder) is None


def test_a_second_stream_call_goes_on(spark, folder):
    first = fact_rows(stream.refresh_stream(spark, folder))
    built = store.snapshot(spark, jobs.ensure_star(spark, folder))["fact"]["version"]
    root = store.default_root(spark, folder, f"stream-{built}")
    version = store.snapshot(spark, root)["fact"]["version"]
    assert fact_rows(stream.refresh_stream(spark, folder)) == first
    assert store.snapshot(spark, root)["fact"]["version"] == version
    assert first == fact_rows(R.merged_star(*frames(spark))[0].fact)


def test_recoded_keys_keep_their_type_or_fail(spark, folder):
    recoded = jobs.district_recode(spark, folder)
    assert dict(recoded.dtypes)["district"] == "smallint"
    huge = spark.createDataFrame([(101, 100_101)], "old int, new int")
    with pytest.raises(Exception, match="doesn't fit"):
        jobs.district_recode(spark, folder, huge).collect()
