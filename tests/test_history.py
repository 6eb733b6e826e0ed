"""The report history on hand-made rows (made up for the test), in every order
of pulls."""

from __future__ import annotations

import datetime as dt

from blotter.plans import history, jobs
from blotter.plans import star as S
from blotter.sources.extracts import REFRESH_SCHEMA
from test_refresh import MONDAY, frames, pull

KEY = "2000000000001"


def pulls():
    day = dict(date_rptd="01/02/2021 12:00:00 AM", crm_cd="522", rpt_dist_no="9901")
    return [
        [pull(1, dr_no=KEY, status="AO", **day)],
        [pull(2, dr_no=KEY, status="AA", **day), pull(2, dr_no=KEY, status="AA", **day)],
        # differs from itself: passed over
        [pull(3, dr_no=KEY, status="JA", **day), pull(3, dr_no=KEY, status="JO", **day)],
        [pull(4, dr_no=KEY, status="AO", **day), pull(4, dr_no="3000000000001", date_rptd="12/30/2019 12:00:00 AM")],
        [pull(5, dr_no=KEY, status="AO", **day)],
    ]


def intervals(table, key=int(KEY)):
    return sorted(((r.valid_from or dt.datetime.min, r.valid_to, r.is_current, r.status) for r in table.collect() if r.crime_key == key))


def test_versions_by_hand_and_in_any_order(spark, scratch_dir):
    archive, current, districts, _ = frames(spark)
    fact = S.build_star(archive, current, districts).fact
    built = next(r.status for r in fact.collect() if r.crime_key == int(KEY))
    week = lambda n: MONDAY + dt.timedelta(weeks=n)
    found = {}
    for order in ([0, 1, 2, 3, 4], [4, 1, 3, 0, 2, 1]):
        root = f"{scratch_dir}/{len(order)}"
        history.start_history(spark, fact, root)
        for k in order:
            history.add_pulls(spark, spark.createDataFrame(pulls()[k], REFRESH_SCHEMA), root)
        found[len(order)] = sorted(map(str, history.read_history(spark, root).collect()))
        rows = intervals(history.read_history(spark, root))
        assert [r[0] for r in rows][-2:] == [week(2), week(4)]
        assert rows[-1][1:3] == (None, True) and rows[-2][1:3] == (week(4), False)
        assert rows[0] == (dt.datetime.min, rows[1][0], False, built)
        assert len(intervals(history.read_history(spark, root), 3000000000001)) == 1
    assert found[5] == found[6]
    refresh = spark.createDataFrame([r for p in pulls() for r in p], REFRESH_SCHEMA)
    once = f"{scratch_dir}/once"
    history.start_history(spark, fact, once)
    history.add_pulls(spark, refresh, once)
    assert sorted(map(str, history.read_history(spark, once).collect())) == found[5]


def test_later_pulls_never_change_an_arrest_lag(spark, scratch_dir):
    archive, current, districts, _ = frames(spark)
    folders = []
    for n in (1, 2):
        folder = f"{scratch_dir}/{n}"
        new = [pull(k, dr_no="3000000000009", date_rptd="02/27/2021 12:00:00 AM", status=s) for k, s in ((0, "IC"), (1, "AA"), (6, "AO"))][: n + 1]
        for name, table in (
            ("reports_archive", archive), ("reports_current", current), ("reporting_districts", districts),
            ("report_refresh", spark.createDataFrame(new, REFRESH_SCHEMA)),
        ):
            table.write.parquet(f"{folder}/{name}.parquet")
        folders.append([(r.year, r.arrests, r.mean_days, r.median_days) for r in history.arrest_lag_days(spark, folder).collect()])
    assert folders[0] == folders[1] == [(2021, 1, 9.0, 9.0)]
    assert jobs.ensure_star(spark, f"{scratch_dir}/1")
