"""DataFrame operators: joins, dimensions, integrity checks, measures and
rankings, on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter.operators import cleaning, dimensions, integrity, joins, measures, ranking


def rows(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]


def test_repair_age_and_zero_to_null(spark):
    df = spark.createDataFrame([(-3, 0.0), (0, 34.1), (200, 0.0), (None, None)], "age int, lat double")
    out = cleaning.zero_to_null(cleaning.repair_age(df, "age"), ["lat"])
    assert rows(out) == [(3, None), (None, 34.1), (200, None), (None, None)]


def test_sentinel_when_label_missing_even_with_code(spark):
    df = spark.createDataFrame([(102, None), (101, "STREET"), (None, "X")], "code int, label string")
    assert [r[0] for r in cleaning.sentinel_if_unlabelled(df, "code", "label").collect()] == [0, 101, 0]


def test_fill_defaults_adds_absent_columns(spark):
    df = spark.createDataFrame([(None,), (5,)], "district int")
    out = cleaning.fill_defaults(df, {"district": 0, "weapon": 0})
    assert rows(out) == [(0, 0), (5, 0)]


def test_range_lookup_matches_inclusive_bounds_and_keeps_unmatched(spark):
    facts = spark.createDataFrame([(100,), (195,), (9901,), (299,)], "district int")
    ranges = spark.createDataFrame([(100, 199, "North"), (200, 299, "South")], "range_start int, range_end int, area string")
    out = joins.range_lookup(facts, ranges, "district", "range_start", "range_end", ["area"])
    assert rows(out, ["district"]) == [(100, "North"), (195, "North"), (299, "South"), (9901, None)]


def test_complete_dimension_infers_missing_members_from_ranges(spark):
    dim = spark.createDataFrame([(101, "North", "B1"), (189, "North", "B1")], "district int, area string, bureau string")
    fact = spark.createDataFrame([(100,), (195,), (9901,), (101,), (None,)], "district int")
    ranges = dimensions.key_ranges(dim, "district", ["area", "bureau"])
    assert rows(ranges.select("range_start", "range_end")) == [(100, 199)]
    out = dimensions.complete_dimension(fact, dim, "district", ranges, ["area", "bureau"])
    assert rows(out, ["district"]) == [(100, "North", "B1"), (195, "North", "B1"), (9901, None, None)]


def test_complete_dimension_fails_when_a_key_falls_in_two_ranges(spark):
    dim = spark.createDataFrame([(101, "North", "B1"), (150, "East", "B2")], "district int, area string, bureau string")
    fact = spark.createDataFrame([(120,)], "district int")
    ranges = dimensions.key_ranges(dim, "district", ["area", "bureau"])
    with pytest.raises(PySparkException):
        dimensions.complete_dimension(fact, dim, "district", ranges, ["area", "bureau"]).collect()
    overlaps = dimensions.range_overlaps(ranges, ["area", "bureau"])
    assert rows(overlaps) == [("East", "B2", "North", "B1", 100, 199)]


def test_decode_and_collapse_dimensions_always_have_unknown(spark):
    codes = spark.createDataFrame([("Q",), ("-",), (None,), ("H",)], "c string")
    eth = dimensions.decode_dimension(codes, "c", {"H": "Hispanic"}, "label", exclude=["-"], unknown_key="X")
    assert rows(eth, ["c"]) == [("H", "Hispanic"), ("Q", "Unknown"), ("X", "Unknown")]
    sexes = spark.createDataFrame([("M",), ("H",), (None,)], "c string")
    sex = dimensions.collapse_dimension(sexes, "c", {"M": "Male", "F": "Female"}, "label", "X")
    assert rows(sex, ["c"]) == [("M", "Male"), ("X", "Unknown")]


def test_dimension_with_unknown_rejects_two_labels_for_one_code(spark):
    good = spark.createDataFrame([(1, "A"), (1, "A"), (2, "B"), (3, None)], "k int, v string")
    out = dimensions.dimension_with_unknown(good, "k", "v", "key", "label", 0)
    assert rows(out, ["key"]) == [(0, "Unknown"), (1, "A"), (2, "B")]
    bad = spark.createDataFrame([(1, "A"), (1, "B")], "k int, v string")
    with pytest.raises(PySparkException):
        dimensions.dimension_with_unknown(bad, "k", "v", "key", "label", 0).collect()


def test_calendar_covers_whole_years(spark):
    df = spark.createDataFrame([(dt.date(2019, 5, 3),), (dt.date(2020, 2, 1),)], "d date")
    cal = dimensions.calendar(df, "d")
    days = rows(cal.agg(F.count("*"), F.min("date"), F.max("date")))
    assert days == [(365 + 366, dt.date(2019, 1, 1), dt.date(2020, 12, 31))]


def test_primary_key_and_not_null_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c")], "k int, v string")
    assert rows(integrity.check_primary_key(df, "k")) == [(2,)]
    assert rows(integrity.check_not_null(df, ["k", "v"])) == [("k", 1), ("v", 1)]


def test_foreign_key_check_counts_orphans_per_relationship(spark):
    fact = spark.createDataFrame([(1, "M"), (2, "X"), (9, None)], "d int, s string")
    dim_d = spark.createDataFrame([(1,), (2,)], "d int")
    dim_s = spark.createDataFrame([("M",), ("X",)], "s string")
    out = integrity.check_foreign_keys(fact, {"district": (dim_d, "d", "d"), "sex": (dim_s, "s", "s")})
    assert rows(out) == [("district", 1), ("sex", 1)]


def test_cascade_update_and_delete(spark):
    fact = spark.createDataFrame([(1, 101), (2, 150), (3, 300)], "key long, district int")
    changes = spark.createDataFrame([(101, 10101), (150, 10150)], "old int, new int")
    assert rows(integrity.cascade_update(fact, "district", changes), ["key"]) == [(1, 10101), (2, 10150), (3, 300)]
    with pytest.raises(PySparkException, match="listed twice"):
        integrity.cascade_update(fact, "district", changes.union(changes)).collect()
    gone = spark.createDataFrame([(300,)], "district int")
    assert rows(integrity.cascade_delete(fact, gone, "district"), ["key"]) == [(1, 101), (2, 150)]


def test_guard_unique_fails_on_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(PySparkException):
        integrity.guard_unique(df, "k", "duplicate").collect()


def test_label_conflicts_lists_every_description(spark):
    a = spark.createDataFrame([("522", "X-OLD"), ("510", "STOLEN"), ("522", "X-OLD")], "crm_cd string, crm_cd_desc string")
    c = spark.createDataFrame([("522", "X-NEW "), ("510", "STOLEN")], "crm_cd string, crm_cd_desc string")
    out = integrity.label_conflicts({"archive": a, "current": c}, "crm_cd", "crm_cd_desc")
    assert rows(out, ["crm_cd_desc"]) == [("522", "X-NEW", 1, "current"), ("522", "X-OLD", 2, "archive")]


def yearly(spark, counts):
    data = []
    for year, n in counts.items():
        data += [(dt.date(year, 6, 1), "A", 1)] * n
    return spark.createDataFrame(data, "report_date date, area string, status int")


def test_year_over_year_fills_gaps_and_shows_vanishing_groups(spark):
    df = yearly(spark, {2016: 10, 2017: 15, 2019: 5})
    out = measures.year_over_year(df, ["area"], "report_date", ["crimes"])
    got = rows(out.select("year", "crimes", "crimes_prev", "crimes_change"), ["year"])
    assert got == [(2016, 10, None, None), (2017, 15, 10, 0.5), (2018, 0, 15, -1.0), (2019, 5, 0, None)]


def test_previous_period_is_null_before_the_first_period(spark):
    data = [(dt.date(2020, 1, 5), "A"), (dt.date(2021, 1, 9), "A"), (dt.date(2021, 3, 9), None)]
    df = spark.createDataFrame(data, "report_date date, area string")
    agg = df.groupBy("area", F.trunc("report_date", "month").alias("m")).agg(F.count("*").alias("crimes"))
    out = measures.previous_period(agg, ["area"], "m", ["crimes"])
    got = {(r["area"], r["m"]): (r["crimes"], r["crimes_prev"]) for r in out.collect()}
    assert len(got) == 2 * 15
    assert got[("A", dt.date(2020, 1, 1))] == (1, None)
    assert got[("A", dt.date(2021, 1, 1))] == (1, 1)
    assert got[(None, dt.date(2021, 3, 1))] == (1, 0)


def grouped(spark, counts):
    data = []
    for group, n in counts.items():
        data += [(group, 1 if i % 2 == 0 else 3) for i in range(n)]
    return spark.createDataFrame(data, "g string, status int")


def test_dense_top_n_keeps_ties(spark):
    df = grouped(spark, {"a": 9, "b": 9, "c": 7, "d": 5})
    out = ranking.top_n_dense(df, "g", 2, "crimes")
    assert rows(out.select("g", "crimes", "rank"), ["g"]) == [("a", 9, 1), ("b", 9, 1), ("c", 7, 2)]


def test_top_n_share_skips_ranks_after_ties_and_totals_the_details(spark):
    df = grouped(spark, {"a": 9, "b": 9, "c": 7, "d": 5})
    out = ranking.top_n_share(df, "g", 2)
    got = rows(out, ["is_total", "g"])
    assert [(g, t, r) for g, t, r, _ in got] == [("a", False, 1), ("b", False, 1), (None, True, None)]
    assert [round(s, 9) for *_, s in got] == [0.3, 0.3, 0.6]


def test_top_n_share_with_one_selected_group_equals_its_detail(spark):
    df = grouped(spark, {"a": 9, "b": 9, "c": 7, "d": 5})
    got = rows(ranking.top_n_share(df, "g", 5, selection=["c"]), ["is_total"])
    assert got[0][3] == got[1][3] == pytest.approx(7 / 30)


def test_most_common_breaks_ties_by_label_and_maps_aliases(spark):
    data = [(2020, "Intimate Partner - Simple Assault")] * 3 + [(2020, "Burglary")] * 3 + [(2021, "Robbery")]
    df = spark.createDataFrame(data, "year int, d string")
    out = ranking.most_common(df, "d", ["year"], {"INTIMATE PARTNER - SIMPLE ASSAULT": "Intimate Partner - Assault"})
    assert rows(out, ["year"]) == [(2020, "BURGLARY", 3), (2021, "ROBBERY", 1)]
    only_partner = spark.createDataFrame([(2020, "Intimate Partner - Simple Assault")], "year int, d string")
    out = ranking.most_common(only_partner, "d", ["year"], {"INTIMATE PARTNER - SIMPLE ASSAULT": "Intimate Partner - Assault"})
    assert rows(out) == [(2020, "Intimate Partner - Assault", 1)]


def test_slicers_with_an_overriding_measure(spark):
    data = [("A", "F", 1, "ADULT"), ("A", "F", 2, "JUVENILE"), ("A", "M", 1, "ADULT"), ("B", "F", 4, "JUVENILE")]
    df = spark.createDataFrame(data, "area string, sex string, status int, person_type string")
    m = {
        "crimes": (F.lit(True), {}),
        "juvenile": (F.col("status") <= 2, {"person_type": "Juvenile"}),
    }
    out = measures.slice_measures(df, ["area"], {"sex": "F", "person_type": "adult"}, m)
    assert rows(out, ["area"]) == [("A", 1, 1), ("B", 0, 0)]


def test_grand_total_row_uses_rollup(spark):
    df = grouped(spark, {"a": 2, "b": 3})
    out = measures.with_grand_total(df, "g", {"crimes": measures.crimes()})
    assert rows(out, ["is_total", "g"]) == [("a", False, 2), ("b", False, 3), (None, True, 5)]


def test_shares_sum_to_one_and_are_null_without_events(spark):
    df = grouped(spark, {"a": 2, "b": 6})
    shares = measures.count_share(df, ["g"], "crimes")
    assert sum(r["share"] for r in shares.collect()) == pytest.approx(1.0)
    no_arrests = measures.count_share(df.where(F.col("status") > 2), ["g"], "arrests")
    assert [r["share"] for r in no_arrests.collect()] == [None, None]
