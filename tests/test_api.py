"""The remaining public operators, on small frames built here (the CSV row
and its quoted description are made up for the test)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter import session
from blotter.operators import cleaning, dimensions, joins, measures, ranking, setops
from blotter.sources import extracts


def rows(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]


def test_select_rename_drop_and_case_variants(spark):
    df = spark.createDataFrame([("a", "upper delta", 1)], "x string, bureau string, n int")
    renamed = cleaning.select_rename(df, {"bureau": "Bureau", "n": "N"})
    assert renamed.columns == ["Bureau", "N"]
    assert cleaning.drop_columns(df, ["x", "absent"]).columns == ["bureau", "n"]
    both = cleaning.case_variants(df, "bureau", upper_name="bureau_upper", lower_name="bureau_lower")
    assert both.columns == ["x", "bureau_lower", "bureau_upper", "n"]
    assert rows(both.select("bureau_upper")) == [("UPPER DELTA",)]
    assert rows(cleaning.case_variants(df, "bureau").select("bureau")) == [("UPPER DELTA",)]


def test_drop_missing_keys_after_blanks_become_null(spark):
    df = spark.createDataFrame([("1", "x"), ("", "y"), ("3", "  ")], "k string, d string")
    out = cleaning.drop_missing_keys(cleaning.blank_to_null(df, ["k", "d"]), ["k", "d"])
    assert rows(out) == [("1", "x")]


def test_override_label_and_recode_column(spark):
    df = spark.createDataFrame([(522, "A"), (510, "B")], "code int, label string")
    assert rows(cleaning.override_label(df, "code", "label", {522: "FIXED"}), ["code"]) == [(510, "B"), (522, "FIXED")]
    st = spark.createDataFrame([("AA",), ("zz",)], "s string")
    assert rows(cleaning.recode_column(st, "s", {"AA": 1}, 6, out="k").select("k")) == [(1,), (6,)]


def test_apply_types_parses_without_failing(spark):
    df = spark.createDataFrame([("12", "34.5", "01/02/2020 12:00:00 AM", " x ")], "a string, b string, c string, d string")
    out = cleaning.apply_types(df, {"a": "short", "b": "double", "c": "date", "d": "string"})
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["smallint", "double", "date", "string"]
    bad = spark.createDataFrame([("x", "y", "z", "")], "a string, b string, c string, d string")
    assert rows(cleaning.apply_types(bad, {"a": "long", "b": "double", "c": "date", "d": "string"})) == [(None, None, None, None)]


def test_extract_dimension_unknown_member_and_union_distinct(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    dim = dimensions.extract_dimension(fact, "k", ["v"])
    assert rows(dim, ["k"]) == [(1, "a"), (2, "b")]
    with_unknown = dimensions.add_unknown_member(dim, {"k": 0, "v": None})
    assert rows(with_unknown, ["k"]) == [(0, None), (1, "a"), (2, "b")]
    assert rows(dimensions.add_unknown_member(with_unknown, {"k": 0}), ["k"])[0] == (0, None)
    assert rows(setops.union_distinct([fact, fact]), ["k"]) == [(1, "a"), (2, "b")]
    assert setops.union_extracts([fact, fact]).count() == 6


def test_enrich_repair_and_star_join(spark):
    lookup = spark.createDataFrame([(101, 1), (102, 9)], "district int, prec int")
    source = spark.createDataFrame([(1, "North"), (1, "North"), (2, "South")], "area_code int, area string")
    enriched = joins.enrich_lookup(lookup, source, F.col("prec"), "area_code", ["area"])
    assert rows(enriched, ["district"]) == [(101, 1, "North"), (102, 9, None)]
    fact = spark.createDataFrame([("M",), ("Q",), (None,)], "sex string")
    dim = spark.createDataFrame([("M", "Male"), ("X", "Unknown")], "sex string, label string")
    repaired = joins.repair_orphans(fact, dim, "sex", "X")
    assert sorted(r[0] for r in repaired.collect()) == ["M", "X", "X"]
    joined = joins.star_join(repaired, [(dim, "sex")])
    assert joined.count() == 3


def test_small_side_hints_only_small_known_sizes(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dim")
    spark.createDataFrame([(1,), (2,)], "k int").write.parquet(path)
    small = spark.read.parquet(path)
    size = joins.estimated_bytes(small)
    assert size is not None and size < 1 << 20
    assert joins.small_side(small) is not small
    assert joins.small_side(small, max_bytes=0) is small
    unknown = spark.createDataFrame([(1,)], "k int")
    assert joins.estimated_bytes(unknown) is None and joins.small_side(unknown) is unknown


def test_count_measures_and_sort(spark):
    df = spark.createDataFrame([("a", 1, "JUVENILE"), ("a", 3, None), ("b", 2, "ADULT")], "g string, status int, person_type string")
    assert rows(measures.total_count(df, ["g"]), ["g"]) == [("a", 2), ("b", 1)]
    assert rows(measures.no_arrest_count(df, ["g"]), ["g"]) == [("a", 1), ("b", 0)]
    assert rows(measures.juvenile_arrest_count(df, ["g"]), ["g"]) == [("a", 1), ("b", 0)]
    assert [r[0] for r in ranking.sort_by_key(df, "status").collect()] == ["a", "b", "a"]


def test_read_raw_csv_keeps_quoted_commas_and_read_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "extract.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('DR_NO,Crm Cd Desc\n')
        fh.write('190101234,"VEHICLE, STOLEN - OTHER ""E-BIKE"""\n')
    df = extracts.read_raw_csv(spark, path, ["dr_no", "crm_cd_desc"])
    assert rows(df) == [("190101234", 'VEHICLE, STOLEN - OTHER "E-BIKE"')]
    out = os.path.join(scratch_dir, "table")
    df.write.parquet(out)
    assert extracts.read_table(spark, out).count() == 1


def test_cluster_settings_size_shuffles_from_input():
    conf = session.cluster_settings(100 * 1024**4, 4000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(session.cluster_settings(1024, 8)["spark.sql.shuffle.partitions"]) == 16
