"""The warehouse build on small hand-made extracts (made-up rows for the
test) covering the dirt the build must handle: blank and impossible values,
identical repeats, conflicting re-entries, padded text, unlabelled codes."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter import rules
from blotter.operators.integrity import IntegrityError, fail_on_violations
from blotter.plans import jobs, model, quality
from blotter.plans import star as S
from blotter.sources import store
from blotter.sources.extracts import DISTRICT_SCHEMA, RAW_SCHEMA

BASE = {
    "dr_no": "1000000000001",
    "date_rptd": "03/15/2018 12:00:00 AM",
    "area": "01",
    "area_name": "Copper Hill",
    "rpt_dist_no": "0101",
    "crm_cd": "510",
    "crm_cd_desc": "VEHICLE - STOLEN",
    "vict_age": "34",
    "vict_sex": "F",
    "vict_descent": "H",
    "premis_cd": "101",
    "premis_desc": "STREET",
    "weapon_used_cd": "",
    "weapon_desc": "",
    "status": "IC",
    "status_desc": "Invest Cont",
    "location": "100  MAIN    ST",
    "cross_street": "",
    "lat": "34.0500",
    "lon": "-118.2500",
}


def raw(**changes):
    row = dict(BASE, **changes)
    return tuple(row[c] for c in rules.RAW_COLUMNS)


def archive_rows():
    return [
        raw(),
        raw(),  # identical repeat: counts once
        raw(dr_no="1000000000002", vict_age="-7", vict_sex="H", vict_descent="-", premis_desc="",
            weapon_used_cd="102", weapon_desc="HAND GUN", status="AA", lat="0", lon="0",
            location="  OAK   AV ", cross_street="O'NEIL-WAY  ST"),
        raw(dr_no="1000000000003", status="IC"),
        raw(dr_no="1000000000003", status="AO"),  # conflicting re-entry
        raw(dr_no="", crm_cd="624"),
        raw(dr_no="12A4"),
        raw(dr_no="1000000000005", date_rptd="13/45/2017 12:00:00 AM"),
        raw(dr_no="1000000000006", crm_cd="  "),
        raw(dr_no="1000000000007", premis_cd="1O1"),
        raw(dr_no="1000000000008", rpt_dist_no="", vict_age="0", vict_descent="Q", vict_sex="  ", status=None),
        raw(dr_no="1000000000009", rpt_dist_no="0195", crm_cd="522", crm_cd_desc="VEHICLE, STOLEN - OTHER (E-SCOOTERS)"),
    ]


def current_rows():
    return [
        raw(dr_no="2000000000001", date_rptd="01/02/2021 12:00:00 AM", crm_cd="522",
            crm_cd_desc="VEHICLE, STOLEN - OTHER (BICYCLES)", rpt_dist_no="9901", status="JA"),
        raw(),  # the same report in both extracts, identical
    ]


def district_rows():
    return [
        (1, "101", "1", "HARBORSIDE BUREAU", "1000.5", "200.25"),
        (2, "189", "1", "HARBORSIDE BUREAU", "", "10"),
        (3, "189", "1", "HARBORSIDE BUREAU", "", "10"),  # identical but for the row id
    ]


@pytest.fixture()
def inputs(spark):
    archive = spark.createDataFrame(archive_rows(), RAW_SCHEMA)
    current = spark.createDataFrame(current_rows(), RAW_SCHEMA)
    districts = spark.createDataFrame(district_rows(), DISTRICT_SCHEMA)
    return archive, current, districts


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_fact_keeps_valid_reports_once(inputs):
    star = S.build_star(*inputs)
    fact = by_key(star.fact, "crime_key")
    assert sorted(fact) == [1000000000001, 1000000000002, 1000000000008, 1000000000009, 2000000000001]
    assert star.fact.columns == list(S.FACT_COLUMNS)


def test_fact_columns_follow_the_cleaning_rules(inputs):
    fact = by_key(S.build_star(*inputs).fact, "crime_key")
    second = fact[1000000000002]
    assert second["victim_age"] == 7
    assert second["victim_sex"] == "X"
    assert second["victim_ethnicity"] == "X"
    assert second["location_type"] == 0  # code present, name missing
    assert second["weapon"] == 102
    assert second["status"] == 1
    assert second["latitude"] is None and second["longitude"] is None
    assert second["rounded_street"] == "Oak Av"
    assert second["cross_street"] == "O'neil-Way St"
    eighth = fact[1000000000008]
    assert eighth["district"] == 0
    assert eighth["victim_age"] is None
    assert eighth["victim_ethnicity"] == "Q"
    assert eighth["victim_sex"] == "X"
    assert eighth["status"] == 6
    first = fact[1000000000001]
    assert first["rounded_street"] == "100 Main St" and first["cross_street"] is None
    assert first["weapon"] == 0


def test_quarantine_reasons(inputs):
    star = S.build_star(*inputs)
    got = sorted((r["dr_no"], r["reason"]) for r in S.quarantine(star).collect())
    assert got == [
        ("", "missing_key"),
        ("1000000000003", "conflict"),
        ("1000000000003", "conflict"),
        ("1000000000005", "bad_date"),
        ("1000000000006", "missing_crime"),
        ("1000000000007", "bad_code"),
        ("12A4", "bad_key"),
    ]


def test_dimensions_cover_every_fact_key(inputs):
    star = S.build_star(*inputs)
    orphans = {r["relationship"]: r["orphans"] for r in quality.star_orphans(star).collect()}
    assert set(orphans) == set(S.RELATIONSHIPS) and set(orphans.values()) == {0}
    crimes = by_key(star.dim("crime_dim"), "crime")
    assert crimes[522]["crime_name"] == "Vehicle, Stolen - Other (Motorized Scooters, Bikes, Etc)"
    assert crimes[510]["crime_name"] == "Vehicle - Stolen"
    districts = by_key(star.dim("district_dim"), "district")
    assert districts[101]["area"] == "Copper Hill" and districts[101]["bureau"] == "Harborside Bureau"
    assert districts[101]["shape_area"] == 1000.5
    assert districts[189]["shape_area"] is None
    assert districts[195]["area"] == "Copper Hill" and districts[195]["shape_length"] is None
    assert districts[9901]["area"] is None
    assert districts[0]["area"] is None
    ethnicity = by_key(star.dim("ethnicity_dim"), "victim_ethnicity")
    assert ethnicity["Q"]["ethnicity_description"] == "Unknown" and "X" in ethnicity and "-" not in ethnicity
    assert sorted(by_key(star.dim("sex_dim"), "victim_sex")) == ["F", "X"]
    assert sorted(by_key(star.dim("status_dim"), "status")) == [1, 2, 5, 6]
    assert by_key(star.dim("location_type_dim"), "location_type")[0]["loc_type_description"] == "Unknown"


def test_validation_reports_zero_for_a_clean_build(inputs):
    checks = quality.star_validation(S.build_star(*inputs, strict=False))
    names = {r["check"]: r["violations"] for r in checks.collect()}
    assert names["pk:fact"] == 0 and names["label:crime"] == 0 and names["fk:district"] == 0
    assert len(names) == 8 + len(S.REQUIRED_COLUMNS) + 7 + 1
    fail_on_violations(checks)


def test_a_code_with_two_descriptions_fails_the_build(spark, inputs):
    archive, current, districts = inputs
    clash = spark.createDataFrame([raw(dr_no="1000000000099", crm_cd="510", crm_cd_desc="SOMETHING ELSE")], RAW_SCHEMA)
    star = S.build_star(archive.unionByName(clash), current, districts)
    with pytest.raises(PySparkException):
        star.dim("crime_dim").collect()
    checks = quality.star_validation(S.build_star(archive.unionByName(clash), current, districts, strict=False))
    with pytest.raises(IntegrityError):
        fail_on_violations(checks)


def test_written_build_is_versioned_and_rerun_gives_the_same_tables(spark, inputs, scratch_dir):
    root = scratch_dir + "/store"
    first = jobs.write_star(spark, *inputs, root)
    fact_1 = sorted(tuple(r) for r in jobs.read_star(spark, root).fact.collect())
    second = jobs.write_star(spark, *inputs, root)
    assert second > first
    star = jobs.read_star(spark, root)
    assert sorted(tuple(r) for r in star.fact.collect()) == fact_1
    snap = store.snapshot(spark, root)
    assert snap["fact"]["version"] == second
    assert {p for p, _ in snap["fact"]["entries"]} == {"2018", "2021"}
    stamped = store.read_current(spark, root, "crime_dim")
    assert stamped.select(F.countDistinct(jobs.LOAD_TIME)).first()[0] == 1
    assert "quarantine" in snap


def test_reading_a_year_range_prunes_partitions(spark, inputs, scratch_dir):
    root = scratch_dir + "/store"
    jobs.write_star(spark, *inputs, root)
    recent = jobs.read_star(spark, root, since_year=2020).fact
    assert [r["crime_key"] for r in recent.collect()] == [2000000000001]
    assert all("report_year=2021" in f for f in recent.inputFiles())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_repeated_report_numbers_are_compared(spark, inputs, monkeypatch):
    single, repeated = S.split_repeated(S.stack_extracts(*inputs[:2]))
    alone, copied = ([r["crime_key"] for r in part.collect()] for part in (single, repeated))
    assert len(set(alone)) == len(alone) and not set(alone) & set(copied)
    assert all(copied.count(key) > 1 for key in copied) and 1000000000003 in copied
    star = S.build_star(*inputs)
    results = [sorted(map(str, df.collect())) for df in (star.fact, S.quarantine(star))]
    monkeypatch.setattr(S.joins, "MOST_BROADCAST_KEYS", 0)
    star = S.build_star(*inputs)
    assert [sorted(map(str, df.collect())) for df in (star.fact, S.quarantine(star))] == results


def test_the_fact_is_not_shuffled_by_its_codes(spark, inputs):
    star = S.build_star(*inputs)
    codes = spark.createDataFrame([(510,)], "code smallint")
    fact = star.fact.localCheckpoint()
    star.fact = fact
    purged = jobs.purge_members(star, "crime_dim", "main_crime", codes).fact
    assert "SortMergeJoin" not in physical_plan(purged)
    star.dims = {name: dim.localCheckpoint() for name, dim in star.dims.items()}
    assert "SortMergeJoin" not in physical_plan(model.wide(model.build_model(star)))
    assert "SortMergeJoin" not in physical_plan(quality.star_orphans(star))
