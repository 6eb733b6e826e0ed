"""Column expressions: parsing, text cleaning, classifiers and card labels,
including their edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter import rules
from blotter.functions import classify, labels, parse, text


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def collect(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_blank_to_null_treats_spaces_as_missing(spark):
    df = one_column(spark, ["", "  ", "a", None, " b "])
    assert collect(df, text.blank_to_null("v")) == [None, None, "a", None, " b "]
    assert collect(df, text.trimmed("v")) == [None, None, "a", None, "b"]


def test_whole_numbers_reject_decimals_text_and_overflow(spark):
    df = one_column(spark, ["12", " 12 ", "1.0", "-5", "99999", "N/A", "", None, "+3"])
    assert collect(df, parse.whole_number("v", "smallint")) == [12, 12, None, -5, None, None, None, None, 3]
    failed = collect(df, parse.fails(parse.whole_number("v", "smallint"), "v"))
    assert failed == [False, False, True, False, True, True, False, False, False]


def test_report_dates_parse_strictly(spark):
    df = one_column(spark, ["11/06/2019 12:00:00 AM", "13/45/2017 12:00:00 AM", "02/30/2019 12:00:00 AM",
                            " 02/29/2020 12:00:00 AM", "", None])
    assert collect(df, parse.report_date("v")) == [dt.date(2019, 11, 6), None, None, dt.date(2020, 2, 29), None, None]


def test_title_case_capitalises_after_punctuation_but_not_apostrophes(spark):
    df = one_column(spark, ["A-B/C O'NEIL (X)", "WOMEN'S STORE", "ÑANDU ÁVILA", "x", ""])
    assert collect(df, text.title_case("v")) == ["A-B/C O'neil (X)", "Women's Store", "Ñandu Ávila", "X", ""]


def test_clean_street_squeezes_spaces_and_keeps_missing_null(spark):
    df = one_column(spark, ["  100   MAIN    ST  ", "   ", None, "O'NEIL-NATION_0"])
    assert collect(df, text.clean_street("v")) == ["100 Main St", None, None, "O'neil-Nation_0"]


def test_replace_text_and_before_delimiter(spark):
    df = one_column(spark, ["Other Miscellaneous Crime", "Upper Delta Bureau", "Ridge", None])
    assert collect(df, text.replace_text("v", rules.CRIME_NAME_REPLACEMENTS))[0] == "Other Mixed Crimes"
    assert collect(df, text.before_delimiter("v"))[1:] == ["Upper", "Ridge", None]


def test_status_recode_defaults_to_unknown(spark):
    mapping = {code: key for code, (key, _, _) in rules.STATUS_RULES.items()}
    df = one_column(spark, ["AA", "JO", "CC", None])
    assert collect(df, classify.recode("v", mapping, 6)) == [1, 4, 6, 6]


def test_keyword_rules_first_match_wins_and_are_case_sensitive(spark):
    df = one_column(spark, ["Battery - Simple Assault", "Theft Of Identity", "Shoplifting-Grand",
                            "Vehicle - Stolen", "Grand Theft", "Till Tap - Attempt", "theft plain", "Bomb Scare"])
    assert collect(df, classify.classify_keywords("v")) == [
        "Assault", "Identity Theft", "Theft", "Stolen", "Grand Theft", "Shoplifting", "theft plain", "Bomb Scare"]


def test_violent_flag_ignores_case_and_excludes_robbery(spark):
    df = one_column(spark, ["ASSAULT", "Robbery", "bomb scare", None])
    assert collect(df, classify.flag_members("v")) == ["Violent", "Non Violent", "Violent", "Non Violent"]


def test_firearm_codes(spark):
    df = one_column(spark, [100, 101, 125, 126, 500, 505, 0, None], "int")
    assert collect(df, classify.classify_codes("v")) == [
        "No Firearm", "Firearm", "Firearm", "No Firearm", "Firearm", "Firearm", "No Firearm", "No Firearm"]


def test_age_bands_are_right_closed(spark):
    df = one_column(spark, [10, 11, 70, 71, 1, 0, None], "int")
    assert collect(df, classify.band("v")) == ["1-10", "11-20", "61-70", "70+", "1-10", None, None]


def test_ethnicity_groups(spark):
    df = one_column(spark, ["A", "Z", "H", "W", "B", "L", "X", "a"])
    assert collect(df, classify.group_codes("v")) == [
        "Asian", "Asian", "Latino", "White", "Black", "Other", "Other", "Other"]


@pytest.mark.parametrize(
    "count, label",
    [(999, "999"), (1000, "1.00K"), (12350, "12.4K"), (999999, "1000K"), (1250000, "1.3M"), (0, "0")],
)
def test_compact_count(spark, count, label):
    df = one_column(spark, [count], "long")
    assert collect(df, labels.compact_count("v")) == [label]


def test_compact_thousands_has_no_millions_tier(spark):
    df = one_column(spark, [1250000, 1005], "long")
    assert collect(df, labels.compact_thousands("v")) == ["1250K", "1.01K"]


def test_juvenile_compares_without_case(spark):
    df = one_column(spark, ["JUVENILE", "Juvenile", "ADULT", None])
    assert collect(df, classify.is_juvenile("v")) == [True, True, False, False]


def test_no_python_udf_in_text_expressions(spark):
    df = one_column(spark, ["A  B"]).select(text.clean_street("v"), classify.classify_keywords("v"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
