"""Patterns in time and space against plain versions, on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter

import pytest

from blotter.operators.proximity import with_earlier_nearby
from blotter.plans import patterns
from blotter.plans.model import Model
from blotter.sources.csv_exports import read_csv_exports


def _metres(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a[:2], *b[:2]))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("middle", [34.05, 0.0, -71.3])
def test_nearby_events_equal_all_pairs(spark, middle):
    rng, start = random.Random(4), dt.date(2021, 1, 1)
    spread = lambda: rng.choice([0.004, 0.02]) * rng.random()
    rows = [
        (round(middle + spread(), 4), round(-118.25 + spread() / math.cos(math.radians(middle)), 4), start + dt.timedelta(rng.randrange(120)))
        for _ in range(500)
    ]
    rows += [(middle, -118.25, start)] * 40 + [(middle, -118.25, start + dt.timedelta(14))]
    near = lambda a: any(1 <= (a[2] - b[2]).days <= 14 and _metres(a, b) <= 200 for b in rows)
    found = with_earlier_nearby(spark.createDataFrame(rows, "latitude double, longitude double, day date"), 200, 14).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == {r for r in rows if near(r)}


def _model(spark, rows):
    """A model whose lookups give the district's area and the crime's cluster."""
    fact = spark.createDataFrame(rows, "report_date date, district int, main_crime int, status int")
    areas = spark.createDataFrame([(1, "North"), (2, None)], "district int, area string").selectExpr("*", "'x' bureau_lower")
    crimes = spark.createDataFrame([(7, "Theft")], "crime int, crime_cluster string").selectExpr("*", "'x' crime_description", "'x' violent")
    people = [(1, "JUVENILE"), (2, "Adult"), (5, None)]
    statuses = spark.createDataFrame(people, "status int, person_type string").selectExpr("*", "'x' status_name", "1 arrest")
    return Model(fact, {"district_lookup": areas, "crime_lookup": crimes, "status_lookup": statuses})


def test_spikes_equal_a_plain_count(spark):
    rng, first = random.Random(9), dt.date(2020, 1, 1)
    days = [first + dt.timedelta(rng.randrange(900)) for _ in range(150)] + [dt.date(2021, 8, 4)] * 6 + [dt.date(2021, 11, 1)] * 3
    rows = [(d, 1, 7, 5) for d in days] + [(dt.date(2021, 6, 7), 2, 7, 5)] * 4
    found = {(r.area, r.week_start): (r.crimes, round(r.baseline_mean, 9), round(r.baseline_sd, 9)) for r in patterns.crime_spikes(_model(spark, rows)).collect()}
    monday = min(days) + dt.timedelta(-min(days).weekday() % 7)
    weeks = []
    while monday + dt.timedelta(6) <= max(days):
        weeks.append(monday)
        monday += dt.timedelta(7)
    want = {}
    for area, district in (("North", 1), (None, 2)):
        counts = Counter(d - dt.timedelta(d.weekday()) for d, where, _, _ in rows if where == district)
        for i in range(52, len(weeks)):
            past, now = [counts[w] for w in weeks[i - 52 : i]], counts[weeks[i]]
            mean, sd = statistics.mean(past), statistics.stdev(past)
            if now >= 3 and now > mean + 3 * sd:
                want[area, weeks[i]] = now, round(mean, 9), round(sd, 9)
    assert found == want and (None, dt.date(2021, 6, 7)) in want


def test_a_period_meets_its_year_before(spark):
    day = dt.date
    assert patterns.year_before(day(2020, 2, 29), day(2020, 2, 29)) == (day(2019, 2, 28), day(2019, 2, 28))
    assert patterns.year_before(day(2021, 2, 1), day(2021, 2, 28)) == (day(2020, 2, 1), day(2020, 2, 29))
    assert patterns.year_before(day(2021, 2, 28), day(2021, 2, 28)) == (day(2020, 2, 28), day(2020, 2, 28))
    rows = [(day(2021, 2, 3), 1, 7, 1), (day(2020, 2, 29), 1, 7, 2), (day(2020, 2, 1), 2, 7, 5), (day(2020, 3, 1), 1, 7, 1)]
    found = {r.area: r for r in patterns.period_comparison(_model(spark, rows), day(2021, 2, 1), day(2021, 2, 28)).collect()}
    north, unknown = found["North"], found[None]
    assert (north.crimes, north.crimes_prev, north.arrests_prev, north.juvenile_arrests, north.juvenile_change) == (1, 1, 1, 1, None)
    assert (unknown.crimes, unknown.crimes_prev, unknown.crimes_change, unknown.arrests_change) == (0, 1, -1.0, None)


def test_csv_columns_go_by_header_name(spark, scratch_dir):
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8-sig") as file:
        file.write('Note,DR NO,Crm_Cd\n"x, ""y""\nz",1,"A\nB, C"\n,2,\n')
    with open(f"{scratch_dir}/b.csv", "w", encoding="utf-8") as file:
        file.write("crm cd,dr_no\n  D  ,3\n")
    open(f"{scratch_dir}/empty.csv", "w").close()
    found = read_csv_exports(spark, scratch_dir, ["dr_no", "crm_cd"]).collect()
    assert sorted(map(tuple, found)) == [("1", "A\nB, C"), ("2", None), ("3", "  D  ")]
    with pytest.raises(ValueError, match="a.csv lacks the column area|b.csv lacks the column area"):
        read_csv_exports(spark, scratch_dir, ["dr_no", "area"])
