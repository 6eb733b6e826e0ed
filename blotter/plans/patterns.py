"""Patterns in the reports that ask for attention, and comparisons in time."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators import measures as M
from blotter.operators.proximity import with_earlier_nearby
from blotter.plans import model as model_plan
from blotter.plans.reports import model_rows
from blotter.plans.star import Star

BASELINE_WEEKS = 52


def near_repeats(star: Star, cluster: str = "Burglary", metres: float = 200, days: int = 14) -> DataFrame:
    """Crimes of a cluster per area and year, and how many follow another one
    close by within some days."""
    codes = model_plan.crime_lookup(star.dim("crime_dim")).where(F.col("crime_cluster") == cluster)
    # Adding zero makes one value of 0.0 and -0.0.
    place = [(F.col(c) + F.lit(0.0)).alias(c) for c in ("latitude", "longitude")]
    crimes = star.fact.where("latitude IS NOT NULL AND longitude IS NOT NULL").join(
        codes.select(F.col("crime").alias("main_crime")), "main_crime", "left_semi"
    ).join(star.dim("district_dim").select("district", "area"), "district", "left")
    counted = crimes.groupBy("area", *place, F.col("report_date").alias("day")).agg(F.count("*").alias("crimes"))
    near = with_earlier_nearby(counted, metres, days).withColumn("near", F.lit(True))
    judged = counted.join(near, ["latitude", "longitude", "day"], "left")
    return judged.groupBy("area", F.year("day").alias("year")).agg(
        F.sum("crimes").alias("crimes"), F.coalesce(F.sum(F.when(F.col("near"), F.col("crimes"))), F.lit(0)).alias("near_repeats")
    ).withColumn("share", F.col("near_repeats") / F.col("crimes"))


def crime_spikes(model: model_plan.Model, factor: float = 3, least: int = 3) -> DataFrame:
    """Weeks (from Monday) in which a crime cluster rises in an area by more
    than ``factor`` standard deviations above its mean of the past 52 weeks.
    Weeks without crimes count, also those before the first one."""
    rows = model_rows(model, "area", "crime_cluster")
    week = F.trunc("report_date", "week").alias("week_start")
    counts = rows.groupBy("area", "crime_cluster", week).agg(F.count("*").alias("crimes"))
    first, last = model.fact.agg(F.min("report_date"), F.max("report_date")).first()
    if first is None:
        return counts.select("area", "crime_cluster", "week_start", "crimes", *[F.lit(0.0).alias(f"baseline_{m}") for m in ("mean", "sd")])
    first += dt.timedelta(-first.weekday() % 7)
    last -= dt.timedelta(last.weekday() + 7 * (last.weekday() != 6))
    mondays = F.sequence(F.lit(first), F.lit(max(first, last)), F.expr("interval 7 days"))
    weeks = counts.select("area", "crime_cluster").distinct().select("*", F.explode(mondays).alias("week_start")).where(F.lit(first <= last))
    # Stacked and added up, as a join would lose crimes without an area.
    all_weeks = weeks.withColumn("crimes", F.lit(0)).withColumn("whole", F.lit(True)).unionByName(counts, allowMissingColumns=True)
    dense = all_weeks.groupBy("area", "crime_cluster", "week_start").agg(F.sum("crimes").alias("crimes"), F.max("whole").alias("whole"))
    past = Window.partitionBy("area", "crime_cluster").orderBy("week_start").rowsBetween(-BASELINE_WEEKS, -1)
    n = BASELINE_WEEKS
    judged = dense.where("whole").select(
        "area", "crime_cluster", "week_start", "crimes", F.count("*").over(past).alias("weeks"),
        F.sum("crimes").over(past).alias("total"), F.sum(F.col("crimes") * F.col("crimes")).over(past).alias("squares"),
    ).where((F.col("weeks") == n) & (F.col("crimes") >= least))
    # The test in whole numbers, so that rounding can't turn equal into more.
    above, spread = n * F.col("crimes") - F.col("total"), n * F.col("squares") - F.col("total") * F.col("total")
    high = (above > 0) & (above * above * (n - 1) > factor * factor * n * spread)
    return judged.where(high).select(
        "area", "crime_cluster", "week_start", "crimes", (F.col("total") / n).alias("baseline_mean"),
        F.sqrt(spread / (n * (n - 1))).alias("baseline_sd"),
    )


def year_before(first: dt.date, last: dt.date) -> tuple[dt.date, dt.date]:
    """The same period one year earlier. A period of several days that ends
    with February does so there, too."""
    back = lambda d: d.replace(year=d.year - 1, day=min(d.day, 28) if d.month == 2 else d.day)
    february = calendar.monthrange(last.year, 2)[1]
    if first < last and (last.month, last.day) == (2, february):
        return back(first), dt.date(last.year - 1, 2, calendar.monthrange(last.year - 1, 2)[1])
    return back(first), back(last)


def period_comparison(model: model_plan.Model, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Crimes, arrests and juvenile arrests per area in a period (its first and
    last day included) and in the same one a year earlier. By default from 1
    January of the latest year to the latest report."""
    last = last or model.fact.agg(F.max("report_date")).first()[0] or dt.date(1970, 1, 1)
    first = first or last.replace(month=1, day=1)
    periods = {"": (first, last), "_prev": year_before(first, last)}
    within = {end: F.col("report_date").between(*map(F.lit, days)) for end, days in periods.items()}
    rows = model_rows(model, "area", "status", "person_type").where(within[""] | within["_prev"])
    names = {"crimes": "crimes", "arrests": "arrests", "juvenile_arrests": "juvenile"}
    counted = rows.groupBy("area").agg(*[
        F.count_if(M.PREDICATES[m]() & inside).alias((m if not end else short) + end)
        for m, short in names.items() for end, inside in within.items()
    ])
    columns = []
    for measure, short in names.items():
        columns += [measure, f"{short}_prev", M.change(measure, f"{short}_prev").alias(f"{short}_change")]
    return counted.select("area", *columns)
