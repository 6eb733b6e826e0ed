"""Report-page figures over the reporting model.

Each function takes a :class:`~blotter.plans.model.Model`, joins only the
lookups its figure needs (:func:`~blotter.plans.model.wide`), and evaluates
its measures in one aggregation. Everything after the aggregation works on
rows bounded by the number of groups and periods.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter import rules
from blotter.functions import classify, labels
from blotter.operators import joins
from blotter.operators import measures as M
from blotter.operators import ranking
from blotter.plans.model import Model, wide


def model_rows(model: Model, *cols: str) -> DataFrame:
    """Model rows with only the columns a figure uses, plus ``year``."""
    need = list(dict.fromkeys(["report_date", *cols]))
    return wide(model, need).withColumn("year", F.year("report_date"))


def total_crimes(model: Model) -> DataFrame:
    """Total Crimes per area and year."""
    return M.evaluate(model_rows(model, "area"), ["area", "year"], ["crimes"])


def arrest_counts(model: Model) -> DataFrame:
    """Total Arrests and Total Crimes No Arrests per bureau and year."""
    return M.evaluate(model_rows(model, "bureau_lower", "status"), ["bureau_lower", "year"], ["crimes", "arrests", "no_arrests"])


def juvenile_arrests(model: Model) -> DataFrame:
    """Juvenile Arrests per area and year."""
    return M.evaluate(model_rows(model, "area", "status", "person_type"), ["area", "year"], ["juvenile_arrests"])


def sliced_measures(
    model: Model,
    victim_sex: str | None = "F",
    year: int | None = 2022,
    person_type: str | None = "ADULT",
) -> DataFrame:
    """Crimes, arrests and juvenile arrests per area under slicers; the
    juvenile measure replaces the person-type slicer with its own."""
    rows = model_rows(model, "area", "victim_sex", "status", "person_type")
    slicers = {k: v for k, v in (("victim_sex", victim_sex), ("year", year), ("person_type", person_type)) if v is not None}
    measures = {
        "crimes": (F.lit(True), {}),
        "arrests": (classify.is_arrest("status"), {}),
        "juvenile_arrests": (classify.is_arrest("status"), {"person_type": rules.JUVENILE}),
    }
    if "person_type" not in slicers:
        measures["juvenile_arrests"] = (classify.is_arrest("status") & classify.is_juvenile("person_type"), {})
    out = M.slice_measures(rows, ["area"], slicers, measures)
    return out.select("area", *[F.col(c).cast("long").alias(c) for c in ("crimes", "arrests", "juvenile_arrests")])


def cluster_counts_with_total(model: Model) -> DataFrame:
    """Crimes per cluster plus the grand-total row."""
    return M.with_grand_total(model_rows(model, "crime_cluster"), "crime_cluster", {"crimes": M.crimes()})


def crime_share_by_area(model: Model, year: int | None = None) -> DataFrame:
    """Total Crimes %: each area's share of the selected crimes."""
    rows = model_rows(model, "area")
    if year is not None:
        rows = rows.where(F.col("year") == year)
    return M.count_share(rows, ["area"], "crimes")


def arrest_share_by_area(model: Model) -> DataFrame:
    """Total Arrests %: each area's share of all arrests."""
    return M.count_share(model_rows(model, "area", "status"), ["area"], "arrests")


def juvenile_share_by_area(model: Model) -> DataFrame:
    """Juvenile Arrests %: each area's share of all juvenile arrests."""
    return M.count_share(model_rows(model, "area", "status", "person_type"), ["area"], "juvenile_arrests")


def crimes_prev_year(model: Model) -> DataFrame:
    """Total Crimes Prev. Year at month grain per area, across every month of
    the model span."""
    rows = model_rows(model, "area")
    agg = rows.groupBy("area", F.trunc("report_date", "month").alias("month_start")).agg(M.crimes().alias("crimes"))
    out = M.previous_period(agg, ["area"], "month_start", ["crimes"], step="1 month", back_months=12)
    return out.select(
        "area",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "crimes",
        "crimes_prev",
    )


def juvenile_prev_year(model: Model) -> DataFrame:
    """Juvenile Arrests Prev. Year per area and year."""
    yoy = M.year_over_year(model_rows(model, "area", "status", "person_type"), ["area"], "report_date", ["juvenile_arrests"], with_change=False)
    return yoy.select("area", "year", "juvenile_arrests", F.col("juvenile_arrests_prev").alias("juvenile_prev"))


def _yoy(model: Model, group: str, measure: str, cols: Sequence[str], prev_name: str) -> DataFrame:
    yoy = M.year_over_year(model_rows(model, group, *cols), [group], "report_date", [measure])
    return yoy.select(group, "year", measure, F.col(measure + "_prev").alias(prev_name), F.col(measure + "_change").alias("change"))


def crimes_yoy(model: Model) -> DataFrame:
    """Total Crimes % Change per crime cluster and year."""
    return _yoy(model, "crime_cluster", "crimes", [], "crimes_prev")


def arrests_yoy(model: Model) -> DataFrame:
    """Total Arrests % Change per area and year."""
    return _yoy(model, "area", "arrests", ["status"], "arrests_prev")


def juvenile_yoy(model: Model) -> DataFrame:
    """Juvenile Arrest % Change per bureau and year."""
    return _yoy(model, "bureau_lower", "juvenile_arrests", ["status", "person_type"], "juvenile_prev")


def area_year_dashboard(model: Model) -> DataFrame:
    """Crimes, arrests and juvenile arrests per area and year with their
    previous-year values and changes."""
    yoy = M.year_over_year(
        model_rows(model, "area", "status", "person_type"), ["area"], "report_date", ["crimes", "arrests", "juvenile_arrests"]
    )
    return yoy.select(
        "area", "year", "crimes", "arrests", "juvenile_arrests",
        "crimes_prev", "arrests_prev", F.col("juvenile_arrests_prev").alias("juvenile_prev"),
        F.col("crimes_change"), F.col("arrests_change"), F.col("juvenile_arrests_change").alias("juvenile_change"),
    )


def top_areas(model: Model, n: int = 5, start: dt.date = rules.MODEL_START) -> DataFrame:
    """Total Crimes Top N Areas: areas whose dense rank by crimes is within n."""
    rows = model_rows(model, "area").where(F.col("report_date") >= F.lit(start))
    out = ranking.top_n_dense(rows, "area", n, "crimes", "area_rank")
    return out.select("area", "crimes", F.col("area_rank").cast("int"))


def most_common_crime(model: Model) -> DataFrame:
    """Most Common Crime per year, upper-cased, intimate-partner labels
    merged after ranking."""
    out = ranking.most_common(model_rows(model, "crime_description"), "crime_description", ["year"], rules.MOST_COMMON_ALIASES)
    return out.select("year", F.col("top_label").alias("top_crime"), "crimes")


def top_clusters_frequency(model: Model, n: int = 5, clusters: Sequence[str] | None = None) -> DataFrame:
    """Top Clusters Frequency: shares of the top-n clusters by crimes."""
    out = ranking.top_n_share_by(model_rows(model, "crime_cluster"), "crime_cluster", n, "crimes", "crimes", clusters, "cluster_rank")
    return out.select("crime_cluster", "is_total", "cluster_rank", "share")


def top_clusters_arrest_share(model: Model, n: int = 5, clusters: Sequence[str] | None = None) -> DataFrame:
    """Top Clusters Arrests %: arrest shares of the top-n clusters ranked by
    crimes."""
    out = ranking.top_n_share_by(model_rows(model, "crime_cluster", "status"), "crime_cluster", n, "crimes", "arrests", clusters, "cluster_rank")
    return out.select("crime_cluster", "is_total", "cluster_rank", "share")


def _card(model: Model, measure: str, cols: Sequence[str], millions: bool) -> DataFrame:
    rows = model_rows(model, *cols)
    agg = rows.rollup("year").agg(M.MEASURES[measure]().alias(measure), F.grouping("year").alias("_g"))
    return agg.select(
        F.when(F.col("_g") == 0, F.col("year")).alias("year"),
        F.col(measure).cast("long").alias(measure),
        labels.compact_count(measure, millions=millions).alias("label"),
    )


def total_crimes_card(model: Model) -> DataFrame:
    """Total Crimes Card per year and for all years."""
    return _card(model, "crimes", [], True)


def total_arrests_card(model: Model) -> DataFrame:
    """Total Arrests Card per year and for all years (no millions tier)."""
    return _card(model, "arrests", ["status"], False)


def latest_year_titles(model: Model) -> DataFrame:
    """The two Last Year titles from the calendar's latest year."""
    last = model.calendar.agg(F.max("year").cast("string").alias("y"))
    return last.select(
        F.concat(F.col("y"), F.lit(" Total Crimes")).alias("crimes_title"),
        F.concat(F.col("y"), F.lit(" Juvenile Arrests")).alias("juvenile_title"),
    )


def year_range_title(model: Model) -> DataFrame:
    """The Crime Trend title with the calendar's first and last year."""
    span = model.calendar.agg(F.min("year").cast("string").alias("lo"), F.max("year").cast("string").alias("hi"))
    return span.select(F.concat(F.lit("CRIME TREND ["), F.col("lo"), F.lit("-"), F.col("hi"), F.lit("]")).alias("title"))


def top_location_types_by_area(model: Model, n: int = 5) -> DataFrame:
    """The n most frequent premises types in each area."""
    agg = M.evaluate(model_rows(model, "area", "location_type", "loc_type_description"),
                     ["area", "location_type", "loc_type_description"], ["crimes"])
    top = ranking.top_per_group(agg, ["area"], [F.col("crimes").desc(), F.col("location_type").asc()], n, "type_rank")
    return top.select("area", F.col("type_rank").cast("int"), "location_type", "loc_type_description", "crimes")


def street_hotspots(model: Model, n: int = 10) -> DataFrame:
    """The n streets with most reports in each area."""
    rows = model_rows(model, "area", "rounded_street").where(F.col("rounded_street").isNotNull())
    agg = M.evaluate(rows, ["area", "rounded_street"], ["crimes"])
    top = ranking.top_per_group(agg, ["area"], [F.col("crimes").desc(), F.col("rounded_street").asc()], n, "street_rank")
    return top.select("area", F.col("street_rank").cast("int"), "rounded_street", "crimes")


def age_group_profile(model: Model) -> DataFrame:
    """Crimes by victim age group, sex and year."""
    return M.evaluate(model_rows(model, "victim_age_group", "sex_description"), ["year", "victim_age_group", "sex_description"], ["crimes"])


def violent_share_by_area_year(model: Model) -> DataFrame:
    """Share of violent crimes per area and year."""
    rows = model_rows(model, "area", "violent")
    agg = rows.groupBy("area", "year").agg(M.crimes().alias("crimes"), F.count_if(F.col("violent") == rules.VIOLENT).alias("violent"))
    return agg.select("area", "year", "crimes", F.col("violent").cast("long"),
                      (F.col("violent").cast("double") / F.col("crimes").cast("double")).alias("share"))


def firearm_crimes_by_bureau(model: Model) -> DataFrame:
    """Firearm and non-firearm reports per bureau and year."""
    rows = model_rows(model, "bureau_lower", "weapon_type")
    firearm = F.count_if(F.col("weapon_type") == rules.FIREARM)
    agg = rows.groupBy("bureau_lower", "year").agg(firearm.alias("firearm"), M.crimes().alias("crimes"))
    return agg.select("bureau_lower", "year", F.col("firearm").cast("long"),
                      (F.col("crimes") - F.col("firearm")).cast("long").alias("no_firearm"), "crimes")


def ethnicity_group_counts(model: Model) -> DataFrame:
    """Victims per ethnicity group and year, with arrests."""
    return M.evaluate(model_rows(model, "ethnicity_group", "status"), ["ethnicity_group", "year"], ["crimes", "arrests"])


def victim_sex_by_cluster(model: Model) -> DataFrame:
    """Crimes per crime cluster and victim sex."""
    return M.evaluate(model_rows(model, "crime_cluster", "victim_sex"), ["crime_cluster", "victim_sex"], ["crimes"])


def monthly_trend(model: Model) -> DataFrame:
    """Crimes per month and cluster over every month of the model span."""
    rows = model_rows(model, "crime_cluster")
    agg = rows.groupBy("crime_cluster", F.trunc("report_date", "month").alias("m")).agg(M.crimes().alias("crimes"))
    grid = M.dense_periods(agg, ["crime_cluster"], "m", "1 month")
    right = agg.select(F.col("crime_cluster").alias("_c"), F.col("m").alias("_m"), F.col("crimes").alias("_n"))
    joined = grid.join(right, F.col("crime_cluster").eqNullSafe(F.col("_c")) & (F.col("m") == F.col("_m")), "left")
    return joined.select(F.year("m").alias("year"), F.month("m").alias("month"), "crime_cluster",
                         F.coalesce("_n", F.lit(0)).cast("long").alias("crimes"))


def quarterly_arrests(model: Model) -> DataFrame:
    """Crimes, arrests and juvenile arrests per quarter over every quarter of
    the model span."""
    rows = model_rows(model, "status", "person_type")
    names = ["crimes", "arrests", "juvenile_arrests"]
    agg = rows.groupBy(F.trunc("report_date", "quarter").alias("q")).agg(*[M.MEASURES[m]().alias(m) for m in names])
    grid = M.dense_periods(agg, [], "q", "3 months")
    right = agg.select(F.col("q").alias("_q"), *[F.col(m).alias("_" + m) for m in names])
    joined = grid.join(right, F.col("q") == F.col("_q"), "left")
    return joined.select(F.year("q").alias("year"), F.quarter("q").alias("quarter"),
                         *[F.coalesce("_" + m, F.lit(0)).cast("long").alias(m) for m in names])


def intersection_hotspots(model: Model, n: int = 20) -> DataFrame:
    """The n street and cross-street pairs with most reports. Spark keeps a
    running top-n per task (TakeOrderedAndProject) before the final merge."""
    rows = model_rows(model, "rounded_street", "cross_street").where(
        F.col("rounded_street").isNotNull() & F.col("cross_street").isNotNull()
    )
    agg = M.evaluate(rows, ["rounded_street", "cross_street"], ["crimes"])
    order = [F.col("crimes").desc(), F.col("rounded_street").asc(), F.col("cross_street").asc()]
    top = agg.orderBy(*order).limit(n)
    ranked = top.withColumn("pair_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("pair_rank", "rounded_street", "cross_street", "crimes")


def geo_grid_counts(fact: DataFrame, start: dt.date = rules.MODEL_START) -> DataFrame:
    """Reports per 0.01-degree cell and year from the fact's coordinates."""
    rows = fact.where(
        (F.col("report_date") >= F.lit(start)) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    cells = rows.select(
        F.year("report_date").alias("year"),
        (F.floor(F.col("latitude") * 100) / 100).alias("cell_lat"),
        (F.floor(F.col("longitude") * 100) / 100).alias("cell_lon"),
    )
    return cells.groupBy("year", "cell_lat", "cell_lon").agg(M.crimes().alias("crimes"))


def district_crime_density(model: Model, district_dim: DataFrame) -> DataFrame:
    """Reports per district and per unit of its shape area."""
    agg = M.evaluate(model_rows(model, "district"), ["district"], ["crimes"])
    joined = agg.join(district_dim.select("district", "shape_area"), "district", "inner")
    return joined.select(
        "district", "crimes", "shape_area",
        F.try_divide(F.col("crimes").cast("double"), F.nullif(F.col("shape_area"), F.lit(0.0))).alias("density"),
    )


def arrest_rate_by_area_year(model: Model) -> DataFrame:
    """Arrests per crime for each area and year: a rate within the group,
    unlike the dashboard's arrest share, which divides by all arrests."""
    agg = M.evaluate(model_rows(model, "area", "status"), ["area", "year"], ["crimes", "arrests"])
    return agg.withColumn("arrest_rate", F.col("arrests").cast("double") / F.col("crimes").cast("double"))


def district_coverage(model: Model, district_dim: DataFrame) -> DataFrame:
    """Districts of the dimension (the unknown member aside) with no model
    report in a year of the model span: candidates for retired or
    renumbered districts. The district-by-year grid is generated per
    district from the span of the aggregated counts (no join), then the
    years with reports are removed by an anti join on aggregated rows."""
    counts = model_rows(model, "district").groupBy("district", F.make_date("year", F.lit(1), F.lit(1)).alias("y")).agg(
        M.crimes().alias("crimes")
    )
    members = district_dim.select("district", F.lit(None).cast("date").alias("y"), F.lit(0).cast("long").alias("crimes"))
    grid = M.dense_periods(counts.unionByName(members), ["district"], "y", "1 year")
    grid = grid.where(F.col("district") != F.lit(rules.UNKNOWN_DISTRICT))
    seen = counts.select(F.col("district").alias("_d"), F.col("y").alias("_y"))
    empty = grid.join(seen, (grid["district"] == seen["_d"]) & (grid["y"] == seen["_y"]), "left_anti")
    attrs = joins.member_side(district_dim.select(F.col("district").alias("_d"), "area", "bureau"))
    out = empty.join(attrs, empty["district"] == attrs["_d"], "inner")
    return out.select(F.year("y").alias("year"), "district", "area", "bureau")


def filter_context(
    model: Model,
    rows_by: Sequence[str],
    filters: dict[str, object],
    measure_names: Sequence[str] = ("crimes", "arrests", "juvenile_arrests"),
    cross_filter: dict[str, object] | None = None,
) -> DataFrame:
    """Any measure under dashboard filters, with a visual total.

    ``filters`` are page slicers on any wide column (a value or a list;
    text compares without case). ``cross_filter`` is a selection made on
    another visual: it filters what the measures count, but each share keeps
    the page total (page slicers only) as denominator, as a cross-highlighted
    visual does. Output: one row per ``rows_by`` group plus the visual's
    total row (``is_total``), each measure and its share of the page total.
    One ROLLUP aggregation computes both the filtered and the page counts;
    the page total reaches the detail rows through a window over the
    aggregated rows.
    """
    cross_filter = cross_filter or {}
    needed = set(rows_by) | set(filters) | set(cross_filter) | {"status", "person_type"}
    needed.discard("year")
    rows = model_rows(model, *sorted(needed))
    for col, value in filters.items():
        rows = rows.where(M._slicer_predicate(col, value))
    highlight = F.lit(True)
    for col, value in cross_filter.items():
        highlight = highlight & M._slicer_predicate(col, value)
    aggs = []
    for m in measure_names:
        aggs.append(F.count_if(highlight & M.PREDICATES[m]()).alias(m))
        aggs.append(F.count_if(M.PREDICATES[m]()).alias("_page_" + m))
    full = (1 << len(rows_by)) - 1
    agg = rows.rollup(*rows_by).agg(*aggs, F.grouping_id(*rows_by).alias("_gid"))
    agg = agg.where((F.col("_gid") == 0) | (F.col("_gid") == full))
    everything = Window.partitionBy()
    cols = [*rows_by, (F.col("_gid") != 0).alias("is_total")]
    for m in measure_names:
        page_total = F.max(F.when(F.col("_gid") == full, F.col("_page_" + m))).over(everything)
        cols.append(F.col(m).cast("long").alias(m))
        cols.append(F.try_divide(F.col(m).cast("double"), F.nullif(page_total, F.lit(0)).cast("double")).alias(m + "_share"))
    return agg.select(*cols)
