"""Report and check queries over the warehouse inputs.

Every function takes a session and the folder holding the raw inputs
(``reports_archive``, ``reports_current``, ``reporting_districts`` and, for
the refresh queries, ``report_refresh``) and returns a lazy DataFrame; the
whole chain from raw text to figure is one Spark plan, so Catalyst prunes the
columns each figure does not use and shuffles the reports once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import rules
from blotter.plans import jobs
from blotter.plans import model as model_plan
from blotter.plans import patterns, quality, reports
from blotter.plans import star as S
from blotter.sources import store
from blotter.sources.extracts import read_inputs


def build_star(spark: SparkSession, data_dir: str, strict: bool = True) -> S.Star:
    """The star over the raw inputs in ``data_dir``, as one lazy plan."""
    archive, current, districts = read_inputs(spark, data_dir)
    return S.build_star(archive, current, districts, strict)


def load_star(spark: SparkSession, data_dir: str, since_year: int | None = None) -> S.Star:
    """The star for ``data_dir``: the committed build of the warehouse
    store when it is newer than the inputs, else built from the raw inputs
    within the query's own plan."""
    return jobs.current_star(spark, data_dir, since_year) or build_star(spark, data_dir)


_MODELS: dict[tuple, model_plan.Model] = {}


def load_model(spark: SparkSession, data_dir: str) -> model_plan.Model:
    """The reporting model over the star for ``data_dir`` (only the fact
    years the model keeps are read from a committed build). The model of a
    committed build is shaped once per session and reused."""
    star = jobs.current_star(spark, data_dir, rules.MODEL_START.year)
    if star is None:
        return model_plan.build_model(build_star(spark, data_dir))
    key = (id(spark), star.version)
    if key not in _MODELS:
        if len(_MODELS) >= 16:
            _MODELS.pop(next(iter(_MODELS)))
        _MODELS[key] = model_plan.build_model(star)
    return _MODELS[key]


# ------------------------------------------------------------- raw extracts


def extract_union(spark: SparkSession, data_dir: str) -> DataFrame:
    archive, current, _ = read_inputs(spark, data_dir)
    return quality.extract_union(archive, current)


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the committed build when it is fresh, else computed
    from the raw inputs."""
    snap = jobs.fresh_snapshot(spark, data_dir)
    if snap and jobs.QUARANTINE in snap:
        return store.read_current(spark, "", jobs.QUARANTINE, snap=snap).drop(jobs.LOAD_TIME)
    return S.quarantine(build_star(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    archive, current, _ = read_inputs(spark, data_dir)
    return quality.cast_failures(archive, current)


def report_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    archive, current, _ = read_inputs(spark, data_dir)
    return quality.report_key_duplicates(archive, current)


def required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    archive, current, _ = read_inputs(spark, data_dir)
    return quality.required_nulls(archive, current)


def crime_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    archive, current, _ = read_inputs(spark, data_dir)
    return quality.crime_label_conflicts(archive, current)


def victim_age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    archive, current, _ = read_inputs(spark, data_dir)
    return quality.victim_age_outliers(archive, current)


def crime_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    archive, current, _ = read_inputs(spark, data_dir)
    return quality.crime_label_pairs(archive, current)


# --------------------------------------------------------------------- star


def star_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.star_orphans(load_star(spark, data_dir))


def star_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integrity checks over the finished star (the committed build when
    it is fresh), with the label check over the raw extracts."""
    built = jobs.current_star(spark, data_dir)
    if built is None:
        return quality.star_validation(build_star(spark, data_dir, strict=False))
    archive, current, _ = read_inputs(spark, data_dir)
    built.stacked = S.stack_extracts(archive, current)
    return quality.star_validation(built)


def unknown_member_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_member_rates(load_star(spark, data_dir))


def missing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    _, _, districts = read_inputs(spark, data_dir)
    return S.missing_districts(star.reports, districts)


def district_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    _, _, districts = read_inputs(spark, data_dir)
    return S.district_area_names(star.reports, districts)


def district_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    _, _, districts = read_inputs(spark, data_dir)
    return S.district_ranges(S.district_area_names(star.reports, districts))


def inferred_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    _, _, districts = read_inputs(spark, data_dir)
    return S.inferred_districts(star.reports, districts)


def district_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from blotter.operators.dimensions import range_overlaps

    ranges = district_ranges(spark, data_dir)
    return range_overlaps(ranges, ["area", "bureau"])


def _dim(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return load_star(spark, data_dir).dim(name)

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} of the star."
    return run


district_dim = _dim("district_dim")
crime_dim = _dim("crime_dim")
ethnicity_dim = _dim("ethnicity_dim")
sex_dim = _dim("sex_dim")
location_type_dim = _dim("location_type_dim")
weapon_dim = _dim("weapon_dim")
status_dim = _dim("status_dim")


# -------------------------------------------------------------------- model


def calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).calendar


def crime_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).lookup("crime_lookup").select("crime", "crime_description", "crime_cluster")


def crime_violent_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).lookup("crime_lookup").select("crime", "crime_cluster", "violent")


def _lookup(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return load_model(spark, data_dir).lookup(name)

    run.__name__ = name
    run.__doc__ = f"The model's {name.replace('_', ' ')}."
    return run


district_lookup = _lookup("district_lookup")
weapon_lookup = _lookup("weapon_lookup")
status_lookup = _lookup("status_lookup")
sex_lookup = _lookup("sex_lookup")
ethnicity_lookup = _lookup("ethnicity_lookup")
location_type_lookup = _lookup("location_type_lookup")


def wide_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_plan.wide(load_model(spark, data_dir))


# ------------------------------------------------------------------ figures


def _figure(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(load_model(spark, data_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


area_year_dashboard = _figure(reports.area_year_dashboard)
total_crimes = _figure(reports.total_crimes)
arrest_counts = _figure(reports.arrest_counts)
juvenile_arrests = _figure(reports.juvenile_arrests)
sliced_measures = _figure(reports.sliced_measures)
cluster_counts_with_total = _figure(reports.cluster_counts_with_total)
crime_share_by_area = _figure(reports.crime_share_by_area)
arrest_share_by_area = _figure(reports.arrest_share_by_area)
juvenile_share_by_area = _figure(reports.juvenile_share_by_area)
crimes_prev_year = _figure(reports.crimes_prev_year)
juvenile_prev_year = _figure(reports.juvenile_prev_year)
crimes_yoy = _figure(reports.crimes_yoy)
arrests_yoy = _figure(reports.arrests_yoy)
juvenile_yoy = _figure(reports.juvenile_yoy)
top_areas = _figure(reports.top_areas)
most_common_crime = _figure(reports.most_common_crime)
top_clusters_frequency = _figure(reports.top_clusters_frequency)
top_clusters_arrest_share = _figure(reports.top_clusters_arrest_share)
total_crimes_card = _figure(reports.total_crimes_card)
total_arrests_card = _figure(reports.total_arrests_card)
latest_year_titles = _figure(reports.latest_year_titles)
year_range_title = _figure(reports.year_range_title)
top_location_types_by_area = _figure(reports.top_location_types_by_area)
street_hotspots = _figure(reports.street_hotspots)
age_group_profile = _figure(reports.age_group_profile)
violent_share_by_area_year = _figure(reports.violent_share_by_area_year)
firearm_crimes_by_bureau = _figure(reports.firearm_crimes_by_bureau)
ethnicity_group_counts = _figure(reports.ethnicity_group_counts)
victim_sex_by_cluster = _figure(reports.victim_sex_by_cluster)
monthly_trend = _figure(reports.monthly_trend)
quarterly_arrests = _figure(reports.quarterly_arrests)
intersection_hotspots = _figure(reports.intersection_hotspots)
arrest_rate_by_area_year = _figure(reports.arrest_rate_by_area_year)


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_grid_counts(load_star(spark, data_dir).fact)


def district_crime_density(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    return reports.district_crime_density(model_plan.build_model(star), star.dim("district_dim"))


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir, rules.MODEL_START.year)
    return reports.district_coverage(load_model(spark, data_dir), star.dim("district_dim"))


def near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.near_repeats(load_star(spark, data_dir))


crime_spikes = _figure(patterns.crime_spikes)
period_comparison = _figure(patterns.period_comparison)


def model_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table and column of the written reporting model under its display
    name, with rows, missing and distinct values (written first if there is no
    model of the current star)."""
    root = jobs.ensure_model(spark, data_dir)
    snap = store.snapshot(spark, root)
    tables = {}
    for table, (name, columns) in model_plan.DISPLAY_NAMES.items():
        tables[name] = store.read_current(spark, root, table, snap=snap).select([F.col(f"`{c}`") for c in columns.values()])
    return quality.dictionary(tables)


def report_filter_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dashboard visual: crimes, arrests and juvenile arrests per area for
    female victims in 2022 and 2023, cross-highlighted by the Assault
    cluster, with the visual total and shares of the page total."""
    return reports.filter_context(
        load_model(spark, data_dir),
        ["area"],
        {"victim_sex": "F", "year": [2022, 2023]},
        cross_filter={"crime_cluster": "Assault"},
    )
