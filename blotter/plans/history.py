"""Every version of a report over the weekly pulls.

The history is a table of validity intervals. Beside its own start, a version
keeps the times of later pulls that delivered it unchanged. So a pull that
arrives late can be put between older and newer ones, and the history comes out
the same in whatever order pulls are added. Adding pulls rewrites only the
report years that their reports have been in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions import classify
from blotter.operators import joins
from blotter.plans import jobs
from blotter.plans import star as S
from blotter.plans.refresh import PULL
from blotter.sources import store
from blotter.sources.extracts import read_inputs, read_refresh, table_path

HISTORY = "report_history"
COLUMNS = ("crime_key", "valid_from", "valid_to", "is_current", *S.FACT_COLUMNS[1:])

_VALUES = S.FACT_COLUMNS[1:]


def pulled_reports(refresh: DataFrame) -> DataFrame:
    """Staging rows of every report in every pull, with ``pulled_at``. A pull
    with differing valid rows of a report is passed over for that report."""
    row = F.struct(*rules.RAW_COLUMNS)
    valid = refresh.where(S.rejection_reason().isNull() & F.col(PULL).isNotNull())
    pulls = valid.groupBy(S.report_number("dr_no").alias("crime_key"), PULL).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    agreed = pulls.where(F.col("low").eqNullSafe(F.col("high"))).select("crime_key", PULL, "low.*")
    return agreed.select(*S.staging_columns(), PULL)


def observed(refresh: DataFrame) -> DataFrame:
    """Fact rows of every report in every pull, with the pull's time as ``at``."""
    reports = pulled_reports(refresh)
    return S.fact_from_reports(reports, PULL).withColumnRenamed(PULL, "at")


def versions(observations: DataFrame) -> DataFrame:
    """The history of observed fact rows (``at`` is NULL for a built row),
    with the times that confirmed each version. One row for each report and
    pull is sorted by report; the three steps share one shuffle."""
    in_order = Window.partitionBy("crime_key").orderBy(F.col("at").asc_nulls_first())
    value = F.struct(*_VALUES)
    begins = F.lag(value).over(in_order).eqNullSafe(value)
    numbered = observations.dropDuplicates(["crime_key", "at"]).withColumn("begins", (~begins).cast("int"))
    numbered = numbered.withColumn("version", F.sum("begins").over(in_order))
    merged = numbered.groupBy("crime_key", "version").agg(
        F.min(F.struct("at")).alias("start"), F.sort_array(F.collect_list("at")).alias("seen"), F.min(value).alias("value")
    )
    by_version = Window.partitionBy("crime_key").orderBy("version")
    following = F.lead("start").over(by_version)
    return merged.select(
        "crime_key", F.col("start.at").alias("valid_from"), following["at"].alias("valid_to"),
        following.isNull().alias("is_current"), "value.*", "seen",
    )


def observations_of(history: DataFrame) -> DataFrame:
    """The observed rows that a history was made of."""
    built = F.when(F.col("valid_from").isNull(), F.array(F.lit(None).cast("timestamp_ntz")))
    times = F.concat(F.coalesce(built, F.array().cast("array<timestamp_ntz>")), "seen")
    return history.select(*S.FACT_COLUMNS, F.explode(times).alias("at"))


def start_history(spark: SparkSession, fact: DataFrame, root: str) -> str:
    """Writes a history that holds the built reports alone."""
    version = store.new_version()
    no_time = F.lit(None).cast("timestamp_ntz")
    # The fact has each report once, so every row is a version.
    built = fact.select(
        "crime_key", no_time.alias("valid_from"), no_time.alias("valid_to"), F.lit(True).alias("is_current"),
        *_VALUES, F.array().cast("array<timestamp_ntz>").alias("seen"),
    )
    store.commit(spark, root, version, {HISTORY: store.write_partitioned(built, root, HISTORY, version)})
    return version


def add_pulls(spark: SparkSession, refresh: DataFrame, root: str) -> str:
    """Adds whole pulls, in any order, to the history under ``root``. Adding a
    pull again changes nothing."""
    version = store.new_version()
    entries = store.current_entries(spark, root, HISTORY)
    history = store.read_entries(spark, entries).drop(store.PARTITION_COLUMN)
    new = store.read_entries(spark, store.write_table(observed(refresh), root, "_pulled", version))
    keys = joins.counted_side(new.select("crime_key").distinct())
    known = history.join(keys, "crime_key", "left_semi")
    changed = versions(observations_of(known).unionByName(new))
    changed = store.read_entries(spark, store.write_table(changed, root, "_changed", version))
    dates = known.select("report_date").unionByName(changed.select("report_date"))
    years = {str(r.year) for r in dates.select(F.year("report_date").alias("year")).distinct().collect()}
    kept = [(p, path) for p, path in entries if p not in years]
    rewritten = [(p, path) for p, path in entries if p in years]
    if rewritten:
        rest = store.read_entries(spark, rewritten).drop(store.PARTITION_COLUMN)
        changed = changed.unionByName(rest.join(keys, "crime_key", "left_anti"))
    new_entries = store.write_partitioned(changed, root, HISTORY, version) if years else []
    store.commit(spark, root, version, {HISTORY: kept + new_entries})
    return version


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The current history; for the fact as of a time, keep the rows whose
    interval holds it."""
    return store.read_current(spark, root, HISTORY).select(*COLUMNS)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the history of all reports of ``data_dir``: the built star, all
    pulls but the latest in one step, then the latest."""
    root = store.default_root(spark, data_dir, "history")
    star = jobs.read_star(spark, jobs.ensure_star(spark, data_dir))
    refresh = read_refresh(spark, table_path(data_dir, "report_refresh"))
    start_history(spark, star.fact, root)
    latest = refresh.agg(F.max(PULL)).first()[0]
    if latest is not None:
        add_pulls(spark, refresh.where(F.col(PULL) < F.lit(latest)), root)
        add_pulls(spark, refresh.where(F.col(PULL) == F.lit(latest)), root)
    return read_history(spark, root)


def arrest_lag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a report's date to the pull that first shows an arrest, per
    area and year. Reports that the built star already holds with an arrest
    are left out, as no pull shows when it came."""
    star = jobs.read_star(spark, jobs.ensure_star(spark, data_dir))
    _, _, districts = read_inputs(spark, data_dir)
    pulled = pulled_reports(read_refresh(spark, table_path(data_dir, "report_refresh")))
    place = ("area_code", "area_name", "district")
    areas = S.district_dim(star.reports.select(*place).unionByName(pulled.select(*place)), districts).select("district", "area")
    arrests = S.fact_from_reports(pulled, PULL).where(classify.is_arrest("status"))
    known = star.fact.where(classify.is_arrest("status")).select("crime_key")
    first = arrests.join(known, "crime_key", "left_anti").groupBy("crime_key").agg(
        F.min(F.struct(PULL, "report_date", "district")).alias("first")
    ).select("first.*")
    lag = F.date_diff(F.to_date(PULL), "report_date")
    return first.join(areas, "district", "left").groupBy("area", F.year("report_date").alias("year")).agg(
        F.count("*").alias("arrests"), F.avg(lag).alias("mean_days"), F.median(lag).alias("median_days")
    )
