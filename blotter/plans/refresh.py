"""The weekly refresh: re-pulled rows of the newer extract merged into the
warehouse by report number, the latest pull winning.

Per report number one aggregation keeps, among the valid refresh rows, the
latest ``pulled_at`` with the smallest and the largest raw row at that time
(``max(struct(pulled_at, row))`` and ``min(struct(-pulled_at, row))``). The
two rows agree when the latest pull delivered one version (it wins) and
disagree when it delivered two (the report is quarantined and keeps its
built row). Minimum and maximum are commutative, so the result does not
depend on arrival order or batching, which is what lets the streaming
refresh reach the same fact as the batch upsert.

A merge changes the staging rows of the refreshed reports only. The store
rewrites just the report years those rows leave or enter, and reuses the
year folders of every other year; dimensions are rebuilt from the merged
staging by the build's own rules, so new codes gain members.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import rules
from blotter.operators import joins
from blotter.plans import jobs
from blotter.plans import star as S
from blotter.sources import store
from blotter.sources.extracts import read_inputs, read_refresh, table_path

PULL = "pulled_at"


def _pull_micros(c: str = PULL) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")


def latest_pulls(refresh: DataFrame) -> DataFrame:
    """Per report number of the valid refresh rows: ``crime_key``,
    ``latest`` (struct of pull time and row: the largest row of the latest
    pull) and ``earliest_of_latest`` (the smallest row of the latest pull,
    with the negated pull time)."""
    row = F.struct(*[F.col(c) for c in rules.RAW_COLUMNS])
    valid = refresh.where(S.rejection_reason().isNull() & F.col(PULL).isNotNull())
    keyed = valid.select(S.report_number("dr_no").alias("crime_key"), F.col(PULL), _pull_micros().alias("_t"), row.alias("row"))
    return keyed.groupBy("crime_key").agg(
        F.max(F.struct(F.col("_t").alias("t"), F.col("row"))).alias("hi"),
        F.min(F.struct((-F.col("_t")).alias("t"), F.col("row"))).alias("lo"),
    )


def resolve(pulls: DataFrame) -> DataFrame:
    """``crime_key``, ``conflict`` (the latest pull holds two versions) and
    the winning raw columns (NULL for conflicts)."""
    conflict = ~F.col("lo.row").eqNullSafe(F.col("hi.row"))
    return pulls.select(
        "crime_key",
        conflict.alias("conflict"),
        F.col("hi.t").alias("pull_micros"),
        *[F.when(~conflict, F.col("hi.row")[c]).alias(c) for c in rules.RAW_COLUMNS],
    )


def winners(resolved: DataFrame) -> DataFrame:
    """Staging rows of the reports whose latest pull agrees."""
    return S.parse_reports(resolved.where(~F.col("conflict")).select("crime_key", *rules.RAW_COLUMNS))


def merge_staging(current: DataFrame, base: DataFrame, resolved: DataFrame) -> DataFrame:
    """Staging after a refresh: refreshed reports take their winning row;
    quarantined reports fall back to their built (``base``) row; all other
    rows are unchanged."""
    touched = joins.counted_side(resolved.select(F.col("crime_key").alias("_k")))
    kept = current.join(touched, current["crime_key"] == touched["_k"], "left_anti")
    won = winners(resolved)
    conflicts = joins.counted_side(resolved.where(F.col("conflict")).select(F.col("crime_key").alias("_c")))
    restored = base.join(conflicts, base["crime_key"] == conflicts["_c"], "left_semi")
    return kept.unionByName(won).unionByName(restored)


def merged_star(archive: DataFrame, current: DataFrame, districts: DataFrame, refresh: DataFrame) -> tuple[S.Star, DataFrame]:
    """The star after applying ``refresh`` to a fresh build, as lazy
    DataFrames, with the resolved refresh keys."""
    base = S.build_star(archive, current, districts)
    resolved = resolve(latest_pulls(refresh))
    staging = merge_staging(base.reports, base.reports, resolved)
    labels = base.stacked.select(*rules.RAW_COLUMNS).unionByName(refresh.select(*rules.RAW_COLUMNS))
    merged = jobs.star_from_staging(staging, labels, districts)
    return merged, resolved


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    archive, current, districts = read_inputs(spark, data_dir)
    return archive, current, districts, read_refresh(spark, table_path(data_dir, "report_refresh"))


# -------------------------------------------------------------- store merges


def touched_years(current: DataFrame, base: DataFrame, resolved: DataFrame, purged: Sequence[int] = ()) -> list[str]:
    """Report years whose staging rows a refresh changes: years the refreshed
    reports leave (current rows) or enter (winning rows and restored built
    rows), and years that hold ``purged`` crime codes. A small, bounded set
    collected to the driver."""
    keys = resolved.select(F.col("crime_key").alias("_k"), "conflict")
    leaving = current.join(keys, current["crime_key"] == keys["_k"], "left_semi").select(F.year("report_date").alias("y"))
    entering = winners(resolved).select(F.year("report_date").alias("y"))
    conflicts = keys.where(F.col("conflict"))
    restored = base.join(conflicts, base["crime_key"] == conflicts["_k"], "left_semi").select(F.year("report_date").alias("y"))
    changed = leaving.unionByName(entering).unionByName(restored)
    if purged:
        changed = changed.unionByName(current.where(F.col("main_crime").isin(list(purged))).select(F.year("report_date").alias("y")))
    years = changed.distinct().collect()
    return sorted(str(r["y"]) for r in years if r["y"] is not None)


def merge_entries(
    spark: SparkSession,
    root: str,
    version: str,
    current: Mapping[str, list],
    base: list,
    resolved: DataFrame,
    label_rows: DataFrame,
    districts: DataFrame,
    purged: Sequence[int] = (),
) -> dict[str, list]:
    """Merges resolved refresh keys into the star tables in ``current`` and
    removes reports of the ``purged`` crime codes. Writes new files under
    ``root`` and returns the merged star's entries; nothing is committed.

    Only the touched report years of the staging and the fact are rewritten;
    dimensions are rebuilt from the merged staging. ``base``: staging entries
    as built, for reports whose latest pull disagrees with itself. Merging the
    same keys again yields the same rows."""
    at = jobs.load_time_now()
    cur_entries = current[jobs.STAGING]
    # The resolved keys feed several steps; writing them once cuts their
    # lineage back to the refresh scan and aggregation.
    resolved = store.read_entries(spark, store.write_table(resolved, root, "_refresh_resolved", version))
    staging, built = store.read_entries(spark, cur_entries), store.read_entries(spark, base)
    # Finding the touched years scans only key, crime and date columns; the
    # merge itself then opens just the folders of those years.
    narrow = ("crime_key", "report_date", "main_crime")
    years = touched_years(staging.select(*narrow), built.select(*narrow), resolved, purged)

    def kept(entries: list) -> list:
        return [(p, path) for p, path in entries if p not in years]

    def touched(entries: list, table: DataFrame) -> DataFrame:
        parts = [(p, path) for p, path in entries if p in years]
        return store.read_entries(spark, parts) if parts else table.limit(0)

    new_staging, new_fact = [], []
    if years:
        merged = merge_staging(touched(cur_entries, staging), touched(base, built), resolved)
        merged = merged.where(F.year("report_date").cast("string").isin(years) & ~F.col("main_crime").isin(list(purged)))
        new_staging = store.write_partitioned(merged, root, jobs.STAGING, version)
    if new_staging:
        fact = S.fact_from_reports(store.read_entries(spark, new_staging))
        new_fact = store.write_partitioned(jobs.add_load_timestamp(fact, at), root, "fact", version)
    entries = {jobs.STAGING: kept(cur_entries) + new_staging, "fact": kept(current["fact"]) + new_fact}
    star = jobs.star_from_staging(store.read_entries(spark, entries[jobs.STAGING]), label_rows, districts)
    tasks = {
        name: (lambda name=name, dim=dim: store.write_table(jobs.add_load_timestamp(dim, at), root, name, version))
        for name, dim in star.dims.items()
    }
    quarantined = resolved.where(F.col("conflict")).select("crime_key", F.lit("conflict").alias("reason"))
    tasks["refresh_quarantine"] = lambda: store.write_table(
        jobs.add_load_timestamp(quarantined, at), root, "refresh_quarantine", version
    )
    return entries | jobs.run_concurrently(tasks)


def apply_refresh(
    spark: SparkSession,
    root: str,
    resolved: DataFrame,
    base_version: str,
    label_rows: DataFrame,
    districts: DataFrame,
    marks: Mapping[str, list] | None = None,
) -> str:
    """Merges resolved refresh keys into the current build under ``root``,
    checks the merged star's keys and commits it as a new version, together
    with ``marks`` (further manifest entries)."""
    version = store.new_version()
    current = {t: store.current_entries(spark, root, t) for t in (jobs.STAGING, "fact")}
    base = store.entries_at(spark, root, jobs.STAGING, base_version)
    entries = merge_entries(spark, root, version, current, base, resolved, label_rows, districts)
    jobs.validate_written(spark, entries)
    store.commit(spark, root, version, entries | dict(marks or {}))
    return version


def label_rows(archive: DataFrame, current: DataFrame, refresh: DataFrame) -> DataFrame:
    """The raw rows that carry crime labels: both extracts and the re-pulls."""
    return S.stack_extracts(archive, current).select(*rules.RAW_COLUMNS).unionByName(refresh.select(*rules.RAW_COLUMNS))


def weekly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the star, merges ``report_refresh`` into it (latest pull wins,
    conflicting latest pulls quarantined, only touched years rewritten) and
    returns the merged fact."""
    archive, current, districts, refresh = _inputs(spark, data_dir)
    root = store.default_root(spark, data_dir, "upsert")
    base_version = jobs.branch_star(spark, data_dir, root)
    resolved = resolve(latest_pulls(refresh))
    apply_refresh(spark, root, resolved, base_version, label_rows(archive, current, refresh), districts)
    return jobs.read_star(spark, root).fact


def refresh_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers whose latest pull delivered two or more different
    versions: one row per version with its status text and copies, so the
    source can be asked to correct them. The conflicting keys come from the
    per-report aggregation; only their rows are revisited."""
    _, _, _, refresh = _inputs(spark, data_dir)
    conflicts = resolve(latest_pulls(refresh)).where(F.col("conflict")).select(
        F.col("crime_key").alias("_k"), F.col("pull_micros").alias("_t")
    )
    valid = refresh.where(S.rejection_reason().isNull() & F.col(PULL).isNotNull()).select(
        S.report_number("dr_no").alias("crime_key"), _pull_micros().alias("_t"), PULL, *rules.RAW_COLUMNS
    )
    latest = valid.join(conflicts, (valid["crime_key"] == conflicts["_k"]) & (valid["_t"] == conflicts["_t"]), "left_semi")
    return latest.groupBy("crime_key", PULL, *rules.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).select(
        "crime_key", PULL, "status", "status_desc", "copies"
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(old status, new status, reports) for built reports that the refresh
    re-pulls, quarantined keys left out."""
    archive, current, districts, refresh = _inputs(spark, data_dir)
    base = jobs.current_star(spark, data_dir) or S.build_star(archive, current, districts)
    resolved = resolve(latest_pulls(refresh))
    new = S.fact_from_reports(winners(resolved)).select("crime_key", F.col("status").alias("new_status"))
    old = base.fact.select("crime_key", F.col("status").alias("old_status"))
    pairs = old.join(new, "crime_key", "inner")
    return pairs.groupBy("old_status", "new_status").agg(F.count(F.lit(1)).alias("reports"))


def refresh_year_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report year of the cleaned refresh rows: rows, distinct report
    numbers, and those not yet in the built fact."""
    archive, current, districts, refresh = _inputs(spark, data_dir)
    base = jobs.current_star(spark, data_dir) or S.build_star(archive, current, districts)
    distinct_rows = refresh.select(*rules.RAW_COLUMNS, PULL).distinct()
    cleaned = distinct_rows.where(S.rejection_reason().isNull()).select(
        S.report_number("dr_no").alias("crime_key"), F.year(S.parse.report_date("date_rptd")).alias("year")
    )
    known = base.fact.select(F.col("crime_key").alias("_k"))
    flagged = cleaned.join(known, cleaned["crime_key"] == known["_k"], "left").withColumn("_new", F.col("_k").isNull())
    per_key = flagged.groupBy("year", "crime_key").agg(F.count(F.lit(1)).alias("n"), F.max("_new").alias("new"))
    return per_key.groupBy("year").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.count_if(F.col("new")).cast("long").alias("new_keys"),
    )


def incremental_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the star and its model, applies the weekly refresh, then
    rewrites only the touched model years and rebuilds lookups and calendar;
    returns the model fact, equal to a full model build on the merged
    fact."""
    archive, current, districts, refresh = _inputs(spark, data_dir)
    root = store.default_root(spark, data_dir, "incremental")
    base_version = jobs.branch_star(spark, data_dir, root)
    if not jobs.branch_model(spark, data_dir, root):
        jobs.write_model(spark, jobs.read_star(spark, root), root)
    before = {p: path for p, path in store.current_entries(spark, root, "fact")}
    resolved = resolve(latest_pulls(refresh))
    apply_refresh(spark, root, resolved, base_version, label_rows(archive, current, refresh), districts)
    after = {p: path for p, path in store.current_entries(spark, root, "fact")}
    changed = sorted(p for p in after if before.get(p) != after[p]) + sorted(p for p in before if p not in after)
    write_model_years(spark, root, changed)
    return jobs.read_model_fact(spark, root)


def write_model_years(spark: SparkSession, root: str, years: list[str], start: dt.date = rules.MODEL_START) -> str:
    """Rewrites the model fact for ``years`` from the current star, keeps
    the other model years, and rebuilds lookups and calendar."""
    version = store.new_version()
    kept = [(p, path) for p, path in store.current_entries(spark, root, "model_fact") if p not in years]
    entries = jobs.model_entries(jobs.read_star(spark, root), root, version, start, years)
    store.commit(spark, root, version, entries | {"model_fact": kept + entries["model_fact"]})
    return version
