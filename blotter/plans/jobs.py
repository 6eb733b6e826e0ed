"""Jobs that write the warehouse: star build, model refresh and the key
maintenance jobs.

Each job writes a new version into a store (see :mod:`blotter.sources.store`)
and commits it only after its checks pass, so a failed build never becomes
current. The star build first writes its cleaned staging table and derives
the fact and all dimensions from that written table: the lineage back to the
raw extracts is cut, and losing executors later only recomputes from the
staging, not from the raw scan and conflict aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import rules
from blotter.operators import integrity, joins
from blotter.plans import model as model_plan
from blotter.plans import quality
from blotter.plans import star as S
from blotter.sources import store
from blotter.sources.extracts import read_inputs

STAR_TABLES = ("fact", *S.DIMENSION_KEYS)
LOAD_TIME = "load_time"
STAGING = "_reports"
QUARANTINE = "quarantine"


def run_concurrently(tasks: Mapping[str, Callable[[], list]], workers: int = 4) -> dict[str, list]:
    """Runs independent Spark writes from a few driver threads, so their
    small jobs overlap instead of queueing; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def add_load_timestamp(df: DataFrame, at: dt.datetime | None = None, column: str = LOAD_TIME) -> DataFrame:
    """Stamps every row with one load time (the current local time when not
    given)."""
    stamp = F.lit(at).cast("timestamp_ntz") if at is not None else F.localtimestamp()
    return df.withColumn(column, stamp)


def load_time_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def star_from_staging(reports: DataFrame, stacked: DataFrame, districts: DataFrame, strict: bool = True) -> S.Star:
    """A star over an already cleaned staging table."""
    fact = S.fact_from_reports(reports)
    dims = S.star_dimensions(reports, fact, stacked, districts, strict)
    return S.Star(stacked=stacked, repeated=None, reports=reports, fact=fact, dims=dims)


def write_star(spark: SparkSession, archive: DataFrame, current: DataFrame, districts: DataFrame, root: str,
               at: dt.datetime | None = None) -> str:
    """Builds the star from the raw inputs into a new version under
    ``root``: staging, fact (partitioned by report year), seven dimensions
    and the quarantine, every row stamped with one load time. Integrity
    checks run on the written tables; any violation raises
    :class:`~blotter.operators.integrity.IntegrityError` and the version is
    not committed. Returns the version id."""
    at = at or load_time_now()
    version = store.new_version()
    inputs = store.fingerprint(spark, [archive, current, districts])
    full = S.build_star(archive, current, districts)
    entries = run_concurrently({
        STAGING: lambda: store.write_partitioned(full.reports, root, STAGING, version),
        QUARANTINE: lambda: store.write_table(add_load_timestamp(S.quarantine(full), at), root, QUARANTINE, version),
    })
    staged = spark.read.parquet(*[p for _, p in entries[STAGING]]) if entries[STAGING] else full.reports.limit(0)
    written = star_from_staging(staged, full.stacked, districts)
    tasks = {"fact": lambda: store.write_partitioned(add_load_timestamp(written.fact, at), root, "fact", version)}
    for name, dim in written.dims.items():
        tasks[name] = lambda name=name, dim=dim: store.write_table(add_load_timestamp(dim, at), root, name, version)
    entries.update(run_concurrently(tasks))
    validate_written(spark, entries)
    store.commit(spark, root, version, entries | {store.INPUTS: [(inputs, root)]})
    return version


def _read_entries(spark: SparkSession, entries: list) -> DataFrame:
    return spark.read.parquet(*[p for _, p in entries])


def validate_written(spark: SparkSession, entries: Mapping[str, list]) -> None:
    """Checks keys and required columns of the star tables that are about to
    be committed; a violation raises
    :class:`~blotter.operators.integrity.IntegrityError`."""
    # Labels were enforced while the dimensions were written (a second
    # description fails that job), so only the written keys are checked here.
    checks = quality.star_validation(star_of(spark, entries), labels=False)
    integrity.fail_on_violations(checks)


def star_of(spark: SparkSession, entries: Mapping[str, list]) -> S.Star:
    """The star in written tables, committed or not, without load times."""
    fact = _read_entries(spark, entries["fact"]).select(*S.FACT_COLUMNS)
    dims = {name: _read_entries(spark, entries[name]).drop(LOAD_TIME) for name in S.DIMENSION_KEYS}
    return S.Star(stacked=None, repeated=None, reports=None, fact=fact, dims=dims)


def read_star(spark: SparkSession, root: str, since_year: int | None = None,
              snap: dict | None = None) -> S.Star:
    """The current star of a store, without load times. With
    ``since_year`` only the fact and staging years from then on are read."""
    snap = snap if snap is not None else store.snapshot(spark, root)
    fact = store.read_current(spark, root, "fact", min_partition=since_year, snap=snap)
    dims = {name: store.read_current(spark, root, name, snap=snap).drop(LOAD_TIME) for name in S.DIMENSION_KEYS}
    staging = None
    if STAGING in snap:
        staging = store.read_current(spark, root, STAGING, min_partition=since_year, snap=snap)
    return S.Star(stacked=None, repeated=None, reports=staging, fact=fact.select(*S.FACT_COLUMNS), dims=dims,
                  version=f"{root}@{'|'.join(snap[t]['version'] for t in STAR_TABLES if t in snap)}@{since_year}")


#: Store that the reports read, if the caller has chosen one.
_SELECTED: ContextVar[str | None] = ContextVar("selected_store", default=None)


@contextmanager
def reading(root: str) -> Iterator[None]:
    """Within this context every report starts from the star committed under
    ``root``, for instance a published one, not from that of its inputs."""
    token = _SELECTED.set(root)
    try:
        yield
    finally:
        _SELECTED.reset(token)


def fresh_snapshot(spark: SparkSession, data_dir: str) -> dict[str, dict] | None:
    """The warehouse store's tables for ``data_dir`` when they were built from
    the files that are there now (by this version of the library)."""
    snap = store.snapshot(spark, store.default_root(spark, data_dir))
    if "fact" in snap and store.is_fresh(snap, store.fingerprint(spark, list(read_inputs(spark, data_dir)))):
        return snap
    return None


def current_star(spark: SparkSession, data_dir: str, since_year: int | None = None) -> S.Star | None:
    """The star of the selected store (see :func:`reading`), else the committed
    star for ``data_dir`` when it is fresh; None otherwise."""
    if selected := _SELECTED.get():
        return read_star(spark, selected, since_year)
    snap = fresh_snapshot(spark, data_dir)
    return read_star(spark, store.default_root(spark, data_dir), since_year, snap) if snap else None


def branch_model(spark: SparkSession, data_dir: str, root: str) -> bool:
    """Commits the warehouse store's current model tables under ``root``
    without copying when they are at least as new as its star; False when
    there is no such model."""
    main = store.default_root(spark, data_dir)
    snap = store.snapshot(spark, main)
    if not all(t in snap for t in MODEL_TABLES) or "fact" not in snap:
        return False
    if snap["model_fact"]["committed_at"] < snap["fact"]["committed_at"]:
        return False
    store.commit(spark, root, store.new_version(), {t: snap[t]["entries"] for t in MODEL_TABLES})
    return True


def branch_star(spark: SparkSession, data_dir: str, root: str) -> str:
    """A base version of the star under ``root`` for a job that changes it
    (refresh, renumbering, purge). When the warehouse store holds a fresh
    build of ``data_dir``, its current entries are committed under ``root``
    without copying a file (builds are immutable); otherwise the star is
    built into ``root``. Returns the base version id."""
    snap = fresh_snapshot(spark, data_dir)
    if snap and all(t in snap for t in (*STAR_TABLES, STAGING)):
        version = store.new_version()
        tables = (*STAR_TABLES, STAGING, QUARANTINE)
        store.commit(spark, root, version, {t: snap[t]["entries"] for t in tables if t in snap})
        return version
    archive, current, districts = read_inputs(spark, data_dir)
    return write_star(spark, archive, current, districts, root)


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the star from the inputs in ``data_dir`` into the
    session's warehouse store; returns the committed fact."""
    archive, current, districts = read_inputs(spark, data_dir)
    root = store.default_root(spark, data_dir)
    write_star(spark, archive, current, districts, root)
    return read_star(spark, root).fact


# ------------------------------------------------------------------- the model

MODEL_TABLES = ("model_fact", "calendar", *model_plan._WIDE_SOURCES)


def write_model(spark: SparkSession, star: S.Star, root: str, start: dt.date = rules.MODEL_START) -> str:
    """Writes the reporting model of ``star`` as a new version: the model
    fact (partitioned by report year), the lookups without load time and the
    calendar, all under their display names."""
    version = store.new_version()
    store.commit(spark, root, version, model_entries(star, root, version, start))
    return version


def model_entries(star: S.Star, root: str, version: str, start: dt.date = rules.MODEL_START,
                  years: Sequence[str] | None = None) -> dict[str, list]:
    """Writes the model's tables and returns their entries, not yet committed.
    With ``years`` the model fact is written for these report years only."""
    built = model_plan.build_model(star, start)
    fact = built.fact if years is None else built.fact.where(F.year("report_date").cast("string").isin(list(years)))
    tasks = {
        "model_fact": lambda: store.write_partitioned(display_names(fact, "model_fact"), root, "model_fact", version, "Report Date"),
        "calendar": lambda: store.write_table(display_names(built.calendar, "calendar"), root, "calendar", version),
    }
    for name, lk in built.lookups.items():
        tasks[name] = lambda name=name, lk=lk: store.write_table(display_names(lk, name), root, name, version)
    return run_concurrently(tasks)


def display_names(df: DataFrame, table: str) -> DataFrame:
    """The columns of a model table under the names that report pages show."""
    return df.select([F.col(c).alias(name) for c, name in model_plan.DISPLAY_NAMES[table][1].items()])


def read_model_fact(spark: SparkSession, root: str) -> DataFrame:
    """The current model fact with its column names in snake case."""
    names = model_plan.DISPLAY_NAMES["model_fact"][1]
    return store.read_current(spark, root, "model_fact").select([F.col(f"`{names[c]}`").alias(c) for c in model_plan.MODEL_COLUMNS])


def ensure_star(spark: SparkSession, data_dir: str) -> str:
    """The warehouse store root for ``data_dir``, holding a star at least as
    new as the inputs (built now if it is missing or stale)."""
    root = store.default_root(spark, data_dir)
    if fresh_snapshot(spark, data_dir) is None:
        archive, current, districts = read_inputs(spark, data_dir)
        write_star(spark, archive, current, districts, root)
    return root


def ensure_model(spark: SparkSession, data_dir: str) -> str:
    """Like :func:`ensure_star`, with a model written from that star."""
    root = ensure_star(spark, data_dir)
    snap = store.snapshot(spark, root)
    if "model_fact" not in snap or snap["model_fact"]["version"] < snap["fact"]["version"]:
        write_model(spark, read_star(spark, root), root)
    return root


def model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes the reporting model over the current star (building the star
    first when it is missing or stale); returns the committed model fact."""
    root = ensure_star(spark, data_dir)
    write_model(spark, read_star(spark, root), root)
    return read_model_fact(spark, root)


# ------------------------------------------------------------- key maintenance


def recode_members(star: S.Star, dim_name: str, fact_key: str, mapping: DataFrame) -> S.Star:
    """Renumbers members of one dimension by ``mapping`` (``old``, ``new``)
    and carries the new keys into the fact (a cascading key update). A new
    key equal to a member that is not renumbered fails the job."""
    dim_key = S.DIMENSION_KEYS[dim_name]
    dim = star.dim(dim_name)
    new_dim = integrity.cascade_update(dim, dim_key, mapping)
    new_dim = integrity.guard_unique(new_dim, dim_key, f"{dim_name}: a renumbered key collides with an existing member")
    fact = integrity.cascade_update(star.fact, fact_key, mapping)
    dims = dict(star.dims)
    dims[dim_name] = new_dim
    return S.Star(stacked=star.stacked, repeated=star.repeated, reports=star.reports, fact=fact, dims=dims)


def purge_members(star: S.Star, dim_name: str, fact_key: str, codes: DataFrame) -> S.Star:
    """Deletes members of one dimension and, cascading, all their facts."""
    dim_key = S.DIMENSION_KEYS[dim_name]
    codes = joins.member_side(codes)
    dims = dict(star.dims)
    dims[dim_name] = integrity.cascade_delete(star.dim(dim_name), codes, dim_key, "code")
    fact = integrity.cascade_delete(star.fact, codes, fact_key, "code")
    return S.Star(stacked=star.stacked, repeated=star.repeated, reports=star.reports, fact=fact, dims=dims)


def write_changed(spark: SparkSession, star: S.Star, root: str, tables: Iterable[str], at: dt.datetime | None = None) -> str:
    """Commits new versions of the given star tables (the others stay
    current as they are) once the keys of the whole star are checked."""
    at = at or load_time_now()
    version = store.new_version()
    entries = {}
    for t in tables:
        if t == "fact":
            entries[t] = store.write_partitioned(add_load_timestamp(star.fact, at), root, "fact", version)
        elif t == STAGING:
            entries[t] = store.write_partitioned(star.reports.drop(store.PARTITION_COLUMN), root, STAGING, version)
        else:
            entries[t] = store.write_table(add_load_timestamp(star.dim(t), at), root, t, version)
    snap = store.snapshot(spark, root)
    validate_written(spark, {t: snap[t]["entries"] for t in STAR_TABLES if t in snap} | entries)
    store.commit(spark, root, version, entries)
    return version


def district_recode(spark: SparkSession, data_dir: str, mapping: DataFrame | None = None) -> DataFrame:
    """Renumbers districts (default: 101..199 become d + 10000) in the
    dimension and, cascading, in the fact; commits both and returns
    (crime_key, district) of the new fact."""
    root = store.default_root(spark, data_dir, "recode")
    branch_star(spark, data_dir, root)
    star = read_star(spark, root)
    if mapping is None:
        mapping = spark.range(101, 200).select(F.col("id").alias("old"), (F.col("id") + 10000).alias("new"))
    changed = recode_members(star, "district_dim", "district", mapping)
    write_changed(spark, changed, root, ["fact", "district_dim"])
    return read_star(spark, root).fact.select("crime_key", "district")


def crime_code_purge(spark: SparkSession, data_dir: str, codes: Iterable[int] = (946,)) -> DataFrame:
    """Deletes crime types and, cascading, their reports; commits the new
    fact and crime dimension and returns (crime_key, main_crime)."""
    root = store.default_root(spark, data_dir, "purge")
    branch_star(spark, data_dir, root)
    star = read_star(spark, root)
    gone = spark.createDataFrame([(int(c),) for c in codes], "code smallint")
    changed = purge_members(star, "crime_dim", "main_crime", gone)
    # Out of the staging rows too, or the next merge would bring them back.
    changed.reports = integrity.cascade_delete(star.reports, joins.member_side(gone), "main_crime", "code")
    write_changed(spark, changed, root, ["fact", "crime_dim", STAGING])
    return read_star(spark, root).fact.select("crime_key", "main_crime")
