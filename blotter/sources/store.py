"""Versioned Parquet storage for builds of the warehouse.

A build never overwrites or deletes earlier files. Every write goes into a
new version folder, and a version becomes current only when its entries are
appended to the store's manifest (an append-only Parquet table). Readers
resolve the current version from the manifest, so they never see a
half-written build, and a rerun simply commits a newer version.

Fact tables are partitioned by report year. A version can reuse the year
folders of the previous one, which is how a weekly merge rewrites only the
years it touches. Old versions stay for rollback; removing them is left to
the storage's retention policy.

The store root comes from the caller. :func:`default_root` derives one for
the queries of an application from the session's checkpoint folder (Spark's
per-application folder inside the shared ``spark.checkpoint.dir``), so the
queries of one application share a build and another application never
reads it by accident; a warehouse meant to outlive the application is
written to a root the caller names.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

PARTITION_COLUMN = "report_year"
#: Manifest entry that holds the fingerprint of a build's input files.
INPUTS = "_inputs"

_MANIFEST_SCHEMA = StructType(
    [
        StructField("table", StringType(), False),
        StructField("version", StringType(), False),
        StructField("partition", StringType(), True),
        StructField("path", StringType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)


def checkpoint_dir(spark: SparkSession) -> str:
    """This application's checkpoint folder: Spark's per-application folder
    inside the shared ``spark.checkpoint.dir``.

    On a local master with no setting, a folder under the working directory
    is set, as tests do; on a cluster the setting is required."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for builds and checkpoints")
        value = f"file:{os.getcwd()}/spark-checkpoints"
    sc.setCheckpointDir(value)
    return sc.getCheckpointDir().rstrip("/")


_CODE_TAG: str | None = None


def code_tag() -> str:
    """A fingerprint of this library's source, so builds made by other code
    are never read as current."""
    global _CODE_TAG
    if _CODE_TAG is None:
        digest = hashlib.sha1()
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        for folder, _, files in sorted(os.walk(package)):
            for name in sorted(f for f in files if f.endswith(".py")):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
        _CODE_TAG = digest.hexdigest()[:10]
    return _CODE_TAG


def default_root(spark: SparkSession, inputs: str, name: str = "warehouse") -> str:
    """A store root for the build over ``inputs``, inside the checkpoint
    folder; one root per input folder and library version so builds of
    different inputs or code never mix."""
    tag = hashlib.sha1(inputs.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/blotter-{name}-{tag}-{code_tag()}"


def fingerprint(spark: SparkSession, tables: list[DataFrame]) -> str:
    """Identifies the exact files that tables are read from, by path, length
    and modification time. A replaced file changes it even if the new one is
    older; no job runs."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1()
    for file in sorted(f for table in tables for f in table.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        status = path.getFileSystem(conf).getFileStatus(path)
        digest.update(f"{file} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()


def is_fresh(snap: dict[str, dict], inputs: str) -> bool:
    """True when the committed build was made from the files that the
    fingerprint ``inputs`` stands for."""
    return [part for part, _ in snap.get(INPUTS, {}).get("entries", [])] == [inputs]


def new_version() -> str:
    """A sortable, unique version id."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _manifest_path(root: str) -> str:
    return f"{root}/_manifest"


def _read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The manifest; None if the store has none yet. Any other failure is
    raised, as a store that can't be read isn't an empty one."""
    try:
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(_manifest_path(root))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def snapshot(spark: SparkSession, root: str) -> dict[str, dict]:
    """The current version of every table under ``root``: table ->
    {"version", "committed_at", "entries"}. One small job reads the whole
    manifest (a few rows per table and version)."""
    manifest = _read_manifest(spark, root)
    if manifest is None:
        return {}
    rows = manifest.collect()
    latest: dict[str, str] = {}
    for r in rows:
        if r["version"] > latest.get(r["table"], ""):
            latest[r["table"]] = r["version"]
    out: dict[str, dict] = {}
    for r in rows:
        if r["version"] != latest[r["table"]]:
            continue
        item = out.setdefault(r["table"], {"version": r["version"], "committed_at": r["committed_at"], "entries": []})
        item["entries"].append((r["partition"], r["path"]))
    return out


def current_entries(spark: SparkSession, root: str, table: str) -> list[tuple[str | None, str]]:
    """(partition, path) entries of the current version of ``table``; empty
    when the table was never committed."""
    return snapshot(spark, root).get(table, {}).get("entries", [])


def commit(spark: SparkSession, root: str, version: str, entries: Mapping[str, list[tuple[str | None, str]]]) -> None:
    """Makes the given table entries current by appending them to the
    manifest in one write."""
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(t, version, p, path, at) for t, parts in entries.items() for p, path in parts]
    spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(_manifest_path(root))


def write_table(df: DataFrame, root: str, table: str, version: str) -> list[tuple[str | None, str]]:
    """Writes an unpartitioned table (a dimension) into the version folder
    and returns its manifest entry."""
    path = f"{root}/{table}/{version}"
    df.write.mode("errorifexists").parquet(path)
    return [(None, path)]


def write_partitioned(
    df: DataFrame,
    root: str,
    table: str,
    version: str,
    date_col: str = "report_date",
) -> list[tuple[str | None, str]]:
    """Writes a fact table partitioned by the year of ``date_col`` and
    returns one manifest entry per year written. No extra shuffle: each
    task sorts its rows by year and date locally and writes one file per
    year it holds, so files carry tight date statistics for pushdown."""
    path = f"{root}/{table}/{version}"
    out = df.withColumn(PARTITION_COLUMN, F.year(date_col))
    out = out.sortWithinPartitions(PARTITION_COLUMN, date_col)
    out.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(path)
    return [(part, f"{path}/{PARTITION_COLUMN}={part}") for part in written_partitions(df.sparkSession, path)]


def written_partitions(spark: SparkSession, path: str) -> list[str]:
    """Partition values present under a freshly written folder, taken from
    its file listing (no job runs)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException as error:
        # A table without rows has no file; any other failure must stop the commit.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
    found = {m.group(1) for f in files if (m := re.search(rf"/{PARTITION_COLUMN}=([^/]+)/", f))}
    return sorted(found)


def select_entries(entries: list[tuple[str | None, str]], min_partition: int | None = None) -> list[tuple[str | None, str]]:
    """Entries from year ``min_partition`` on (partition pruning by the
    manifest, before any file is opened); all entries when none qualify."""
    if min_partition is None:
        return entries
    kept = [(p, path) for p, path in entries if p is None or (p.isdigit() and int(p) >= min_partition)]
    return kept or entries


def read_current(spark: SparkSession, root: str, table: str, schema: StructType | None = None,
                 min_partition: int | None = None, snap: dict[str, dict] | None = None) -> DataFrame:
    """The current version of ``table``, optionally pruned to the year
    partitions from ``min_partition`` on."""
    snap = snap if snap is not None else snapshot(spark, root)
    entries = select_entries(snap.get(table, {}).get("entries", []), min_partition)
    if not entries:
        raise FileNotFoundError(f"no committed version of {table} under {root}")
    return read_entries(spark, entries, schema)


def entries_at(spark: SparkSession, root: str, table: str, version: str) -> list[tuple[str | None, str]]:
    """(partition, path) entries that ``version`` committed for ``table``."""
    manifest = _read_manifest(spark, root)
    if manifest is None:
        return []
    rows = manifest.where((F.col("table") == table) & (F.col("version") == version)).collect()
    return [(r["partition"], r["path"]) for r in rows]


def first_version(spark: SparkSession, root: str, table: str) -> str | None:
    """The first version of ``table`` that was committed; None without any."""
    manifest = _read_manifest(spark, root)
    return manifest and manifest.where(F.col("table") == table).agg(F.min("version")).first()[0]


# DataFrames over committed folders, per session. A committed folder never
# changes, so its file listing and schema are resolved once per session.
_READ_CACHE: dict[tuple, DataFrame] = {}
_READ_CACHE_LIMIT = 256


def read_entries(spark: SparkSession, entries: list[tuple[str | None, str]], schema: StructType | None = None) -> DataFrame:
    """A table assembled from manifest entries (for example the current
    years of one version and the rewritten years of another)."""
    paths = tuple(sorted(p for _, p in entries))
    key = (id(spark), paths, schema.json() if schema is not None else None)
    cached = _READ_CACHE.get(key)
    if cached is not None:
        return cached
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(*paths)
    if len(_READ_CACHE) >= _READ_CACHE_LIMIT:
        _READ_CACHE.pop(next(iter(_READ_CACHE)))
    _READ_CACHE[key] = df
    return df
