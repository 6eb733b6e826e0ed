"""Streaming refresh of the fact.

Re-pulled rows are read as a file stream. A stateful streaming aggregation
keeps, per report number, the latest pull with its smallest and largest row
(the same aggregation as the batch upsert, see
:mod:`blotter.plans.refresh`); its state lives in the query's checkpoint, so
a stopped query resumes where it left off. In update mode every micro-batch
emits the reports whose state changed, and ``foreachBatch`` merges exactly
those into the stored build, rewriting only the report years they touch.

Because the state is a minimum and a maximum, an older pull arriving late
never overrides a newer one, batching does not change the result, and a
micro-batch replayed after a failure writes the same rows again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from blotter.plans import jobs
from blotter.plans import refresh as R
from blotter.sources import store
from blotter.sources.extracts import REFRESH_SCHEMA, read_inputs, read_refresh, table_path


#: Manifest entry that holds the number of the last merged micro-batch.
BATCH = "_stream_batch"


def refresh_source(spark: SparkSession, folder: str, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """The re-pulls landing in ``folder`` as a stream of Parquet files
    (optionally only names matching ``pattern``), at most ``max_files`` per
    micro-batch."""
    reader = spark.readStream.schema(REFRESH_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_source(spark: SparkSession, path: str) -> DataFrame:
    """The re-pulls of the table at ``path``, a folder of part files or a
    single file, as a stream. Streams read folders only, so a single file is
    picked out of its parent by name."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isDirectory():
        return refresh_source(spark, path)
    return refresh_source(spark, os.path.dirname(path), os.path.basename(path))


def start_refresh_stream(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    base_version: str,
    label_rows: DataFrame,
    districts: DataFrame,
    checkpoint: str | None = None,
    available_now: bool = True,
):
    """Starts the merge of ``source`` into the build under ``root`` that
    ``base_version`` committed. Restarting with the same ``checkpoint``
    resumes after the last completed micro-batch: each one commits its number
    with its merge, so none is merged twice. Returns the running query."""
    checkpoint = checkpoint or f"{root}/_streams/{base_version}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        done = [int(n) for n, path in store.current_entries(spark, root, BATCH) if path == checkpoint]
        if batch_id > max(done, default=-1):
            marks = {BATCH: [(str(batch_id), checkpoint)]}
            R.apply_refresh(spark, root, R.resolve(batch), base_version, label_rows, districts, marks)

    writer = (
        R.latest_pulls(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .queryName(f"refresh-{base_version}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the rows of ``report_refresh`` that have arrived since the last
    call into the star of ``data_dir`` and returns the merged fact. The merged
    star and the stream's progress lie under ``root`` (default: a store of its
    own for each build of the star), where a further call goes on."""
    archive, current, districts = read_inputs(spark, data_dir)
    if root is None:
        built = store.snapshot(spark, jobs.ensure_star(spark, data_dir))["fact"]["version"]
        root = store.default_root(spark, data_dir, f"stream-{built}")
    base_version = store.first_version(spark, root, jobs.STAGING) or jobs.branch_star(spark, data_dir, root)
    refresh_file = table_path(data_dir, "report_refresh")
    labels = R.label_rows(archive, current, read_refresh(spark, refresh_file))
    query = start_refresh_stream(spark, table_source(spark, refresh_file), root, base_version, labels, districts)
    query.awaitTermination()
    return jobs.read_star(spark, root).fact
