"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.store import checkpoint_dir


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries made in here free their shuffle files when they end, not when
    the driver next collects garbage. Their results are read from the shared
    folder afterwards, so nothing needs these files again."""
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def saved(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read back from there."""
    checkpoint_dir(rows.sparkSession)
    with _shuffles_freed(rows.sparkSession):
        return rows.select("*").checkpoint()  # a new query, which takes the setting


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(rows: DataFrame) -> DataFrame:
    """Like ``saved``, as compressed Parquet, which suits many rows."""
    path = new_folder(rows.sparkSession, "rows")
    with _shuffles_freed(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
