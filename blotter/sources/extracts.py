"""Readers for the raw inputs of the warehouse.

The extracts arrive with every value as text. They are read with a fixed,
declared all-text schema (never inferred), and typing happens later, column by
column, with explicit parsers. CSV exports are read by the column names in their
headers, see :mod:`blotter.sources.csv_exports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from blotter import rules
from blotter.sources.csv_exports import read_csv_exports

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in rules.RAW_COLUMNS])

REFRESH_SCHEMA = StructType(
    list(RAW_SCHEMA.fields) + [StructField("pulled_at", TimestampNTZType(), True)]
)

DISTRICT_SCHEMA = StructType(
    [StructField("objectid", LongType(), True)]
    + [StructField(c, StringType(), True) for c in rules.DISTRICT_COLUMNS[1:]]
)


def _reader(spark: SparkSession, schema: StructType, fmt: str, path: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_raw_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One raw incident extract, all 20 columns as text."""
    return _reader(spark, RAW_SCHEMA, fmt, path)


def read_refresh(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The weekly re-pulls: the 20 text columns plus ``pulled_at``."""
    return _reader(spark, REFRESH_SCHEMA, fmt, path)


def read_districts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw reporting-district file."""
    return _reader(spark, DISTRICT_SCHEMA, fmt, path)


def read_raw_csv(spark: SparkSession, path: str, schema: StructType | list[str] | tuple[str, ...]) -> DataFrame:
    """The columns of ``schema`` (a StructType, or names of text columns) from
    CSV exports, found by header name."""
    if not isinstance(schema, StructType):
        schema = StructType([StructField(c, StringType(), True) for c in schema])
    rows = read_csv_exports(spark, path, schema.fieldNames())
    return rows.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A warehouse table by catalog name, or a Parquet folder by path."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.read.table(name_or_path)


def table_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` in folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(archive, current, districts) from a folder holding the three inputs
    as ``reports_archive``, ``reports_current`` and ``reporting_districts``."""
    return (
        read_extract(spark, table_path(data_dir, "reports_archive")),
        read_extract(spark, table_path(data_dir, "reports_current")),
        read_districts(spark, table_path(data_dir, "reporting_districts")),
    )


def with_source(df: DataFrame, name: str, column: str = "extract") -> DataFrame:
    """Stamps every row with the name of the extract it came from."""
    return df.withColumn(column, F.lit(name))
