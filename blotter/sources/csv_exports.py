"""CSV exports as the source delivers them: quoted text with a header line,
columns in any order and number, records that may span lines.

Columns are found by their names in each file's header. Case doesn't matter,
nor does a space in place of an underscore. Every value is read as text, and an
empty one as NULL.

A record can hold line breaks, so a file is read by one task. Deliver large
tables as many files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def normal_name(name: str) -> str:
    """A column name as it is compared."""
    return name.strip("﻿ ").lower().replace(" ", "_")


def export_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The header of every file that ``path`` (a file, folder or pattern)
    names. Only the first lines are read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    headers = {}
    for file in spark.read.text(path).inputFiles():
        source = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream = source.getFileSystem(conf).open(source)
        try:
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            headers[file] = next(csv.reader(line + "\n" for line in iter(lines.readLine, None)), [])
        finally:
            stream.close()
    return headers


def read_csv_exports(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The named columns of all files, as text. A file that lacks one, or has
    it twice, stops the job with a message that names it. Empty files count as
    having no rows."""
    alike = defaultdict(list)
    for file, header in export_headers(spark, path).items():
        names = [normal_name(h) for h in header]
        for column in columns if names else ():
            if names.count(normal_name(column)) != 1:
                what = "lacks" if normal_name(column) not in names else "repeats"
                raise ValueError(f"{file} {what} the column {column}")
        if names:
            alike[tuple(names)].append(file)
    tables = []
    for names, files in alike.items():
        schema = StructType([StructField(f"_{i}", StringType()) for i in range(len(names))])
        rows = spark.read.schema(schema).options(
            header=True, enforceSchema=True, multiLine=True, quote='"', escape='"', encoding="UTF-8", maxCharsPerColumn=-1
        ).csv(files)
        tables.append(rows.select([F.col(f"_{names.index(normal_name(c))}").alias(c) for c in columns]))
    if not tables:
        return spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out
