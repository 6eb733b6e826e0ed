"""Joins that don't move the larger side where the other one is small enough to
be sent to every executor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.saving import saved

#: A list of up to this many ids (about 100 MB in memory) is sent to every
#: executor. A longer one meets the documents in a shuffle.
BROADCAST_IDS = 2_000_000
#: The same for other tables, by the length of their rows as JSON.
BROADCAST_BYTES = 50_000_000
#: Parts into which the rows of each key are split to meet a larger table.
SALTS = 32


def _matched(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    few = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", how)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids`` (doc_id, saved before)."""
    return _matched(docs, ids, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``ids`` (doc_id, saved before)."""
    return _matched(docs, ids, "left_anti")


def one_of_each_id(docs: DataFrame) -> DataFrame:
    """One row of each doc_id. Only rows of repeated ids are moved."""
    repeated = saved(docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    return without_ids(docs, repeated).unionByName(with_ids(docs, repeated).dropDuplicates(["doc_id"]))


def look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows with the columns of ``table`` (saved before), which has at most
    one row for each key; null where it has none. One key may have any share of
    the rows."""
    keys = list(keys)
    size = table.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return rows.join(F.broadcast(table), keys, "left")
    salt = F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int")
    copies = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", salt).join(copies, [*keys, "salt"], "left").drop("salt")
