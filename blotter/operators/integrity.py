"""Key integrity as table-scale jobs.

Parquet enforces no keys, so the warehouse checks them with aggregations:
each check returns a small DataFrame of counts, and :func:`fail_on_violations`
turns a non-zero count into an error. :func:`guard_unique` enforces a key
inside a plan instead, raising at run time without an extra job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.functions import text
from blotter.operators import joins


class IntegrityError(RuntimeError):
    """A build produced duplicate keys, orphans or conflicting labels."""


def check_primary_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row: ``violations`` = keys that occur more than once or are NULL
    (in any of their columns)."""
    keys = [key] if isinstance(key, str) else list(key)
    missing = reduce(or_, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(missing | (F.col("_n") > 1)).alias("violations"))


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``column``, ``violations`` = NULL count. One scan
    for all columns."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("violations")) for c in cols])).alias("s")
    ).select("s.*")


def check_foreign_keys(fact: DataFrame, relationships: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """One row per relationship (name -> (dimension, dimension key, fact
    key)): ``relationship``, ``orphans`` = fact rows whose key has no
    member. All relationships are checked in one pass over the fact: each
    dimension contributes a membership flag through a broadcast left join and one aggregate counts the misses."""
    out = fact
    names = list(relationships)
    for i, name in enumerate(names):
        dim, key, fact_key = relationships[name]
        flag = f"_hit{i}"
        members = joins.member_side(dim.select(F.col(key).alias(f"_k{i}")).distinct().withColumn(flag, F.lit(True)))
        out = out.join(members, out[fact_key] == members[f"_k{i}"], "left").drop(f"_k{i}")
    counts = out.agg(*[F.count_if(F.col(f"_hit{i}").isNull()).alias(f"c{i}") for i in range(len(names))])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("relationship"), F.col(f"c{i}").cast("long").alias("orphans")) for i, n in enumerate(names)])
        ).alias("s")
    ).select("s.*")


def cascade_update(fact: DataFrame, key: str, changes: DataFrame, old: str = "old", new: str = "new") -> DataFrame:
    """Carries changed keys into the fact: rows whose ``key`` is an ``old``
    value take the matching ``new`` value; other rows are unchanged. The
    change list joins like a dimension (broadcast). The job fails
    if it lists an ``old`` value twice, as that would multiply fact rows, or if
    a new key doesn't fit the type of the old ones."""
    listed = changes.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    mapping = joins.member_side(guard_unique(listed, "_old", "a changed key is listed twice"))
    joined = fact.join(mapping, fact[key] == mapping["_old"], "left")
    fitted = F.col("_new").try_cast(fact.schema[key].dataType)
    too_large = F.col("_new").isNotNull() & fitted.isNull()
    checked = F.when(too_large, F.raise_error(F.lit(f"{key}: a new key doesn't fit its type"))).otherwise(fitted)
    return joined.withColumn(key, F.coalesce(checked, F.col(key))).drop("_old", "_new")


def cascade_delete(fact: DataFrame, deleted: DataFrame, key: str, deleted_key: str | None = None) -> DataFrame:
    """Removes the fact rows whose ``key`` is among ``deleted``."""
    deleted_key = deleted_key or key
    gone = deleted.select(F.col(deleted_key).alias("_gone"))
    return fact.join(gone, fact[key] == gone["_gone"], "left_anti")


def label_conflicts(frames: Mapping[str, DataFrame], key: str, label: str) -> DataFrame:
    """(key, label, rows, extracts) for every key carrying two or more
    distinct non-missing labels across the named frames. ``extracts`` lists
    the frame names holding the pair, sorted and comma-joined. Labels compare
    exactly (trimmed, case kept)."""
    parts = [
        df.select(text.trimmed(key).alias(key), text.trimmed(label).alias(label), F.lit(name).alias("_extract"))
        for name, df in frames.items()
    ]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    pairs = (
        allrows.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(key, label)
        .agg(F.count(F.lit(1)).alias("rows"), F.array_join(F.array_sort(F.collect_set("_extract")), ",").alias("extracts"))
    )
    w = Window.partitionBy(key)
    return pairs.withColumn("_labels", F.count(F.lit(1)).over(w)).where(F.col("_labels") > 1).drop("_labels")


def guard_unique(df: DataFrame, key: str | Sequence[str], message: str) -> DataFrame:
    """``df`` unchanged, but the job fails with ``message`` if a key value
    occurs more than once. Meant for small tables such as dimensions."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    first = df.columns[0]
    guarded = df.withColumn("_guard_n", n)
    return guarded.withColumn(
        first,
        F.when(F.col("_guard_n") > 1, F.raise_error(F.lit(message))).otherwise(F.col(first)),
    ).drop("_guard_n")


def single_value(values: Column, message: str) -> Column:
    """Aggregate that returns the one distinct non-NULL value of ``values``
    in a group and fails the job with ``message`` if there are two."""
    lo, hi = F.min(values), F.max(values)
    return F.when(lo != hi, F.raise_error(F.lit(message))).otherwise(lo)


def fail_on_violations(checks: DataFrame, count_col: str = "violations", name_col: str = "check") -> None:
    """Raises :class:`IntegrityError` listing every check with a count above
    zero. The check table is small (one row per check)."""
    bad = checks.where(F.col(count_col) > 0).collect()
    if bad:
        listed = ", ".join(f"{r[name_col]}={r[count_col]}" for r in bad)
        raise IntegrityError(f"integrity checks failed: {listed}")


def union_checks(parts: Iterable[DataFrame]) -> DataFrame:
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out
