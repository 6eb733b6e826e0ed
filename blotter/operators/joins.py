"""Join operators.

Dimensions of this warehouse are small and bounded by the number of codes,
not by the number of reports, but their size is only known once they are
computed. So joins are written as plain equi-joins: adaptive query execution
turns a join into a broadcast hash join when the finished dimension stage is
below ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and keeps the
shuffle (with skew-join splitting) when it is not. By then the fact is already
shuffled, though. So the members of a dimension, which are one row per code,
are always broadcast (:func:`member_side`); other tables only if the
optimizer's estimate (:func:`small_side`) or a count (:func:`counted_side`) is
small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Single numbers that are looked up in memory (about 100 MB).
MOST_BROADCAST_KEYS = 2_000_000


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when it is
    not available (for example over Spark Connect)."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
    # Spark reports an unknown size as the largest long.
    return None if size >= (1 << 63) - 1 else size


def small_side(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is known and at
    most ``max_bytes``; otherwise ``df`` unchanged, leaving the choice to
    adaptive execution at run time."""
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def member_side(members: DataFrame) -> DataFrame:
    """Members of a dimension, or a list of its keys, to join with the fact.
    They are broadcast even if no size is known yet: a join by shuffle would
    send all facts with one code to one task."""
    return F.broadcast(members)


def counted_side(keys: DataFrame) -> DataFrame:
    """A list of keys, with a broadcast hint if a count finds them few enough:
    then the large table that they select from needs no shuffle. More keys are
    joined by shuffle."""
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST_KEYS else keys


def enrich_lookup(
    lookup: DataFrame,
    source: DataFrame,
    lookup_key: Column,
    source_key: str,
    attrs: Sequence[str],
) -> DataFrame:
    """Left-joins ``lookup`` to the distinct (key, attrs) pairs of
    ``source``: each lookup row gains the attributes observed for its key.
    The source is reduced to its distinct pairs *before* the join, so the
    join sees a few rows instead of the whole fact."""
    pairs = source.select(F.col(source_key).alias("_enrich_key"), *attrs).distinct()
    return lookup.join(pairs, lookup_key == F.col("_enrich_key"), "left").drop("_enrich_key")


def missing_members(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``fact[key]`` that are not keys of
    ``dim``."""
    dim_key = dim_key or key
    keys = fact.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.join(dim.select(F.col(dim_key).alias(key)), key, "left_anti")


def range_lookup(
    df: DataFrame,
    ranges: DataFrame,
    key: str,
    lo: str,
    hi: str,
    attrs: Sequence[str],
    block: int = 100,
) -> DataFrame:
    """Left theta join ``lo <= key <= hi`` that returns every row of ``df``
    with the attributes of each range containing its key (NULL when none).

    The theta join is rewritten as an equi-join: every range is expanded into
    the ``block``-sized buckets it touches and both sides join on the bucket,
    then the exact BETWEEN filters the candidates. This keeps a hash join
    instead of a nested loop, whatever the sizes of the two sides.
    """
    bucketed = ranges.select(
        F.explode(F.sequence(F.floor(F.col(lo) / block), F.floor(F.col(hi) / block))).alias("_bucket"),
        F.col(lo).alias("_lo"),
        F.col(hi).alias("_hi"),
        *attrs,
    )
    bucketed = small_side(bucketed)
    left = df.withColumn("_bucket", F.floor(F.col(key) / block))
    cond = (
        (left["_bucket"] == bucketed["_bucket"])
        & (left[key] >= bucketed["_lo"])
        & (left[key] <= bucketed["_hi"])
    )
    return left.join(bucketed, cond, "left").drop("_bucket", "_lo", "_hi")


def repair_orphans(fact: DataFrame, dim: DataFrame, key: str, unknown: object) -> DataFrame:
    """Fact values of ``key`` that are NULL or have no member in ``dim``
    become ``unknown``."""
    members = small_side(dim.select(F.col(key).alias("_member")).distinct())
    joined = fact.join(members, fact[key] == members["_member"], "left")
    return joined.withColumn(key, F.coalesce(F.col("_member"), F.lit(unknown))).drop("_member")


def star_join(fact: DataFrame, dims: Iterable[tuple[DataFrame, str]], how: str = "inner") -> DataFrame:
    """Joins the fact to each (dimension, key) given. Every fact key has a
    member (unknown members included), so inner joins lose no row; only the
    dimensions a query names should be passed, since Spark keeps an unused
    inner join."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, how)
    return out
