"""Rankings, top-N filters and their shares.

Rankings run on aggregated rows. A per-group top-N (``rank <= n`` over a
partitioned window) lets Spark insert a partial ``WindowGroupLimit`` before
the shuffle, so each task forwards at most n rows per group; a global top-N
over a few dozen groups uses one small window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.operators import measures as M


def top_n_dense(df: DataFrame, group: str, n: int, measure: str = "crimes", rank_col: str = "rank") -> DataFrame:
    """Groups whose dense rank by ``measure`` (descending) is within ``n``:
    ties share a rank without gaps, so more than ``n`` rows can return."""
    agg = M.evaluate(df, [group], [measure])
    ranked = agg.withColumn(rank_col, F.dense_rank().over(Window.orderBy(F.col(measure).desc())))
    return ranked.where(F.col(rank_col) <= n)


def top_per_group(
    agg: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each partition in ``order`` (a strict order,
    ties broken by the caller's order columns), numbered 1..n."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return agg.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def most_common(
    df: DataFrame,
    label: str,
    by: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    measure: str = "crimes",
    out: str = "top_label",
) -> DataFrame:
    """Per group of ``by``: the ``label`` with most rows, ties broken by the
    smaller upper-cased label; returned upper-cased, then mapped through
    ``aliases`` (applied after ranking)."""
    agg = M.evaluate(df, [*by, label], [measure])
    top = top_per_group(agg, by, [F.col(measure).desc(), F.upper(F.col(label)).asc_nulls_last()], 1, "_r")
    shown = F.upper(F.col(label))
    if aliases:
        mapped = None
        for k, v in aliases.items():
            mapped = F.when(shown == F.lit(k), F.lit(v)) if mapped is None else mapped.when(shown == F.lit(k), F.lit(v))
        shown = mapped.otherwise(shown)
    return top.select(*by, shown.alias(out), measure)


def top_n_share_by(
    df: DataFrame,
    group: str,
    n: int,
    rank_by: str = "crimes",
    value: str = "crimes",
    selection: Sequence[object] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Top-N shares with separate rank and value measures.

    The denominator is ``value`` over all rows, ignoring the group
    selection. Selected groups are ranked by ``rank_by`` descending with
    gaps after ties (1, 1, 3). Detail rows: groups ranked within ``n`` with
    their share. Total row (``group`` NULL, ``is_total`` true): the combined
    share of all groups ranked within ``n``, ties included. With a single
    selected group the total equals its detail. Shares are NULL when the
    denominator is 0.
    """
    names = [rank_by] if rank_by == value else [rank_by, value]
    agg = M.evaluate(df, [group], names)
    # The denominator ignores the selection: computed on all aggregated rows.
    agg = agg.withColumn("_denominator", F.sum(value).over(Window.partitionBy()))
    if selection is not None:
        agg = agg.where(F.coalesce(F.col(group).isin(list(selection)), F.lit(False)))
    ranked = agg.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(rank_by).desc())).cast("int"))
    top = ranked.where(F.col(rank_col) <= n)
    share = F.try_divide(F.col(value).cast("double"), F.nullif(F.col("_denominator"), F.lit(0)).cast("double"))
    detail = top.select(group, F.lit(False).alias("is_total"), rank_col, share.alias("share"))
    total = top.agg(
        F.lit(None).cast(df.schema[group].dataType).alias(group),
        F.lit(True).alias("is_total"),
        F.lit(None).cast("int").alias(rank_col),
        F.try_divide(F.sum(value).cast("double"), F.nullif(F.max("_denominator"), F.lit(0)).cast("double")).alias("share"),
    )
    return detail.unionByName(total)


def top_n_share(df: DataFrame, group: str, n: int, selection: Sequence[object] | None = None, rank_col: str = "rank") -> DataFrame:
    """Top-N frequency: share of all rows per top group and in total."""
    return top_n_share_by(df, group, n, "crimes", "crimes", selection, rank_col)


def sort_by_key(dim: DataFrame, key: str) -> DataFrame:
    """Dimension rows ordered by key, for presentation only."""
    return dim.orderBy(key)
