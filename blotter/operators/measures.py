"""Dashboard measures as aggregations.

A measure is an aggregate Column (``crimes()``, ``arrests()``, ...). The
operators group by the columns a visual shows and evaluate measures in one
aggregation; shares, totals and previous-period values are computed on the
aggregated rows, which are bounded by the number of groups and periods, never
by the number of reports. Windows without a partition only ever see those
aggregated rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter import rules
from blotter.functions import classify

# ------------------------------------------------------------------ measures


def crimes() -> Column:
    """Total Crimes: the row count."""
    return F.count(F.lit(1))


def arrests(status: str = "status") -> Column:
    """Total Arrests: rows whose status is an arrest."""
    return F.count_if(classify.is_arrest(status))


def no_arrests(status: str = "status") -> Column:
    """Total Crimes No Arrests: every other row, open and unknown cases
    included."""
    return F.count_if(F.col(status) > rules.ARREST_MAX_STATUS)


def juvenile_arrests(status: str = "status", person_type: str = "person_type") -> Column:
    """Juvenile Arrests: arrests whose person type is juvenile, compared
    without case."""
    return F.count_if(classify.is_arrest(status) & classify.is_juvenile(person_type))


MEASURES = {
    "crimes": crimes,
    "arrests": arrests,
    "no_arrests": no_arrests,
    "juvenile_arrests": juvenile_arrests,
}

# The row predicate each counting measure counts.
PREDICATES = {
    "crimes": lambda: F.lit(True),
    "arrests": lambda: classify.is_arrest("status"),
    "no_arrests": lambda: F.col("status") > rules.ARREST_MAX_STATUS,
    "juvenile_arrests": lambda: classify.is_arrest("status") & classify.is_juvenile("person_type"),
}


def total_count(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(crimes().alias("crimes"))


def arrest_count(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(arrests().alias("arrests"))


def no_arrest_count(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(no_arrests().alias("no_arrests"))


def juvenile_arrest_count(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(juvenile_arrests().alias("juvenile_arrests"))


def evaluate(df: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Several measures by name in one aggregation."""
    return df.groupBy(*by).agg(*[MEASURES[n]().alias(n) for n in names])


# ------------------------------------------------------------------- slicers


def _slicer_predicate(column: str, value: object) -> Column:
    c = F.col(column)
    if isinstance(value, (list, tuple, set, frozenset)):
        values = list(value)
        if values and all(isinstance(v, str) for v in values):
            return F.coalesce(F.lower(c).isin([v.lower() for v in values]), F.lit(False))
        return F.coalesce(c.isin(values), F.lit(False))
    if isinstance(value, str):
        return F.coalesce(F.lower(c) == F.lit(value.lower()), F.lit(False))
    return F.coalesce(c == F.lit(value), F.lit(False))


def slice_measures(
    df: DataFrame,
    by: Sequence[str],
    slicers: Mapping[str, object],
    measures: Mapping[str, tuple[Column, Mapping[str, object | None]]],
) -> DataFrame:
    """Evaluates measures under slicers, as a report page does.

    ``slicers`` maps a column to the selected value (or values); text
    compares without case. Each measure is ``(predicate, overrides)``:
    ``predicate`` selects the rows it counts, and ``overrides`` replaces the
    slicer of a column by another value, or removes it with None. Slicers no
    measure overrides filter the rows before the aggregation (and reach the
    scan); the others are evaluated inside each measure's ``count_if``.
    Groups with no row under the shared slicers are absent.
    """
    overridden = {c for _, ov in measures.values() for c in ov}
    shared = [_slicer_predicate(c, v) for c, v in slicers.items() if c not in overridden]
    rows = df
    for p in shared:
        rows = rows.where(p)
    aggs = []
    for name, (predicate, overrides) in measures.items():
        cond = predicate
        for col in overridden:
            value = overrides[col] if col in overrides else slicers.get(col)
            if value is not None:
                cond = cond & _slicer_predicate(col, value)
        aggs.append(F.count_if(cond).alias(name))
    return rows.groupBy(*by).agg(*aggs)


def with_grand_total(
    df: DataFrame,
    by: str,
    measures: Mapping[str, Column],
    total_flag: str = "is_total",
) -> DataFrame:
    """Detail rows per value of ``by`` plus one total row (``by`` NULL,
    ``total_flag`` true), from one ROLLUP aggregation."""
    agg = df.rollup(by).agg(*[m.alias(n) for n, m in measures.items()], F.grouping(by).alias("_g"))
    return agg.select(by, (F.col("_g") == 1).alias(total_flag), *measures)


# -------------------------------------------------------------------- shares


def share_of_total(agg: DataFrame, value: str, out: str = "share") -> DataFrame:
    """Each row's ``value`` divided by the sum over all rows (NULL when the
    sum is 0). Runs on aggregated rows only."""
    total = F.sum(value).over(Window.partitionBy())
    return agg.withColumn(out, F.try_divide(F.col(value).cast("double"), F.nullif(total, F.lit(0)).cast("double")))


def count_share(df: DataFrame, by: Sequence[str], measure: str = "crimes") -> DataFrame:
    """``measure`` per group and its share of the selection's total."""
    return share_of_total(evaluate(df, by, [measure]), measure)


# ------------------------------------------------------------ time intelligence


def dense_periods(agg: DataFrame, groups: Sequence[str], period: str, step: str) -> DataFrame:
    """Every (group, period) from the first to the last period present in
    ``agg`` for every group present, periods ``step`` apart (``'1 month'``,
    ``'3 months'``, ``'1 year'``). The span is found with a window over the
    aggregated rows and each group's periods are generated with ``sequence``,
    so no join is needed."""
    w = Window.partitionBy()
    spans = (
        agg.select(*groups, period)
        .withColumn("_lo", F.min(period).over(w))
        .withColumn("_hi", F.max(period).over(w))
        .groupBy(*groups)
        .agg(F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    )
    return spans.select(
        *groups, F.explode(F.sequence("_lo", "_hi", F.expr(f"interval {step}"))).alias(period)
    )


def _attach(left: DataFrame, agg: DataFrame, groups: Sequence[str], period: str, left_period: str,
            values: Sequence[str], prefix: str) -> DataFrame:
    """Left-joins the ``values`` of ``agg`` at (groups, ``period``) onto
    ``left`` at (groups, ``left_period``), NULL-safe on the groups."""
    right = agg.select(
        *[F.col(g).alias(prefix + g) for g in groups],
        F.col(period).alias(prefix + "period"),
        *[F.col(v).alias(prefix + v) for v in values],
    )
    cond = F.col(left_period) == F.col(prefix + "period")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(prefix + g))
    return left.join(right, cond, "left").drop(*[prefix + g for g in groups], prefix + "period")


def previous_period(
    agg: DataFrame,
    groups: Sequence[str],
    period: str,
    values: Sequence[str],
    step: str = "1 month",
    back_months: int = 12,
) -> DataFrame:
    """For each (group, period) of the dense grid: the values and their
    values ``back_months`` earlier. Inside the data span a missing value is
    0; a previous period before the first period is NULL. Previous values
    come from an equi-join on the shifted period (never ``lag``, which is
    wrong across gaps). All inputs are aggregated rows."""
    grid = dense_periods(agg, groups, period, step)
    grid = grid.withColumn("_prev", F.add_months(F.col(period), -back_months)).withColumn(
        "_first", F.min(period).over(Window.partitionBy())
    )
    cur = _attach(grid, agg, groups, period, period, values, "_c_")
    both = _attach(cur, agg, groups, period, "_prev", values, "_p_")
    before = F.col("_prev") < F.col("_first")
    return both.select(
        *groups,
        period,
        *[F.coalesce(F.col("_c_" + v), F.lit(0)).cast("long").alias(v) for v in values],
        *[F.when(before, F.lit(None)).otherwise(F.coalesce(F.col("_p_" + v), F.lit(0))).cast("long").alias(v + "_prev") for v in values],
    )


def change(cur: str, prev: str) -> Column:
    """current / previous - 1; NULL when previous is NULL or 0."""
    return F.try_divide(F.col(cur).cast("double"), F.nullif(F.col(prev), F.lit(0)).cast("double")) - F.lit(1.0)


def year_over_year(
    df: DataFrame,
    groups: Sequence[str],
    date_col: str,
    measures: Sequence[str],
    with_change: bool = True,
) -> DataFrame:
    """Per group and year, across all years of the data: each measure (0
    when none), its value a year earlier (NULL in the first year) and the
    change."""
    agg = df.groupBy(*groups, F.trunc(date_col, "year").alias("_period")).agg(
        *[MEASURES[m]().alias(m) for m in measures]
    )
    out = previous_period(agg, groups, "_period", measures, step="1 year", back_months=12)
    cols = [*groups, F.year("_period").alias("year")]
    for m in measures:
        cols += [F.col(m).cast("long").alias(m), F.col(m + "_prev")]
        if with_change:
            cols.append(change(m, m + "_prev").alias(m + "_change"))
    return out.select(*cols)
