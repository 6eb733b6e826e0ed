"""Projection, filter and cleaning operators.

Each returns a new DataFrame with one narrow projection or filter, so a chain
of them collapses into a single whole-stage-codegen stage and filters reach
the Parquet scan where the column is stored typed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import classify, parse, text


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keeps the columns named in ``mapping`` (in its order), renamed to its
    values."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drops ``cols``; absent names are ignored."""
    return df.drop(*cols)


def case_variants(df: DataFrame, col: str, upper_name: str | None = None, lower_name: str | None = None) -> DataFrame:
    """Adds an upper-cased copy of ``col`` as ``upper_name`` right after it,
    or upper-cases ``col`` in place when no name is given. ``lower_name``
    renames the original."""
    if upper_name is None:
        return df.withColumn(col, F.upper(F.col(col)))
    out = []
    for c in df.columns:
        if c == col:
            out.append(F.col(c).alias(lower_name or c))
            out.append(F.upper(F.col(c)).alias(upper_name))
        else:
            out.append(F.col(c))
    return df.select(out)


def filter_since(df: DataFrame, col: str, start: dt.date | str) -> DataFrame:
    """Rows whose ``col`` is on or after ``start``."""
    return df.where(F.col(col) >= F.lit(start).cast("date"))


def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Empty and only-space values of ``cols`` become NULL, in one projection."""
    return df.withColumns({c: text.blank_to_null(c) for c in cols})


def drop_missing_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Removes rows missing any of ``cols`` (after :func:`blank_to_null`,
    so blanks count as missing)."""
    return df.dropna(subset=list(cols))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """NULLs of each column become its default; a column that does not exist
    yet is added holding the default."""
    present = set(df.columns)
    return df.withColumns(
        {c: (F.coalesce(F.col(c), F.lit(v)) if c in present else F.lit(v)) for c, v in defaults.items()}
    )


def override_label(df: DataFrame, key: str, label: str, fixes: Mapping[object, str]) -> DataFrame:
    """Forces ``label`` to a fixed text for the listed key values."""
    expr: Column | None = None
    for k, v in fixes.items():
        cond = F.col(key) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return df
    return df.withColumn(label, expr.otherwise(F.col(label)))


def repair_age(df: DataFrame, col: str) -> DataFrame:
    """Flips negative ages and turns 0 into NULL (type kept)."""
    return df.withColumn(col, F.when(F.col(col) != 0, F.abs(F.col(col))))


def zero_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Numeric zero becomes NULL in each of ``cols`` independently."""
    return df.withColumns({c: F.when(F.col(c) != 0, F.col(c)) for c in cols})


def sentinel_if_unlabelled(df: DataFrame, key: str, label: str, sentinel: object = 0) -> DataFrame:
    """Sets ``key`` to ``sentinel`` when its label or the key itself is
    missing, even if a code is present."""
    return df.withColumn(
        key,
        F.when(F.col(label).isNull() | F.col(key).isNull(), F.lit(sentinel)).otherwise(F.col(key)),
    )


def recode_column(df: DataFrame, col: str, mapping: Mapping[str, object], default: object, out: str | None = None) -> DataFrame:
    """Replaces ``col`` (or writes ``out``) with the recoded value."""
    return df.withColumn(out or col, classify.recode(col, mapping, default))


_PARSERS = {
    "long": lambda c: parse.whole_number(c, "bigint"),
    "int": lambda c: parse.whole_number(c, "int"),
    "short": lambda c: parse.whole_number(c, "smallint"),
    "double": parse.decimal_number,
    "date": parse.report_date,
    "string": text.trimmed,
}


def apply_types(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Casts text columns to their final types with failure-safe parsers
    (``long``, ``int``, ``short``, ``double``, ``date``, ``string``).
    Values that do not parse become NULL; count them first with
    :func:`blotter.plans.quality.cast_failures`."""
    return df.withColumns({c: _PARSERS[t](c) for c, t in schema.items()})
