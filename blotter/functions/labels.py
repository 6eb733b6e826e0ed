"""Card and title labels built from counts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import _col


def _fixed(value: Column, scale: int) -> Column:
    """``value`` rounded half away from zero to ``scale`` decimals and
    printed with exactly that many decimals (no thousands separators)."""
    dec = value.cast(f"decimal(38,{scale})")
    return F.round(dec, scale).cast(f"decimal(38,{scale})").cast("string")


def compact_count(c: Column | str, millions: bool = True) -> Column:
    """Compact label of a count.

    From 1,000,000 (when ``millions``): count / 1e6 with one decimal and
    ``M``; from 100,000: count / 1000 rounded to a whole number and ``K``
    (the tier is chosen first, so 999,999 reads ``1000K``); from 10,000: one
    decimal and ``K``; from 1,000: two decimals and ``K``; below that the
    plain number. Rounding is half away from zero on exact decimals.
    """
    n = _col(c).cast("decimal(38,0)")
    out = F.when(n.isNull(), F.lit(None).cast("string"))
    if millions:
        out = out.when(n >= 1_000_000, F.concat(_fixed(n / F.lit(1_000_000), 1), F.lit("M")))
    return (
        out.when(n >= 100_000, F.concat(_fixed(n / F.lit(1000), 0), F.lit("K")))
        .when(n >= 10_000, F.concat(_fixed(n / F.lit(1000), 1), F.lit("K")))
        .when(n >= 1_000, F.concat(_fixed(n / F.lit(1000), 2), F.lit("K")))
        .otherwise(n.cast("string"))
    )


def compact_thousands(c: Column | str) -> Column:
    """:func:`compact_count` without the millions tier (1,250,000 reads
    ``1250K``)."""
    return compact_count(c, millions=False)
