"""Set operations over extracts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_extracts(frames: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """UNION ALL, keeping duplicates. Columns match by name unless
    ``by_name`` is false (then by position)."""
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), frames)
    return reduce(lambda a, b: a.union(b), frames)


def union_distinct(frames: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """UNION: all rows of all frames, each distinct row once. Spark removes
    duplicates map-side before the shuffle."""
    return union_extracts(frames, by_name).distinct()
