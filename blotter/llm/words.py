"""Words and word shingles as Spark expressions.

A word is a run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``). A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SHINGLE_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body reads
    it and wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), F.lit(0))


def words(text: Column) -> Column:
    """All words of a text, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def shingles(words: Column, width: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash for each run of ``width`` words, in order; empty where
    the text is shorter. ``words`` must be bound (see ``let``), as every
    element reads it."""
    last = F.size(words) - width
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))
    return F.coalesce(
        F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)])),
        F.array().cast("array<bigint>"),
    )
