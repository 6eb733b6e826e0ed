"""Typed parsing of the all-text raw columns.

Every parser returns NULL for a missing value and for a value that does not
parse, so the build never fails on a bad cast (ANSI mode stays on). The
``*_fails`` predicates tell the two cases apart for quarantine and reporting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions.text import _col, is_missing

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def whole_number(c: Column | str, type_name: str = "int") -> Column:
    """Trimmed text as a whole number of SQL type ``type_name``.

    Only optional sign and digits are accepted ("1.0" and "N/A" are not whole
    numbers); out-of-range values are NULL as well.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(type_name))


def decimal_number(c: Column | str) -> Column:
    """Trimmed text as a double, NULL when it does not parse."""
    return F.trim(_col(c)).try_cast("double")


def report_date(c: Column | str, fmt: str = rules.REPORT_DATE_FORMAT) -> Column:
    """Trimmed text in ``fmt`` as a date. Impossible dates (month 13,
    30 February) are NULL: Spark parses datetimes strictly."""
    return F.to_date(F.try_to_timestamp(F.trim(_col(c)), F.lit(fmt)))


def fails(parsed: Column, raw: Column | str) -> Column:
    """True when ``raw`` is present but its parsed value is NULL."""
    return ~is_missing(raw) & parsed.isNull()
