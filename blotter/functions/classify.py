"""Rule-driven classifiers as column expressions.

Each takes its rules as data, builds one CASE expression, and so runs inside
generated code on every executor. Rules of the incident model are the
defaults in :mod:`blotter.rules`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter import rules
from blotter.functions.text import _col


def recode(c: Column | str, mapping: Mapping[str, object], default: object) -> Column:
    """Maps exact values to new values; anything else, NULL included, is
    ``default``."""
    c = _col(c)
    out = None
    for key, value in mapping.items():
        out = (F.when(c == F.lit(key), F.lit(value)) if out is None
               else out.when(c == F.lit(key), F.lit(value)))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def classify_keywords(c: Column | str, rule_list: Sequence[tuple[str, str]] = rules.CRIME_CLUSTER_RULES) -> Column:
    """First case-sensitive substring rule that matches wins; a value that
    matches none is its own class."""
    c = _col(c)
    out = None
    for keyword, label in rule_list:
        cond = c.contains(F.lit(keyword))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return c if out is None else out.otherwise(c)


def classify_codes(
    c: Column | str,
    ranges: Iterable[tuple[int, int]] = rules.FIREARM_RANGES,
    codes: Iterable[int] = rules.FIREARM_CODES,
    inside: str = rules.FIREARM,
    outside: str = rules.NO_FIREARM,
) -> Column:
    """``inside`` for codes within an inclusive range or in ``codes``,
    ``outside`` for every other value (NULL included)."""
    c = _col(c)
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | c.between(lo, hi)
    codes = list(codes)
    if codes:
        cond = cond | c.isin(codes)
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(inside)).otherwise(F.lit(outside))


def flag_members(
    c: Column | str,
    members: Iterable[str] = rules.VIOLENT_CLUSTERS,
    yes: str = rules.VIOLENT,
    no: str = rules.NON_VIOLENT,
) -> Column:
    """``yes`` when the value is one of ``members`` ignoring case, else ``no``."""
    lowered = [m.lower() for m in members]
    cond = F.coalesce(F.lower(_col(c)).isin(lowered), F.lit(False))
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def band(
    c: Column | str,
    edges: Sequence[tuple[int, str]] = rules.AGE_BANDS,
    above: str | None = rules.AGE_OVER_LABEL,
    floor: int = 0,
) -> Column:
    """Right-closed bands: the label of the first edge the value does not
    exceed, for values above ``floor``; ``above`` past the last edge; NULL
    for NULL and for values at or below ``floor``."""
    c = _col(c)
    out = None
    lower = floor
    for edge, label in edges:
        cond = (c > lower) & (c <= edge)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
        lower = edge
    if above is not None:
        out = out.when(c > lower, F.lit(above))
    return out


def flag_threshold(
    c: Column | str,
    limit: int = rules.ARREST_MAX_STATUS,
    yes: str = "Arrest",
    no: str = "No Arrest",
) -> Column:
    """``yes`` when the value is at most ``limit``, else ``no``."""
    return F.when(_col(c) <= limit, F.lit(yes)).otherwise(F.lit(no))


def group_codes(
    c: Column | str,
    groups: Sequence[tuple[str, Sequence[str]]] = rules.ETHNICITY_GROUPS,
    other: str = rules.OTHER_GROUP,
) -> Column:
    """The first group whose codes contain the value (exact compare), else
    ``other``."""
    c = _col(c)
    out = None
    for label, codes in groups:
        cond = c.isin(list(codes))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(other) if out is None else out.otherwise(F.lit(other))


def is_arrest(status: Column | str, limit: int = rules.ARREST_MAX_STATUS) -> Column:
    """Arrest predicate on the recoded status key."""
    return _col(status) <= limit


def is_juvenile(person_type: Column | str, juvenile: str = rules.JUVENILE) -> Column:
    """Person type equals ``juvenile`` ignoring case (the lookups store it
    upper-cased, the measure names it in proper case)."""
    return F.coalesce(F.lower(_col(person_type)) == F.lit(juvenile.lower()), F.lit(False))
