"""Text column expressions.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a text value is NULL, empty or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """The value unchanged, or NULL when it is empty or only spaces."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def trimmed(c: Column | str) -> Column:
    """Trimmed text, NULL when missing."""
    c = _col(c)
    return F.when(~is_missing(c), F.trim(c))


# A control character that never occurs in report text, used to mark word
# starts for ``initcap``.
_WORD_MARK = "\u0001"


def title_case(c: Column | str, separators: str = rules.TITLE_CASE_SEPARATORS) -> Column:
    """Lower-cases, then capitalises the first character and every character
    that follows one of ``separators``.

    Unlike plain ``initcap`` this treats punctuation such as ``-`` and ``/``
    as word starts (``A-B/C``), while an apostrophe never starts a word
    (``O'neil``). Each non-space separator is followed by a marker and a
    space, native ``initcap`` capitalises after every space, and the markers
    are removed again: three code-generated expressions, no lambda.
    """
    c = _col(c)
    others = "".join(ch for ch in separators if ch != " ")
    klass = "".join("\\" + ch if ch in "\\^]-[" else ch for ch in others)
    marked = F.regexp_replace(F.lower(c), f"([{klass}])", "$1" + _WORD_MARK + " ")
    return F.regexp_replace(F.initcap(marked), _WORD_MARK + " ", "")


def squeeze_spaces(c: Column | str) -> Column:
    """Collapses runs of spaces into one and trims both ends."""
    return F.trim(F.regexp_replace(_col(c), " {2,}", " "))


def clean_street(c: Column | str) -> Column:
    """Street text as stored in the fact: title case, single spaces,
    trimmed; NULL when missing."""
    c = _col(c)
    return F.when(~is_missing(c), squeeze_spaces(title_case(c)))


def replace_text(c: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Literal substring replacements, applied in order."""
    out = _col(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def before_delimiter(c: Column | str, delimiter: str = " ") -> Column:
    """Text before the first ``delimiter`` (the whole value if it has none)."""
    return F.substring_index(_col(c), delimiter, 1)
