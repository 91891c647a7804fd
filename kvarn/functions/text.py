"""Text column builders.  All are native Spark expressions (whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Java regex classes: separators and the ASCII controls \t\n\x0b\f\r,
# plus the information separators \x1c-\x1f and NEL (\x85) that Python's str.strip also removes.
_WS = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only spaces)."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def normalize_text(col: Column, lower: bool = True) -> Column:
    """Strip surrounding white space and optionally lower-case by full Unicode rules."""
    out = strip_ws(col)
    return F.lower(out) if lower else out


def before_first(col: Column, marker: str) -> Column:
    """Text before the first ``marker``; unchanged when the marker is absent.

    ``'Stone Tide (1999)'`` gives ``'Stone Tide '`` for marker ``'('``.
    """
    return F.substring_index(col, marker, 1)


def full_name(*parts: Column) -> Column:
    """Space-joined parts; any null part makes the result null (unlike ``concat_ws``)."""
    spaced: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            spaced.append(F.lit(" "))
        spaced.append(part)
    return F.concat(*spaced)


def contains_ignore_case(col: Column, text: str | Column) -> Column:
    """Literal substring test ignoring case; a null value never matches."""
    needle = F.lower(text if isinstance(text, Column) else F.lit(text))
    return F.coalesce(F.contains(F.lower(col), needle), F.lit(False))


def starts_with(col: Column, prefix: str) -> Column:
    """Case-sensitive prefix match; a null value gives null, which a filter drops.

    Left unwrapped so that a filter on it reaches the Parquet scan as StringStartsWith.
    """
    return col.startswith(prefix)
