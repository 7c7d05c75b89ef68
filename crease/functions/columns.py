"""Scalar column expressions.

Each helper returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.cricket import CREDITED_KINDS

# Every character Unicode counts as white space (the set Python's str.isspace
# accepts): ASCII controls, space, NEL, no-break space, the Ogham mark, the
# typographic spaces U+2000-U+200A, line and paragraph separators, the narrow
# no-break and medium mathematical spaces, and the ideographic space.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove Unicode white space from both ends; null stays null."""
    return F.trim(_col(c), F.lit(UNICODE_SPACE))


def parse_ymd(c: str | Column) -> Column:
    """Parse a year-first date written with '-' or '/', one- or two-digit
    month and day.  Impossible dates (such as Feb 30) give null."""
    return F.try_to_date(F.translate(_col(c), "/", "-"), "yyyy-M-d")


def unordered_pair(a: str | Column, b: str | Column) -> tuple[Column, Column]:
    """The lesser and greater of two names in binary order; null when either is null."""
    a, b = _col(a), _col(b)
    both = a.isNotNull() & b.isNotNull()
    return F.when(both, F.least(a, b)), F.when(both, F.greatest(a, b))


def ratio_half_up(numerator: str | Column, denominator: str | Column,
                  scale: int = 2, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half-up to ``scale`` places.

    Exact integer arithmetic on non-negative whole numbers, so 2.675 rounds to
    2.68 whatever its binary form.  Null when the denominator is zero or null.
    """
    n, d = _col(numerator).cast("long"), _col(denominator).cast("long")
    unit = 10 ** scale
    # decimal(20,0) / decimal(20,0) keeps 18 fractional digits, enough for
    # floor() to be exact for any denominator below 10**17.
    scaled = (F.lit(2 * factor * unit) * n + d).cast("decimal(20,0)")
    whole = F.floor(scaled / (F.lit(2) * d).cast("decimal(20,0)"))
    return F.when(d > 0, whole.cast("double") / F.lit(float(unit)))


def is_credited(kind: str | Column) -> Column:
    """True when a dismissal kind is credited to the bowler (case matters)."""
    return _col(kind).isin(*CREDITED_KINDS)
