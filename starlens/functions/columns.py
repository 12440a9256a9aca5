"""Column expressions shared by the star build, the audit and the generators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Audit email format: local part of letters, digits and ._%+-, an @, a domain of letters,
# digits, dots and hyphens, a dot and a top-level part of two or more letters. ASCII
# only, matched over the whole value; \z (not $) so a trailing newline fails.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}\z"

# Stock-code format: SKU- and four or more ASCII digits, nothing else.
SKU_PATTERN = r"^SKU-[0-9]{4,}\z"

# Java regex class for Unicode white space (tabs, newlines, no-break spaces, ...).
_WS = r"\p{IsWhite_Space}"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), f"^{_WS}+|{_WS}+$", "")


def is_blank(c: str | Column) -> Column:
    """True for NULL or a value of only white space."""
    c = col_(c)
    return c.isNull() | c.rlike(f"^{_WS}*\\z")


def full_name_clean(first: str | Column, last: str | Column) -> Column:
    """Stripped name parts, NULL and empty parts dropped, joined by one space; NULL if none."""
    parts = [F.nullif(strip_ws(p), F.lit("")) for p in (first, last)]
    return F.nullif(F.concat_ws(" ", *parts), F.lit(""))


def full_name_padded(first: str | Column, last: str | Column) -> Column:
    """First, a space, last (NULL as empty), then outer U+0020 spaces trimmed."""
    joined = F.concat(F.coalesce(col_(first), F.lit("")), F.lit(" "), F.coalesce(col_(last), F.lit("")))
    return F.trim(joined)


def date_key(ts: str | Column) -> Column:
    """Calendar day of a date or timestamp as the integer YYYYMMDD; -1 when NULL."""
    c = col_(ts)
    key = F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)
    return F.coalesce(key.cast(T.IntegerType()), F.lit(-1))


def date_key_literal(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def line_total(quantity: str | Column, unit_price: str | Column, precision: int = 18) -> Column:
    """Exact signed product; NULL if either side is NULL; fails on overflow (ANSI)."""
    return (col_(quantity) * col_(unit_price)).cast(T.DecimalType(precision, 2))


def like_contains(q: str) -> str:
    """LIKE pattern matching ``q`` anywhere. ``%`` and ``_`` in ``q`` stay wildcards; a
    backslash before an ordinary character stands for that character."""
    out = []
    i = 0
    while i < len(q):
        ch = q[i]
        if ch == "\\":
            nxt = q[i + 1] if i + 1 < len(q) else ""
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def contains_ci(c: str | Column, q: str) -> Column:
    """Case-insensitive containment with LIKE wildcards; NULL never matches."""
    return F.coalesce(col_(c).ilike(like_contains(q)), F.lit(False))


def digit_count(c: str | Column) -> Column:
    """Number of ASCII digits 0-9 in a string."""
    return F.length(F.regexp_replace(col_(c), "[^0-9]", ""))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL conditions do not count; 0 on empty input."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast(T.LongType())


_MASK53 = (1 << 53) - 1


def uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """A reproducible draw in [0, 1) from a hash of seed, tag and row key.

    Unlike ``rand(seed)`` it does not depend on partitioning or row order, and a retried
    task computes the same value.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[col_(k) for k in keys])
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)


def band(bands: list[tuple[str, Column]], otherwise: str) -> Column:
    """The label of the first band whose condition holds, else ``otherwise``.

    ``bands`` pairs a label with a condition, checked in order; a NULL condition does not
    hold, so NULL values fall through to ``otherwise``.
    """
    out = None
    for label, cond in bands:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(otherwise)) if out is not None else F.lit(otherwise)
