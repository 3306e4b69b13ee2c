"""String helpers: white-space stripping, wildcard search, defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII white space, the four
# information separators, NEL, NBSP and the Unicode space separators.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (any of ``WHITESPACE``)."""
    return F.btrim(col, F.lit(WHITESPACE))


def like_pattern(text: str) -> str:
    """The ILIKE pattern ``%text%`` for a user search string.

    ``%`` and ``_`` in the text stay wildcards; a backslash is a literal
    character, so it is doubled before Spark reads it as an escape.
    """
    return "%" + text.replace("\\", "\\\\") + "%"


def has(col: Column | str, text: str) -> Column:
    """``col`` contains ``text`` ignoring case, with SQL wildcards kept.

    Null never matches.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.ilike(like_pattern(text)), F.lit(False))


def first_nonempty(*cols: Column) -> Column:
    """The first argument that is neither null nor empty, else ''."""
    expr = F.lit("")
    for c in reversed(cols):
        expr = F.when(F.coalesce(c, F.lit("")) != "", c).otherwise(expr)
    return expr


def left(col: Column, n: int) -> Column:
    """The first ``n`` characters, null staying null."""
    return F.substring(col, 1, n)
