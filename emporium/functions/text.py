"""Text normalisation expressions.

``trim`` in Spark only removes spaces; API text also carries tabs and
newlines, so white space is stripped with an anchored regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WHITESPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove spaces, tabs and newlines at both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def upper_stripped(c) -> Column:
    return F.upper(strip_ws(c))


def lower_stripped(c) -> Column:
    return F.lower(strip_ws(c))


def full_name(first, last) -> Column:
    """Non-null name parts joined by one space, stripped; NULL when both are NULL."""
    first, last = _col(first), _col(last)
    joined = strip_ws(F.concat_ws(" ", first, last))
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(joined)
