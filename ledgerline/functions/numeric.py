"""Numeric aggregate expressions that keep money exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mean_half_up(col, places: int) -> Column:
    """Mean of a decimal column rounded half up once, from the exact sum and count.

    ``round(avg(x), n)`` rounds twice (``avg`` of a decimal keeps only six
    decimals), which can move a value across a rounding boundary when a group
    holds millions of rows.
    """
    c = _c(col)
    return F.round(F.sum(c) / F.count(c), places)


def safe_ratio(num, den, places: int = 2) -> Column:
    """``round(num / den, places)``, and 0 when the denominator is not positive."""
    return F.when(_c(den) > 0, F.round(_c(num) / _c(den), places)).otherwise(F.lit(0))


def bucketize(col, edges, labels) -> Column:
    """Bands with exclusive upper edges: ``labels[i]`` below ``edges[i]``, the last label otherwise.

    NULL falls in the last band, as a missing measure is treated as out of range.
    """
    c = _c(col)
    out = F.lit(labels[-1])
    for edge, label in reversed(list(zip(edges, labels))):
        out = F.when(c < edge, F.lit(label)).otherwise(out)
    return out


def flag_missing(*cols) -> Column:
    """True when any of ``cols`` is NULL (an enrichment that did not arrive)."""
    out = F.lit(False)
    for c in cols:
        out = out | _c(c).isNull()
    return out
