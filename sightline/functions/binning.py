"""Numeric binning: right-closed bins over fixed edges and equal-width bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions.common import as_column


def bin_lower_edge_right_closed(col: Column | str, edges: Sequence[float]) -> Column:
    """Lower edge of the ``(lo, hi]`` bin holding the value, NULL outside the edges.

    Built as one comparison per bin so edge values land exactly: with edges
    10, 13, ..., 37 the value 10 is in no bin, 13 is in the first and 37 in the
    last.
    """
    x = as_column(col)
    out = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        out = F.when(cond, F.lit(lo)) if out is None else out.when(cond, F.lit(lo))
    return out


def right_closed_label(lo: Column | str, width: float) -> Column:
    """Interval label such as ``(10, 13]`` from the lower edge."""
    lo_c = as_column(lo)
    return F.format_string("(%d, %d]", lo_c.cast("long"), (lo_c + F.lit(width)).cast("long"))


def equal_width_bin_start(col: Column | str, width: float, origin: float = 0.0) -> Column:
    """Start of the left-closed ``[lo, lo + width)`` bin, bins aligned on ``origin``."""
    x = as_column(col)
    return (F.floor((x - F.lit(origin)) / F.lit(width)) * F.lit(width) + F.lit(origin)).cast("double")
