"""Small conditional expressions used by the ranking and merge steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def presence_flag(c) -> Column:
    """0 for NULL, 1 otherwise; an empty string counts as present."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(0)).otherwise(F.lit(1))


def coalesce_default(a, b) -> Column:
    """First non-NULL of a value and a fallback (a sentinel or the stored value)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.lit(b) if not isinstance(b, Column) else b
    return F.coalesce(a, b)
