"""Text helpers: UTF-8 byte limits, normal forms for fuzzy matching, agent families."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_bytes(c) -> Column:
    """Length of a string in UTF-8 bytes (the unit of the declared limits)."""
    return F.octet_length(_col(c))


def over_limit(c, limit: int) -> Column:
    """True when a non-NULL string is longer than ``limit`` UTF-8 bytes."""
    return F.coalesce(utf8_bytes(c) > F.lit(limit), F.lit(False))


def is_blank(c) -> Column:
    """True for '' or a string of white space only; NULL stays false."""
    return F.coalesce(F.regexp_like(_col(c), F.lit(r"^\s*$")), F.lit(False))


def _normal_form(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


@F.pandas_udf(T.StringType())
def normal_form(s: pd.Series) -> pd.Series:
    """Unicode NFC, full case folding, trimmed, inner white space collapsed.

    Spark has no Unicode normalisation or full case folding, so this one small step
    runs as an Arrow-batched pandas UDF; everything around it stays in the JVM.
    """
    return s.map(_normal_form, na_action="ignore")


# Browser families, checked in this order against the agent text (case-sensitive).
AGENT_FAMILIES = [("Firefox/", "firefox"), ("Chrome/", "chrome"), ("Safari/", "safari")]


def agent_family(c) -> Column:
    """Browser family of a user-agent string: the first marker it contains, else 'other'."""
    c = _col(c)
    expr = None
    for marker, family in AGENT_FAMILIES:
        cond = F.coalesce(F.contains(c, F.lit(marker)), F.lit(False))
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit("other"))
