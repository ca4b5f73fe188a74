"""Convert rows to a table's declared types, failing the load on any bad value.

The checks live inside the output column expressions (``when(bad, raise_error(...))``)
so they run on exactly the rows being written and cannot be skipped. Rules:

* integral targets accept integers, integral decimals (``1.0``), quoted numbers and
  integral doubles; a fraction, a non-number or a value out of range fails;
* ``''`` is NULL for every numeric target;
* strings keep their exact value; one longer than its UTF-8 byte limit fails;
* a NULL in a required column fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.functions.text import utf8_bytes

_RANGES = {
    T.ShortType: (-(2 ** 15), 2 ** 15 - 1),
    T.IntegerType: (-(2 ** 31), 2 ** 31 - 1),
    T.LongType: (-(2 ** 63), 2 ** 63 - 1),
}


def _fail(message: str) -> Column:
    return F.raise_error(F.lit(message))


#: A decimal number, as JSON writes it or quoted: no NaN, no infinity and no type letter.
_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: A number without exponent that has a fraction, however small.
_FRACTION = r"^[^eE]*[.][0-9]*[1-9]"


def number_problem(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Why a value doesn't fit a numeric type, NULL if it does; a missing or empty one does."""
    is_text, is_whole = isinstance(source, T.StringType), isinstance(target, tuple(_RANGES))
    value = F.nullif(c, F.lit("")) if is_text else c
    number = value.try_cast("double")
    checks = [(~value.rlike(_NUMBER) | (F.abs(number) == float("inf")) if is_text else F.isnan(number) & F.lit(is_whole), "not a number")]
    if is_whole:
        lo, hi = _RANGES[type(target)]
        exact = value.try_cast("decimal(38,9)")
        if not isinstance(source, tuple(_RANGES)):
            checks.append((value.rlike(_FRACTION) & ~value.rlike("[eE]") | (exact != F.floor(exact)) if is_text else number != F.floor(number), "not an integer"))
        checks.append((exact.isNull() | (exact < F.lit(lo)) | (exact > F.lit(hi)), "value out of range"))
    problem = F.lit(None).cast("string")
    for bad, message in reversed(checks):
        problem = F.when(bad, F.lit(message)).otherwise(problem)
    return F.when(value.isNotNull(), problem)


def _number(c: Column, source: T.DataType, target: T.DataType, name: str, table: str) -> Column:
    problem = number_problem(c, source, target)
    value = F.nullif(c, F.lit("")) if isinstance(source, T.StringType) else c
    cast = value.try_cast("decimal(38,9)").cast(target) if isinstance(target, tuple(_RANGES)) else value.cast("double")
    return F.when(problem.isNotNull(), F.raise_error(F.concat(F.lit(f"{table}.{name}: "), problem))).otherwise(cast)


def _string(c: Column, source: T.DataType, limit: int | None, name: str, table: str) -> Column:
    value = c if isinstance(source, T.StringType) else c.cast("string")
    if limit is None:
        return value
    return F.when(utf8_bytes(value) > F.lit(limit), _fail(f"{table}.{name}: longer than {limit} bytes")) \
        .otherwise(value)


def conform_column(df: DataFrame, field: T.StructField, table: str, source_name: str | None = None) -> Column:
    """One output column of ``conform``: the cast value of ``source_name`` with its checks."""
    src = source_name or field.name
    c = F.col(src)
    source = df.schema[src].dataType
    target = field.dataType
    if isinstance(target, (*_RANGES, T.DoubleType)):
        value = _number(c, source, target, field.name, table)
    elif isinstance(target, T.StringType):
        value = _string(c, source, field.metadata.get("max_bytes"), field.name, table)
    else:
        value = c.cast(target)
    if not field.nullable:
        value = F.when(value.isNull(), _fail(f"{table}.{field.name}: NULL in a required column")).otherwise(value)
    return value.alias(field.name)


def conform(df: DataFrame, schema: T.StructType, table: str = "table",
            rename: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``df`` as the columns of ``schema``, cast and checked; ``rename`` maps target to source."""
    rename = rename or {}
    return df.select(*[conform_column(df, f, table, rename.get(f.name)) for f in schema.fields])


def conform_play_log(play_log: DataFrame) -> DataFrame:
    """Parsed log records (``play_log``) as ``staging.events`` rows; ``src_file`` is dropped."""
    return conform(play_log, schemas.STAGING_EVENTS, "staging.events")


def conform_song_records(song_records: DataFrame) -> DataFrame:
    """Parsed catalogue records (``song_records``) as ``staging.songs`` rows."""
    return conform(song_records, schemas.STAGING_SONGS, "staging.songs")


def check_required(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Re-check byte limits and required columns of rows already typed as ``schema``."""
    return df.select(*[conform_column(df, f, table) for f in schema.fields])


# ---------------------------------------------------------------- validation without failing

def bad_type_flag(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """True when a value does not convert to ``target``, by the very check of ``conform``."""
    return number_problem(c, source, target).isNotNull() if isinstance(target, (*_RANGES, T.DoubleType)) else F.lit(False)


def too_long_flag(c: Column, field: T.StructField) -> Column:
    """True when a string is longer than the field's UTF-8 byte limit."""
    limit = field.metadata.get("max_bytes")
    if limit is None:
        return F.lit(False)
    return F.coalesce(utf8_bytes(c.cast("string")) > F.lit(limit), F.lit(False))
