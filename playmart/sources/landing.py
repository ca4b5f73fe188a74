"""Stage raw JSON landing files: log files (one object per line) and song files.

A landing line is ``(file_path, line_no, text)``. Lines are parsed with Spark's
variant type (``try_parse_json``) and each staging column is taken with
``try_variant_get(v, path, 'string')``, then converted by the same typed conform step
as every other staging path, so quoted numbers and ``""`` in numeric columns are
accepted and a value that does not fit fails.

Spark's JSON parsers silently keep only the first of several values written on one line.
A line is therefore parsed as the first element of an array whose second is the line's own
hash: only if that comes next was the line exactly one value. Blank lines are skipped.

``stage_log_lines`` and ``stage_song_files`` fail the whole load on any bad value;
``validate_log_lines`` instead labels each bad line with its first problem, so a
quarantine can hold them back while good files load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.sources.conform import _fail, bad_type_flag, conform_column, too_long_flag

LINE_COLUMNS = ["file_path", "line_no", "text"]


def default_paths(schema: T.StructType) -> dict[str, str]:
    """One JSON path per column, the key equal to the column name."""
    return {f.name: f"$['{f.name}']" for f in schema.fields}


def path_mapping(paths: list[str] | None, schema: T.StructType = schemas.STAGING_EVENTS) -> dict[str, str] | None:
    """Column name to JSON path, from a list with one path per column in column order."""
    return dict(zip(schemas.column_names(schema), paths, strict=True)) if paths else None


def read_landing_files(spark: SparkSession, uri: str, glob: str | None = None) -> DataFrame:
    """Every file under ``uri`` (nested folders included) as landing lines, numbered from 1.

    Large files are read in splits. Row ids rise by one within a split, so a line's number
    is its place there plus the lines of the file's earlier splits.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    place = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_start")]
    lines = reader.text(uri).select(*place, F.monotonically_increasing_id().alias("_id"), F.regexp_replace("value", "\r$", "").alias("text"))
    splits = lines.groupBy("file_path", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_offset"))
    return lines.join(splits, ["file_path", "_start"]).select("file_path", (F.col("_id") + F.col("_offset")).alias("line_no"), "text")


def is_blank_line() -> Column:
    return F.trim(F.col("text"), F.lit(" \t\n\x0b\f\r")) == F.lit("")


def _with_hash(text: Column) -> Column:
    """The text as first element of an array, parsed; the second is the text's hash."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.xxhash64(text).cast("string"), F.lit('"]')))


def _is_object(text: Column, parsed: Column) -> Column:
    """Whether a text that ``_with_hash`` parsed is exactly one JSON object."""
    alone = F.try_variant_get(parsed, "$[1]", "string") == F.xxhash64(text).cast("string")
    return F.coalesce(alone & F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def keys_and_types(lines: DataFrame) -> DataFrame:
    """One row per key of each line that is one JSON object, with the type of its value.

    ``json_type`` is string, number, boolean, null, object or array. Keys of nested objects
    don't count. An object that repeats a key gives no rows.
    """
    spark = lines.sparkSession
    objects = lines.withColumn("_parsed", _with_hash(F.col("text"))).where(_is_object(F.col("text"), F.col("_parsed")))
    objects = objects.select(*lines.columns, F.try_variant_get("_parsed", "$[0]", "variant").alias("_object"))
    entries = objects.lateralJoin(spark.tvf.variant_explode(F.col("_object").outer()))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    json_type = F.lit("number")
    for name, value in names.items():
        json_type = F.when(kind == name, F.lit(value)).otherwise(json_type)
    return entries.select(*lines.columns, F.col("key").alias("key_name"), json_type.alias("json_type"))


def parse_lines(lines: DataFrame, schema: T.StructType, paths: dict[str, str] | None = None,
                with_reason: bool = False) -> DataFrame:
    """Non-blank lines with ``_malformed``, ``_f`` (one string per staging column) and,
    if asked, ``reason`` (see :func:`first_problem`).

    A good line holds exactly one JSON object. Parsing and every value extraction happen inside one lambda over the parsed variant,
    so the JSON is parsed once per line even where the optimizer copies the expression
    (for instance into a filter on ``reason`` pushed below this projection).
    """
    paths = paths or default_paths(schema)

    def build(line: Column) -> Column:
        v = F.try_variant_get(line, "$[0]", "variant")
        malformed = ~_is_object(F.col("text"), line)
        values = {f.name: F.try_variant_get(v, paths[f.name], "string") for f in schema.fields}
        parts = [malformed.alias("_malformed"), F.struct(*[c.alias(n) for n, c in values.items()]).alias("_f")]
        if with_reason:
            parts.append(first_problem(malformed, values, schema).alias("reason"))
        return F.struct(*parts)

    parsed = F.transform(F.array(_with_hash(F.col("text"))), build)[0]
    out = lines.where(~is_blank_line()).withColumn("_p", parsed)
    cols = ["_malformed", "_f"] + (["reason"] if with_reason else [])
    return out.select(*lines.columns, *[F.col("_p")[c].alias(c) for c in cols])


def first_problem(malformed: Column, values: dict[str, Column], schema: T.StructType) -> Column:
    """'malformed', 'bad_type' or 'too_long' (the first that applies), else NULL."""
    bad_type = F.lit(False)
    too_long = F.lit(False)
    for f in schema.fields:
        c = values[f.name]
        bad_type = bad_type | bad_type_flag(c, T.StringType(), f.dataType)
        if isinstance(f.dataType, T.StringType):
            too_long = too_long | too_long_flag(c, f)
    return (F.when(malformed, F.lit("malformed"))
            .when(bad_type, F.lit("bad_type"))
            .when(too_long, F.lit("too_long")))


def validate_log_lines(lines: DataFrame, paths: dict[str, str] | None = None) -> DataFrame:
    """Every non-blank line with ``reason``: its first problem, NULL for a good line."""
    return parse_lines(lines, schemas.STAGING_EVENTS, paths, with_reason=True)


def quarantine_report(checked: DataFrame) -> DataFrame:
    """Bad lines of :func:`validate_log_lines` and the number of bad lines in the same file."""
    bad = checked.where(F.col("reason").isNotNull())
    per_file = bad.groupBy("file_path").agg(F.count(F.lit(1)).alias("bad_lines_in_file"))
    return bad.join(per_file, "file_path").select("file_path", "line_no", "reason", "bad_lines_in_file")


def _guarded(parsed: DataFrame, schema: T.StructType, message: str) -> DataFrame:
    """Unpack the values, putting the malformed-line check inside every staging column."""
    names = schemas.column_names(schema)
    bad = F.col("_malformed")
    keep = [c for c in parsed.columns if c not in ("_f", "_malformed")]
    return parsed.select(*keep, *[F.when(bad, _fail(message)).otherwise(F.col("_f")[n]).alias(n) for n in names])


def stage_log_lines(lines: DataFrame, paths: dict[str, str] | None = None, keep_source: bool = False) -> DataFrame:
    """Staging.events rows from log lines; any bad line fails the whole load.

    With ``keep_source`` the rows also carry the ``file_path`` and ``line_no`` they came from.
    """
    return stage_parsed_lines(parse_lines(lines, schemas.STAGING_EVENTS, paths), keep_source)


def stage_parsed_lines(parsed: DataFrame, keep_source: bool = False) -> DataFrame:
    """As :func:`stage_log_lines`, from lines that :func:`parse_lines` has parsed."""
    parsed = _guarded(parsed, schemas.STAGING_EVENTS, "staging.events: malformed JSON line")
    cols = [conform_column(parsed, f, "staging.events") for f in schemas.STAGING_EVENTS.fields]
    return parsed.select(*(["file_path", "line_no"] if keep_source else []), *cols)


def song_file_texts(lines: DataFrame) -> DataFrame:
    """One text per song file: its lines joined in order (a song file holds one object)."""
    return lines.groupBy("file_path").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]),
                     "\n").alias("text")).withColumn("line_no", F.lit(1).cast("long"))


def stage_song_files(lines: DataFrame, paths: dict[str, str] | None = None) -> DataFrame:
    """Staging.songs rows, one per song file; any bad value fails the whole load."""
    texts = song_file_texts(lines)
    parsed = _guarded(parse_lines(texts.select(*LINE_COLUMNS), schemas.STAGING_SONGS, paths), schemas.STAGING_SONGS,
                      "staging.songs: malformed JSON file")
    return parsed.select(*[conform_column(parsed, f, "staging.songs") for f in schemas.STAGING_SONGS.fields])


# ---------------------------------------------------------------- loads straight from files

def read_json_paths(spark: SparkSession, uri: str, schema: T.StructType = schemas.STAGING_EVENTS,
                    paths: list[str] | None = None) -> DataFrame:
    """Typed staging rows from every JSON-lines file under ``uri``, one JSON path per column.

    ``paths`` lists one path per schema column, in column order (default: each column's
    own name as key). Any bad line fails the load.
    """
    mapping = path_mapping(paths, schema)
    lines = read_landing_files(spark, uri)
    parsed = _guarded(parse_lines(lines, schema, mapping), schema, f"{schema_name(schema)}: malformed JSON line")
    return parsed.select(*[conform_column(parsed, f, schema_name(schema)) for f in schema.fields])


def read_json_auto(spark: SparkSession, uri: str, schema: T.StructType = schemas.STAGING_SONGS) -> DataFrame:
    """Typed staging rows from every one-object JSON file under ``uri``, keys matched to column names."""
    texts = song_file_texts(read_landing_files(spark, uri))
    parsed = _guarded(parse_lines(texts.select(*LINE_COLUMNS), schema), schema,
                      f"{schema_name(schema)}: malformed JSON file")
    return parsed.select(*[conform_column(parsed, f, schema_name(schema)) for f in schema.fields])


def schema_name(schema: T.StructType) -> str:
    for name, s in (("staging.events", schemas.STAGING_EVENTS), ("staging.songs", schemas.STAGING_SONGS)):
        if s == schema:
            return name
    return "staging"
