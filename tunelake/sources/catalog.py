"""The song catalogue: read it, type it, write it, export and re-import it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.lists import parse_number_list, parse_string_list
from tunelake.schema import (
    NUMBER_LIST_COLUMNS,
    SONGS_SCHEMA,
    SONGS_TEXT_SCHEMA,
    STRING_LIST_COLUMNS,
)


def read_songs_text(spark: SparkSession, path: str) -> DataFrame:
    """The stored catalogue as written by older builds: list columns as text.

    The declared schema keeps every later projection prunable at the scan.
    """
    return spark.read.schema(SONGS_TEXT_SCHEMA).parquet(path)


def type_catalog(songs_text: DataFrame) -> DataFrame:
    """Turn every list-text column into a real array; other columns unchanged.

    Columns that are already arrays are left as they are, so a catalogue
    written by this library loads through the same call.
    """
    fields = dict((f.name, f.dataType) for f in songs_text.schema.fields)
    out = []
    for name in songs_text.columns:
        is_text = fields[name].simpleString() == "string"
        if name in STRING_LIST_COLUMNS and is_text:
            out.append(parse_string_list(name).alias(name))
        elif name in NUMBER_LIST_COLUMNS and is_text:
            out.append(parse_number_list(name).alias(name))
        else:
            out.append(F.col(name))
    return songs_text.select(*out)


def load_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Load the catalogue with one declared schema and typed array columns."""
    typed = type_catalog(read_songs_text(spark, path))
    return typed.select(*[F.col(f.name).cast(f.dataType) for f in SONGS_SCHEMA.fields])


def list_parse_failures(songs_text: DataFrame) -> DataFrame:
    """Per list column, how many present values failed to parse (one pass)."""
    aggs = []
    for name in STRING_LIST_COLUMNS + NUMBER_LIST_COLUMNS:
        parsed = parse_string_list(name) if name in STRING_LIST_COLUMNS else parse_number_list(name)
        aggs.append(F.count_if(F.col(name).isNotNull() & parsed.isNull()).alias(name))
    wide = songs_text.agg(*aggs)
    names = STRING_LIST_COLUMNS + NUMBER_LIST_COLUMNS
    return wide.unpivot([], names, "column_name", "failed")


def write_catalog(songs: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store the catalogue as Parquet, replacing the previous version."""
    writer = songs.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# CSV cannot hold arrays; they travel as JSON text, which keeps quotes,
# commas, line breaks and Unicode, and tells an empty array from null. A null
# is written as an empty field and an empty string as a quoted one. Line breaks
# in text are written as \n and \r (JSON does so by itself), so that every line is
# a whole row and a large file can be read by many tasks; a backslash of the text
# is written as \s.
_LINE_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def _escape_lines(text: Column) -> Column:
    for plain, escaped in _LINE_ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _restore_lines(text: Column) -> Column:
    for plain, escaped in reversed(_LINE_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def to_csv_frame(songs: DataFrame) -> DataFrame:
    """Encode array columns as JSON text and line breaks in text; other columns pass through."""
    out = []
    for f in songs.schema.fields:
        if f.dataType.typeName() == "array":
            out.append(F.to_json(F.col(f.name)).alias(f.name))
        elif f.dataType.typeName() == "string":
            out.append(_escape_lines(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return songs.select(*out)


def write_csv(songs: DataFrame, path: str) -> None:
    """Write the catalogue as CSV files with a header, arrays as JSON text, one line per row."""
    writer = to_csv_frame(songs).write.mode("overwrite")
    writer.option("header", "true").option("escape", '"').option("quote", '"')
    writer.option("emptyValue", '""').option("nullValue", "")
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    writer.csv(path)


# Unquoted empty fields are nulls; quoted empty fields are empty strings. The
# reader's null token is set to a value no field holds, so that an empty
# string is not turned into a null after unquoting.
_NEVER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema=SONGS_SCHEMA) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with declared types."""
    from pyspark.sql import types as T

    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType, True)
        for f in schema.fields
    ])
    raw = (spark.read.schema(text_schema)
           .option("header", "true").option("escape", '"').option("quote", '"')
           .option("lineSep", "\n").option("nullValue", _NEVER).option("emptyValue", "")
           .option("nanValue", "NaN").option("mode", "FAILFAST")
           .csv(path))
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            out.append(F.from_json(F.col(f.name), f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(_restore_lines(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return raw.select(*out)
