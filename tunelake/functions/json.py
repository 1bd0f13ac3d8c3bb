"""Parsing JSON objects with a declared schema, telling malformed text apart.

``from_json`` in permissive mode returns a struct of nulls for truncated or
mistyped text; adding a ``_corrupt_record`` field to the schema makes Spark
keep the raw text there instead, so "parses as a JSON object of this shape"
is a plain null check. NaN and Infinity literals are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def _with_corrupt_field(schema) -> T.StructType:
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def parse_json_object(col, schema) -> tuple[Column, Column]:
    """(parsed struct, ok): ok is true when the text is a JSON object whose
    fields fit the schema; parsed is null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.from_json(c, _with_corrupt_field(schema), {"columnNameOfCorruptRecord": CORRUPT})
    ok = parsed.isNotNull() & parsed[CORRUPT].isNull()
    return F.when(ok, parsed.dropFields(CORRUPT)), ok
