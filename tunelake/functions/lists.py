"""List-text parsing and term cleaning, as JVM-side column expressions.

The stored catalogue keeps its array columns as Python list text, e.g.
``['rock', "rock 'n' roll", 'junk\\x7fska']``, and its number arrays as NumPy
text, e.g. ``[1. 0.87 0.5\\n 2e-03]``. These expressions turn them into real
arrays without any Python UDF, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One quoted item of Python list text: single- or double-quoted, with
# backslash escapes. ITEM is the plain form (also used by DuckDB); JVM_ITEM
# consumes runs of ordinary characters possessively, so Java's regex engine
# recurses only per escape, not per character, and long lists cannot
# overflow a task's stack.
_ITEM = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_JVM_ITEM = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
STRING_LIST_PATTERN = (
    r"^\s*\[\s*(?:(?:%s)(?:\s*,\s*(?:%s))*\s*,?)?\s*\]\s*$" % (_ITEM, _ITEM)
)
_MARK = "\u0001"
# A \xNN escape not itself preceded by an escaping backslash.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
_LONG_ESCAPE = r"(?<!\\)(?:\\\\)*\\U([0-9a-fA-F]{8})"
_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}

NUMBER_LIST_PATTERN = r"^\s*\[[^\[\]]*\]\s*$"
ELISION = "..."

# The five main genres that can label a song, in no particular order.
MAIN_GENRES = ["rock", "pop", "electronic", "jazz", "folk"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _is_list_text(text: Column) -> Column:
    """Whether text is exactly '[' quoted items separated by commas ']'.

    Checked without a regex loop over the whole list: the text outside the
    quoted items may hold only brackets, commas and white space, and with
    each item replaced by a marker and white space removed it must read
    '[m,m,...,m]' (a trailing comma allowed) for its number of items.
    """
    outside = F.regexp_replace(text, _JVM_ITEM, "")
    n = F.size(F.regexp_extract_all(text, F.lit(_JVM_ITEM), 0))
    skeleton = F.regexp_replace(F.regexp_replace(text, _JVM_ITEM, _MARK), r"\s++", "")
    items = F.array_join(F.array_repeat(F.lit(_MARK), n), ",")
    return (outside.rlike(r"^[\s,\[\]]*+$") & ~text.contains(_MARK)
            & ((skeleton == F.concat(F.lit("["), items, F.lit("]")))
               | ((n > 0) & (skeleton == F.concat(F.lit("["), items, F.lit(",]"))))))


def _decode_long_escapes(text: Column) -> Column:
    """Replace every escape of eight hex digits (characters such as emoji) by its character."""
    codes = F.array_distinct(F.regexp_extract_all(text, F.lit(_LONG_ESCAPE), 1))
    decoded = F.aggregate(codes, text, lambda done, code: F.replace(
        done, F.concat(F.lit("\\U"), code), F.decode(F.unhex(code), "UTF-32")))
    return F.when(text.contains("\\U"), decoded).otherwise(text)


def parse_string_list(col) -> Column:
    """Python list text to ``array<string>``: quoted items in order, escapes
    decoded; ``'[]'`` gives an empty array; anything else gives null."""
    text = _c(col)
    as_json = F.regexp_replace(_decode_long_escapes(text), _HEX_ESCAPE, r"$1\\u00$2")
    parsed = F.from_json(as_json, "array<string>", _JSON_OPTIONS)
    return F.when(_is_list_text(text), parsed)


def parse_number_list(col) -> Column:
    """NumPy array text to ``array<double>``; elided (``...``) or unparsable
    text gives null."""
    text = _c(col)
    inner = F.regexp_extract(text, r"\[([^\[\]]*)\]", 1)
    tokens = F.filter(F.split(F.regexp_replace(inner, r"^[\s,]+|[\s,]+$", ""), r"[\s,]+"),
                      lambda t: t != F.lit(""))
    numbers = F.transform(tokens, lambda t: t.try_cast("double"))
    ok = text.rlike(NUMBER_LIST_PATTERN) & ~text.contains(ELISION) & F.forall(numbers, lambda x: x.isNotNull())
    return F.when(ok, numbers)


def clean_term(x: Column) -> Column:
    """Trim white space at both ends and lower-case one term."""
    return F.lower(F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))


def normalize_terms(arr) -> Column:
    """Clean every term, drop blanks, keep the first of repeats, keep order."""
    cleaned = F.transform(_c(arr), clean_term)
    return F.array_distinct(F.filter(cleaned, lambda x: x.isNotNull() & (x != F.lit(""))))


def primary_genre(arr, genres=None) -> Column:
    """First cleaned term (in the song's own order) that is a main genre.

    Whole terms only: 'indie rock' is not 'rock'. Null when there is none.
    """
    allowed = [g.lower() for g in (genres or MAIN_GENRES)]
    cleaned = F.transform(_c(arr), clean_term)
    return F.get(F.filter(cleaned, lambda x: x.isin(allowed)), 0)


# DuckDB forms of the same parsing, used by the expected-result SQL that tests each
# query against an independent engine. They build SQL text only.

def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def duckdb_string_list(col: str) -> str:
    """DuckDB expression equal to :func:`parse_string_list`."""
    unquoted = (
        "CASE WHEN left(x, 1) = '''' "
        "THEN replace(replace(x[2:-2], '\"', '\\\"'), '\\''', '''') ELSE x[2:-2] END"
    )
    as_json = (f"replace(replace(replace({unquoted}, '\\\\', chr(1)), '\\x', '\\u00'), chr(1), '\\\\')")
    decoded = f"json_extract_string(('\"' || {as_json} || '\"')::JSON, '$')"
    return (f"(CASE WHEN regexp_full_match({col}, {_sql_literal(STRING_LIST_PATTERN[1:-1])}) "
            f"THEN list_transform(regexp_extract_all({col}, {_sql_literal(_ITEM)}), lambda x: {decoded}) END)")


def duckdb_number_list(col: str) -> str:
    """DuckDB expression equal to :func:`parse_number_list`."""
    inner = f"regexp_extract({col}, '\\[([^\\[\\]]*)\\]', 1)"
    tokens = (f"list_filter(string_split_regex(regexp_replace({inner}, '^[\\s,]+|[\\s,]+$', '', 'g'), "
              f"'[\\s,]+'), lambda t: t <> '')")
    nums = f"list_transform({tokens}, lambda t: TRY_CAST(t AS DOUBLE))"
    return (f"(CASE WHEN regexp_full_match({col}, {_sql_literal(NUMBER_LIST_PATTERN[1:-1])}) "
            f"AND NOT contains({col}, '...') AND len(list_filter({nums}, lambda v: v IS NULL)) = 0 "
            f"THEN {nums} END)")


def duckdb_clean_term(x: str) -> str:
    return f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


def duckdb_normalize_terms(list_expr: str) -> str:
    """DuckDB expression equal to :func:`normalize_terms`."""
    cleaned = f"list_filter(list_transform({list_expr}, lambda y: {duckdb_clean_term('y')}), lambda y: y <> '')"
    return f"list_filter({cleaned}, lambda y, i: list_position({cleaned}, y) = i)"


def duckdb_primary_genre(list_expr: str, genres=None) -> str:
    allowed = ", ".join(_sql_literal(g) for g in (genres or MAIN_GENRES))
    return (f"list_filter(list_transform({list_expr}, lambda y: {duckdb_clean_term('y')}), "
            f"lambda y: y IN ({allowed}))[1]")
