"""List-text parsing and term cleaning, checked on made-up edge cases and
against the DuckDB forms used by the expected-result SQL."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tunelake.functions.lists import (
    duckdb_normalize_terms,
    duckdb_number_list,
    duckdb_string_list,
    normalize_terms,
    parse_number_list,
    parse_string_list,
    primary_genre,
)

# Made-up list texts covering quoting, escapes, truncation and junk.
STRING_CASES = [
    ("['a b', 'c']", ["a b", "c"]),
    ("[\"it's\", 'x, y']", ["it's", "x, y"]),
    ("[]", []),
    (None, None),
    ("junk", None),
    ("['junk\\x7fska', 'a\\\\x41']", ["junk\x7fska", "a\\x41"]),
    ("['rock', \"", None),
    ("['it\\'s \"q\"']", ["it's \"q\""]),
    ("['caf\\xe9', 'na\\u00efve']", ["café", "naïve"]),
]
NUMBER_CASES = [
    ("[1. 0.5\n 2e-03]", [1.0, 0.5, 0.002]),
    ("[0.1 ... 0.3]", None),
    ("[]", []),
    ("[a b]", None),
    (None, None),
    ("[1.0, 2.0]", [1.0, 2.0]),
]


@pytest.mark.parametrize("text,expected", STRING_CASES)
def test_parse_string_list(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_string_list("t").alias("p")).first()["p"]
    assert got == expected
    duck = duckdb.execute(f"SELECT {duckdb_string_list('t')} FROM (SELECT ?::VARCHAR AS t)", [text]).fetchall()[0][0]
    assert duck == expected


@pytest.mark.parametrize("text,expected", NUMBER_CASES)
def test_parse_number_list(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number_list("t").alias("p")).first()["p"]
    assert got == expected
    duck = duckdb.execute(f"SELECT {duckdb_number_list('t')} FROM (SELECT ?::VARCHAR AS t)", [text]).fetchall()[0][0]
    assert duck == expected


def test_normalize_keeps_first_order_and_drops_blanks(spark):
    df = spark.createDataFrame([(["  Rock ", "rock", "", "POP", " ", "pop"],)], "a array<string>")
    assert df.select(normalize_terms("a").alias("n")).first()["n"] == ["rock", "pop"]


def test_primary_genre_whole_terms_only(spark):
    df = spark.createDataFrame([(["indie rock", "Jazz ", "rock"],), (["indie rock"],), ([],), (None,)],
                               "a array<string>")
    got = [r["g"] for r in df.select(primary_genre("a").alias("g")).collect()]
    assert got == ["jazz", None, None, None]


terms = st.lists(st.text(alphabet=st.sampled_from(list("aBc Ø\t")), max_size=6), max_size=6)


@settings(max_examples=8, deadline=None)
@given(terms)
def test_normalize_laws(spark, items):
    df = spark.createDataFrame([(items,)], "a array<string>")
    once = df.select(normalize_terms("a").alias("n"))
    twice = once.select(normalize_terms("n").alias("n"))
    upper = spark.createDataFrame([([s.upper() for s in items],)], "a array<string>").select(
        normalize_terms("a").alias("n"))
    first = once.first()["n"]
    assert twice.first()["n"] == first
    assert upper.first()["n"] == first
    duck = duckdb.execute(f"SELECT {duckdb_normalize_terms('a')} FROM (SELECT ?::VARCHAR[] AS a)",
                          [items]).fetchall()[0][0]
    assert duck == first


def test_long_lists_do_not_exhaust_the_stack(spark):
    # Made-up long list texts: many items, and one very long item with escapes.
    many = "[" + ", ".join(f"'AR{i:016d}'" for i in range(5000)) + "]"
    long_item = "['" + ("ab\\'c" * 5000) + "']"
    df = spark.createDataFrame([(many,), (long_item,)], "t string")
    got = [r["p"] for r in df.select(parse_string_list("t").alias("p")).collect()]
    assert len(got[0]) == 5000 and got[0][-1] == f"AR{4999:016d}"
    assert got[1] == ["ab'c" * 5000]
