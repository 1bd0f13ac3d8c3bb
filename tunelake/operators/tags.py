"""Genre terms: cleaning, counts, top terms and per-term means.

The term list of a song is its ``artist_terms`` list text, parsed, trimmed,
lower-cased, with blanks and repeats dropped, so each song counts once per
term. One scan, one explode, one shuffle on the term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.lists import (
    duckdb_normalize_terms,
    duckdb_primary_genre,
    duckdb_string_list,
    normalize_terms,
    parse_string_list,
)
from tunelake.functions.numeric import nan_to_null
from tunelake.session import checkpoint_root


def terms_column(songs: DataFrame, column: str = "artist_terms"):
    """The cleaned term array of each row, from list text or an array column."""
    dtype = songs.schema[column].dataType.simpleString()
    arr = parse_string_list(column) if dtype == "string" else F.col(column)
    return normalize_terms(arr)


def normalized_terms(songs: DataFrame, column: str = "artist_terms") -> DataFrame:
    """song_id, artist_id and the cleaned term list, one row per input row."""
    return songs.select("song_id", "artist_id", terms_column(songs, column).alias("terms"))


def song_terms(songs: DataFrame, extra: list[str] | None = None, column: str = "artist_terms") -> DataFrame:
    """One row per (row, cleaned term), carrying ``extra`` columns."""
    cols = [F.col(c) for c in (extra or [])]
    return songs.select(*cols, F.explode(terms_column(songs, column)).alias("term"))


def tag_counts(songs: DataFrame, column: str = "artist_terms") -> DataFrame:
    """Rows carrying each cleaned term."""
    return song_terms(songs, column=column).groupBy("term").agg(F.count(F.lit(1)).alias("songs"))


def top_tags(songs: DataFrame, n: int = 10, column: str = "artist_terms") -> DataFrame:
    """The n most frequent terms (ties: term ascending), ranked from 1."""
    top = tag_counts(songs, column).orderBy(F.desc("songs"), F.asc("term")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("songs"), F.asc("term"))).alias("rank"),
                      "term", "songs")


def tag_metric_means(songs: DataFrame, metrics: tuple[str, ...] = ("tempo", "loudness"), n: int = 10,
                     column: str = "artist_terms") -> DataFrame:
    """Songs and mean of each metric for the n most frequent terms.

    One aggregation over all terms gives counts and means together; the top
    n are then taken from that result (a bounded top-k, no driver round trip).
    Null and NaN values are skipped; tempo 0 counts.
    """
    exploded = song_terms(songs, extra=list(metrics), column=column)
    aggs = [F.count(F.lit(1)).alias("songs")] + [F.avg(nan_to_null(m)).alias(f"avg_{m}") for m in metrics]
    per_term = exploded.groupBy("term").agg(*aggs)
    top = per_term.orderBy(F.desc("songs"), F.asc("term")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("songs"), F.asc("term"))).alias("rank")
    return top.select(rank, "term", "songs", *[f"avg_{m}" for m in metrics])


def approx_tag_counts(songs: DataFrame, support: float = 0.01, counters: int = 50_000,
                      column: str = "artist_terms") -> DataFrame:
    """Frequent terms with song counts from bounded per-task summaries.

    Each task keeps a Misra-Gries summary of at most ``counters`` terms
    (merging Arrow batches of exact counts and, when full, lowering every
    counter by the (counters+1)-th largest). A term's summed estimate is at
    most E below its true count and never above it, where E, the sum of the
    tasks' decrements, is tracked exactly and is at most
    occurrences / (counters + 1). Terms estimated at ``support * n - E`` or
    more are reported, so every term carried by ``support`` of the rows is.
    """
    import numpy as np
    import pandas as pd

    term_lists = songs.select(terms_column(songs, column).alias("terms"))

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        decrement = 0
        for pdf in batches:
            rows += len(pdf)
            lists = [t for t in pdf["terms"] if t is not None and len(t)]
            if lists:
                counts = pd.Series(np.concatenate(lists)).value_counts()
                summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = int(summary.nlargest(counters + 1).iloc[-1])
                decrement += cut
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"term": summary.index.astype(object), "cnt": summary.values.astype("int64"),
                            "rows": 0, "err": 0})
        yield pd.concat([out, pd.DataFrame({"term": [None], "cnt": [0], "rows": [rows], "err": [decrement]})],
                        ignore_index=True)

    summaries = term_lists.mapInPandas(summarize, "term string, cnt long, rows long, err long")
    checkpoint_root(songs.sparkSession)
    summaries = summaries.checkpoint()
    # n and E ride on the rows without a term, one per task.
    seen = summaries.where("term is null").agg(F.sum("rows").alias("n"), F.sum("err").alias("e")).first()
    least = (seen["n"] or 0) * support - (seen["e"] or 0)
    totals = summaries.where("term is not null").groupBy("term").agg(F.sum("cnt").alias("songs_est"))
    return totals.where(F.col("songs_est") >= least)


def genre_tag_agreement(songs: DataFrame) -> DataFrame:
    """Per primary genre of the stored terms: songs, how many of them carry
    looked-up tags whose own primary genre agrees, how many have no tags, and
    the agreeing share. One scan and one small aggregation."""
    from tunelake.functions.lists import primary_genre

    terms_genre = primary_genre(parse_string_list("artist_terms"))
    tags_genre = primary_genre(parse_string_list("artist_genre"))
    labelled = songs.select(terms_genre.alias("genre"), tags_genre.alias("tag_genre"),
                            F.col("artist_genre").isNull().alias("untagged")).where(F.col("genre").isNotNull())
    per = labelled.groupBy("genre").agg(
        F.count(F.lit(1)).alias("songs"),
        F.count_if(F.col("tag_genre") == F.col("genre")).alias("agreeing"),
        F.count_if("untagged").alias("untagged"))
    return per.withColumn("agreement", F.col("agreeing") / F.col("songs"))


def catalog_cube(songs: DataFrame) -> DataFrame:
    """Songs, artists, mean tempo and mean loudness for every combination of year,
    country and genre term, where null stands for all.

    Unknown years and countries count under "all" alone. Rows are first added up
    per artist, so that subtotals are made from far fewer rows, and an artist with
    very many songs is one row in each.
    """
    term = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(terms_column(songs), F.array())))
    rows = songs.select(F.when(F.col("year") != 0, F.col("year")).alias("year"),
                        F.when(F.col("artist_location") != "", F.col("artist_location")).alias("country"),
                        term.alias("term"), "artist_id", nan_to_null("tempo").alias("tempo"), nan_to_null("loudness").alias("loudness"))
    measures = ("tempo", "loudness")
    per_artist = rows.groupBy("year", "country", "term", "artist_id").agg(
        F.count(F.lit(1)).alias("songs"), *[F.sum(m).alias(m) for m in measures], *[F.count(m).alias(f"{m}_known") for m in measures])
    # The term stays in every set: its null already stands for all terms of a row.
    sets = [["year", "country", "term"], ["year", "term"], ["country", "term"], ["term"]]
    cube = per_artist.groupingSets([[F.col(c) for c in s] for s in sets], "year", "country", "term").agg(
        F.grouping("year").alias("all_years"), F.grouping("country").alias("all_countries"),
        F.sum("songs").alias("songs"), F.count_distinct("artist_id").alias("artists"),
        *[F.try_divide(F.sum(m), F.sum(f"{m}_known")).alias(f"avg_{m}") for m in measures])
    named = (F.col("year").isNotNull() | (F.col("all_years") == 1)) & (F.col("country").isNotNull() | (F.col("all_countries") == 1))
    return cube.where(named).select("year", "country", "term", "songs", "artists", "avg_tempo", "avg_loudness")


# Expected-result SQL (DuckDB) over a view "songs".
_TERMS = duckdb_normalize_terms(duckdb_string_list("artist_terms"))

NORMALIZE_TERMS_SQL = f"SELECT song_id, artist_id, {_TERMS} AS terms FROM songs"

TAG_COUNTS_SQL = f"""
SELECT term, count(*) AS songs FROM (SELECT unnest({_TERMS}) AS term FROM songs) GROUP BY term
"""

TOP_TAGS_SQL = f"""
SELECT row_number() OVER (ORDER BY songs DESC, term)::INT AS rank, term, songs
FROM ({TAG_COUNTS_SQL}) ORDER BY songs DESC, term LIMIT 10
"""

TAG_TEMPO_LOUDNESS_SQL = f"""
WITH t AS (SELECT unnest({_TERMS}) AS term, tempo, loudness FROM songs),
agg AS (SELECT term, count(*) AS songs,
          avg(CASE WHEN NOT isnan(tempo) THEN tempo END) AS avg_tempo,
          avg(CASE WHEN NOT isnan(loudness) THEN loudness END) AS avg_loudness
        FROM t GROUP BY term)
SELECT row_number() OVER (ORDER BY songs DESC, term)::INT AS rank, term, songs, avg_tempo, avg_loudness
FROM agg ORDER BY songs DESC, term LIMIT 10
"""

GENRE_TAG_AGREEMENT_SQL = f"""
WITH l AS (SELECT {duckdb_primary_genre(duckdb_string_list('artist_terms'))} AS genre,
                  {duckdb_primary_genre(duckdb_string_list('artist_genre'))} AS tag_genre,
                  artist_genre IS NULL AS untagged FROM songs)
SELECT genre, count(*) AS songs, count(*) FILTER (WHERE tag_genre = genre) AS agreeing,
       count(*) FILTER (WHERE untagged) AS untagged,
       (count(*) FILTER (WHERE tag_genre = genre)) / count(*) AS agreement
FROM l WHERE genre IS NOT NULL GROUP BY genre
"""

_CUBE_SETS = " UNION ALL ".join(
    f"""SELECT {'year' if y else 'NULL::INT'} AS year, {'artist_location' if c else 'NULL'} AS country, {'term' if t else 'NULL'} AS term,
  count(*) AS songs, count(DISTINCT artist_id) AS artists, avg(CASE WHEN NOT isnan(tempo) THEN tempo END) AS avg_tempo,
  avg(CASE WHEN NOT isnan(loudness) THEN loudness END) AS avg_loudness
FROM {'t' if t else 'songs'} WHERE true{' AND year <> 0' if y else ''}{" AND artist_location <> ''" if c else ''} GROUP BY ALL HAVING count(*) > 0"""
    for y in (0, 1) for c in (0, 1) for t in (0, 1))

CATALOG_CUBE_SQL = f"WITH t AS (SELECT *, unnest({_TERMS}) AS term FROM songs) {_CUBE_SETS}"
