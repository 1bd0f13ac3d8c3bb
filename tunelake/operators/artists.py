"""Artist-level tables derived from the song catalogue.

All are one grouped aggregation keyed by ``artist_id``; ``min_by`` picks the
value of the row with the lowest ``song_id`` without sorting or collecting a
group, so the compilation artist's many rows cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.lists import duckdb_string_list, parse_string_list
from tunelake.functions.numeric import nan_to_null
from tunelake.operators.cleaning import filter_not_null, project_fields
from tunelake.session import checkpoint_root

PROFILE_FEATURES = ["avg_duration", "avg_loudness", "avg_tempo", "avg_energy"]


def artist_profile(songs: DataFrame) -> DataFrame:
    """Per artist: name, songs, mean duration/loudness/tempo/energy, known years.

    The name comes from the lowest song_id (ties: least name, nulls last).
    Means skip null and NaN; zeros count. Year 0 is unknown. An artist is
    dropped only when one of the four means is null.
    """
    name_order = F.struct(F.col("song_id"), F.col("artist_name").isNull(), F.col("artist_name"))
    known_year = F.when(F.col("year") != 0, F.col("year"))
    prof = songs.groupBy("artist_id").agg(
        F.min_by("artist_name", name_order).alias("artist_name"),
        F.count(F.lit(1)).alias("songs"),
        F.avg(nan_to_null("duration")).alias("avg_duration"),
        F.avg(nan_to_null("loudness")).alias("avg_loudness"),
        F.avg(nan_to_null("tempo")).alias("avg_tempo"),
        F.avg(nan_to_null("energy")).alias("avg_energy"),
        F.min(known_year).alias("first_year"),
        F.max(known_year).alias("last_year"),
    )
    complete = F.lit(True)
    for c in PROFILE_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return prof.where(complete)


def artist_neighbors(songs: DataFrame) -> DataFrame:
    """One known similar-artist list per artist, from its lowest song_id row
    (ties: lowest list text), parsed into an array. Parsing happens after the
    aggregation, once per artist."""
    order = F.struct(F.col("song_id"), F.col("similar_artists"))
    per_artist = songs.groupBy("artist_id").agg(F.min_by("similar_artists", order).alias("similar_text"))
    return per_artist.select("artist_id", parse_string_list("similar_text").alias("similar_artists"))


def similarity_edges(songs: DataFrame) -> DataFrame:
    """Directed (artist_id, similar_id) pairs of the known lists, flagged when
    the target is an artist of the catalogue. Null and blank items dropped."""
    lists = artist_neighbors(songs)
    edges = (lists.select("artist_id", F.explode("similar_artists").alias("similar_id"))
             .where(F.col("similar_id").isNotNull() & (F.trim(F.col("similar_id")) != ""))
             .distinct())
    catalogue = songs.select(F.col("artist_id").alias("similar_id")).distinct().withColumn("in_catalogue", F.lit(True))
    return (edges.join(catalogue, "similar_id", "left")
            .select("artist_id", "similar_id", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue")))


def link_rank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """PageRank (id, linked_by, score) of ``nodes`` (id) over the distinct links ``edges`` (a, b).

    Scores sum to 1; nodes without links of their own pass their score to all
    nodes alike. That part only scales all scores, so it is left out until the
    end, and only links that lead to nodes with links of their own take part in
    the repeated steps. Each step adds the walks that are one link longer, until
    they change no score by more than ``tolerance`` of it.
    """
    checkpoint_root(edges.sparkSession)
    degree = edges.groupBy("a").agg(F.count(F.lit(1)).alias("degree"))
    edges = edges.join(degree, "a").select("a", "b", (damping / F.col("degree")).alias("share")).checkpoint()
    state = degree.select(F.col("a").alias("id"), F.lit(1.0).alias("step"), F.lit(1.0).alias("total")).checkpoint()
    inner = edges.join(degree.select(F.col("a").alias("b")), "b", "left_semi").checkpoint()
    while True:
        walked = inner.join(state, inner["a"] == state["id"]).groupBy("b").agg(F.sum(F.col("share") * F.col("step")).alias("next"))
        step = F.coalesce("next", F.lit(0.0))
        state = state.join(walked, state["id"] == walked["b"], "left").select(
            "id", step.alias("step"), (F.col("total") + step).alias("total")).checkpoint()
        if (state.agg(F.max(F.col("step") / F.col("total"))).first()[0] or 0.0) <= tolerance:
            break
    received = edges.join(state, edges["a"] == state["id"]).groupBy("b").agg(
        F.count(F.lit(1)).alias("linked_by"), F.sum(F.col("share") * F.col("total")).alias("received"))
    raw = nodes.join(received, nodes["id"] == received["b"], "left").select(
        nodes["id"], F.coalesce("linked_by", F.lit(0)).alias("linked_by"), (1 + F.coalesce("received", F.lit(0.0))).alias("raw"))
    raw = raw.checkpoint()
    everything = raw.agg(F.sum("raw")).first()[0] or 1.0
    return raw.select("id", "linked_by", (F.col("raw") / F.lit(everything)).alias("score"))


def artist_rank(songs: DataFrame) -> DataFrame:
    """How central each artist is in the web of known similar-artist lists.

    One row per artist of the catalogue or of a list. Links from an artist to
    itself do not count.
    """
    links = similarity_edges(songs).select(F.col("artist_id").alias("a"), F.col("similar_id").alias("b")).where("a is not null")
    catalogue = songs.select(F.col("artist_id").alias("id")).where("id is not null").distinct().withColumn("in_catalogue", F.lit(True))
    listed = links.select(F.col("b").alias("id"), F.lit(False))
    nodes = catalogue.union(listed).groupBy("id").agg(F.max("in_catalogue").alias("in_catalogue"))
    ranked = link_rank(links.where("a <> b"), nodes.select("id"))
    return nodes.join(ranked, "id").select(F.col("id").alias("artist_id"), "in_catalogue", "linked_by", "score")


def similar_links(songs: DataFrame) -> DataFrame:
    """The known similar-artist links as in ``similarity_edges``, without links from an artist to itself."""
    return filter_not_null(similarity_edges(songs), "artist_id").where("artist_id <> similar_id")


def _first_per(df: DataFrame, key: str, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of each key, with their ``position`` from 1. Spark cuts the rows per task before it shuffles them."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("position", place).where(F.col("position") <= n)


def artist_radio(songs: DataFrame, length: int = 20) -> DataFrame:
    """A playlist per artist: the most popular song of each known similar artist, the most popular first.

    A song stored more than once counts once, for its least artist_id and with its
    greatest popularity. Songs of unknown popularity come last; ties go by song_id.
    """
    rows = project_fields(songs, keep=["song_id", "artist_id", "song_hotttnesss"])
    per_song = rows.groupBy("song_id").agg(F.min("artist_id").alias("similar_id"),
                                           F.max(nan_to_null("song_hotttnesss")).alias("popularity"))
    order = F.struct(F.col("popularity").isNull(), -F.col("popularity"), F.col("song_id"))
    offered = per_song.groupBy("similar_id").agg(F.min_by(F.struct("song_id", "popularity"), order).alias("best"))
    listed = similar_links(songs).join(offered, "similar_id").select("artist_id", "similar_id", "best.*")
    return _first_per(listed, "artist_id", [F.desc_nulls_last("popularity"), F.asc("song_id")], length).select(
        "artist_id", "position", "song_id", "similar_id", "popularity")


def similar_artist_suggestions(songs: DataFrame, n: int = 10) -> DataFrame:
    """For each artist, those that the same similar-artist lists name together with it.

    The score is the share of lists naming both among the lists naming either.
    Artists already linked from the artist are left out. Pairs are made within one
    artist's list, whose length does not grow with the catalogue, and each pair is
    counted in one direction only.
    """
    links = similar_links(songs)
    named = links.where("in_catalogue").select("artist_id", "similar_id")
    lists = named.groupBy("similar_id").agg(F.count(F.lit(1)).alias("lists"))
    x, y = named.withColumnRenamed("similar_id", "x"), named.withColumnRenamed("similar_id", "y")
    pairs = x.join(y, "artist_id").where("x < y").groupBy("x", "y").agg(F.count(F.lit(1)).alias("together"))
    scored = (pairs.join(lists.select(F.col("similar_id").alias("x"), F.col("lists").alias("x_lists")), "x")
              .join(lists.select(F.col("similar_id").alias("y"), F.col("lists").alias("y_lists")), "y")
              .withColumn("score", F.col("together") / (F.col("x_lists") + F.col("y_lists") - F.col("together"))))
    both_ways = F.array(F.struct(F.col("x").alias("artist_id"), F.col("y").alias("similar_id")),
                        F.struct(F.col("y").alias("artist_id"), F.col("x").alias("similar_id")))
    found = scored.select(F.inline(both_ways), "together", "score").join(named, ["artist_id", "similar_id"], "left_anti")
    return _first_per(found, "artist_id", [F.desc("score"), F.asc("similar_id")], n).select(
        "artist_id", "position", "similar_id", "together", "score")


# Expected-result SQL (DuckDB) over a view "songs".
def _nn(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


ARTIST_PROFILE_SQL = f"""
SELECT * FROM (
  SELECT artist_id,
    arg_min(artist_name, (song_id, artist_name IS NULL, artist_name)) AS artist_name,
    count(*) AS songs,
    avg({_nn('duration')}) AS avg_duration, avg({_nn('loudness')}) AS avg_loudness,
    avg({_nn('tempo')}) AS avg_tempo, avg({_nn('energy')}) AS avg_energy,
    min(CASE WHEN year <> 0 THEN year END) AS first_year, max(CASE WHEN year <> 0 THEN year END) AS last_year
  FROM songs GROUP BY artist_id)
WHERE avg_duration IS NOT NULL AND avg_loudness IS NOT NULL AND avg_tempo IS NOT NULL AND avg_energy IS NOT NULL
"""

ARTIST_NEIGHBORS_SQL = f"""
SELECT artist_id, {duckdb_string_list('t')} AS similar_artists
FROM (SELECT artist_id, arg_min(similar_artists, (song_id, similar_artists)) AS t FROM songs GROUP BY artist_id)
"""

SIMILARITY_EDGES_SQL = f"""
WITH n AS ({ARTIST_NEIGHBORS_SQL}),
e AS (SELECT DISTINCT artist_id, unnest(similar_artists) AS similar_id FROM n)
SELECT artist_id, similar_id, similar_id IN (SELECT artist_id FROM songs) AS in_catalogue
FROM e WHERE similar_id IS NOT NULL AND trim(similar_id) <> ''
"""

ARTIST_RADIO_SQL = f"""
WITH e AS ({SIMILARITY_EDGES_SQL}),
s AS (SELECT song_id, min(artist_id) AS similar_id, max({_nn('song_hotttnesss')}) AS popularity FROM songs GROUP BY song_id),
b AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY similar_id ORDER BY popularity DESC NULLS LAST, song_id) = 1)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY popularity DESC NULLS LAST, song_id)::INT AS position,
  song_id, similar_id, popularity
FROM e JOIN b USING (similar_id) WHERE artist_id <> similar_id QUALIFY position <= 20
"""

SIMILAR_ARTIST_SUGGESTIONS_SQL = f"""
WITH e AS (SELECT * FROM ({SIMILARITY_EDGES_SQL}) WHERE artist_id <> similar_id),
p AS (SELECT a.similar_id AS artist_id, b.similar_id AS similar_id, count(*) AS together
      FROM e a JOIN e b USING (artist_id) WHERE a.similar_id <> b.similar_id AND a.in_catalogue AND b.in_catalogue GROUP BY ALL),
s AS (SELECT p.*, together / (SELECT count(DISTINCT e.artist_id) FROM e WHERE e.similar_id IN (p.artist_id, p.similar_id)) AS score
      FROM p ANTI JOIN e USING (artist_id, similar_id))
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, similar_id)::INT AS position,
  similar_id, together, score
FROM s QUALIFY position <= 10
"""
