"""Feature preparation for the genre classifiers and song clustering.

Scalers follow the fit/transform pattern of Spark ML: fitting is one global
aggregate whose single result row (a few numbers per feature) comes back to
the driver, and transforming is a narrow projection with those numbers as
literals. No row-level data leaves the executors and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.lists import (
    duckdb_primary_genre,
    duckdb_string_list,
    parse_string_list,
    primary_genre,
)
from tunelake.functions.numeric import nan_to_null, ratio_round2, round_half_away
from tunelake.operators.cleaning import MODEL_FEATURES, drop_incomplete

CLUSTER_FEATURES = ["duration", "key", "loudness", "tempo", "time_signature"]
SCALED_FEATURES = ["loudness", "tempo", "duration"]
CLASSIFIER_FEATURES = ["loudness_sc", "tempo_sc", "duration_sc", "time_signature"]
LABEL, LABEL_INDEX = "filtered_genre", "filtered_genre_index"
RANKED_FEATURES = ["duration", "tempo", "loudness", "energy", "key", "mode", "time_signature", "song_hotttnesss",
                   "key_confidence", "mode_confidence", "time_signature_confidence"]


# --- scalers -------------------------------------------------------------

def minmax_fit(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[e for c in cols for e in (F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"))]).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in cols}


def minmax_column(col: str, bounds: tuple[float, float]) -> Column:
    """(x - min) / (max - min); 0.5 when the feature is constant."""
    lo, hi = bounds
    if lo is None or hi is None or hi == lo:
        return F.lit(0.5)
    return (F.col(col) - F.lit(lo)) / F.lit(hi - lo)


def standard_fit(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standard_column(col: str, stats: tuple[float, float]) -> Column:
    """(x - mean) / sample standard deviation; 0 when the deviation is 0."""
    mean, sd = stats
    if mean is None or sd is None or sd == 0 or sd != sd:
        return F.lit(0.0)
    return (F.col(col).cast("double") - F.lit(mean)) / F.lit(sd)


def standardize(df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    stats = standard_fit(df, cols)
    return df.select("*", *[standard_column(c, stats[c]).alias(f"{c}{suffix}") for c in cols])


# --- single-purpose queries ---------------------------------------------

def quantize_features(songs: DataFrame) -> DataFrame:
    """duration, tempo and loudness + 100 to integers, halves away from zero."""
    return songs.select("song_id",
                        round_half_away("duration").alias("duration_q"),
                        round_half_away("tempo").alias("tempo_q"),
                        round_half_away(F.col("loudness") + 100).alias("loudness_q"))


def minmax_scale_features(songs: DataFrame, cols: list[str] = SCALED_FEATURES) -> DataFrame:
    """Unrounded min-max scaling over the rows where all the features exist."""
    rows = drop_incomplete(songs, cols)
    bounds = minmax_fit(rows, cols)
    return rows.select("song_id", *[minmax_column(c, bounds[c]).alias(f"{c}_sc") for c in cols])


def clustering_points(songs: DataFrame, cols: list[str] = CLUSTER_FEATURES, keep: list[str] | None = None) -> DataFrame:
    """Rows with every clustering feature present, standardised (``<f>_z``)."""
    rows = drop_incomplete(songs, cols).select("song_id", *(keep or []), *cols)
    return standardize(rows, cols)


def standard_scale_features(songs: DataFrame, cols: list[str] = CLUSTER_FEATURES) -> DataFrame:
    return clustering_points(songs, cols).select("song_id", *[f"{c}_z" for c in cols])


# --- labels --------------------------------------------------------------

def kept_rows(songs: DataFrame) -> DataFrame:
    """Rows usable for genre classification: complete model features and no
    0 sentinel in time signature or tempo. Year is not filtered."""
    rows = drop_incomplete(songs, MODEL_FEATURES)
    return rows.where((F.col("time_signature") != 0) & (F.col("tempo") != 0))


def label_column(songs: DataFrame, column: str = "artist_terms", genres=None) -> Column:
    dtype = songs.schema[column].dataType.simpleString()
    arr = parse_string_list(column) if dtype == "string" else F.col(column)
    return primary_genre(arr, genres)


def primary_genre_label(songs: DataFrame) -> DataFrame:
    """song_id and label for every row that has one of the main genres."""
    return songs.select("song_id", label_column(songs).alias("label")).where(F.col("label").isNotNull())


def index_labels(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Label table: songs per label and its index from 0, most frequent first,
    ties alphabetical. At most as many rows as there are genres."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("songs"))
    idx = F.row_number().over(Window.orderBy(F.desc("songs"), F.asc(label))) - 1
    return counts.select(label, "songs", idx.cast("int").alias("label_index"))


def label_index(songs: DataFrame) -> DataFrame:
    kept = kept_rows(songs).select(label_column(songs).alias("label")).where(F.col("label").isNotNull())
    return index_labels(kept)


def one_hot_genre(songs: DataFrame) -> DataFrame:
    """Indicator vector of each kept labelled row's index, without the last
    category (which gets all zeros)."""
    kept = kept_rows(songs).select("song_id", label_column(songs).alias("label")).where(F.col("label").isNotNull())
    table = index_labels(kept).withColumn("__m", F.count(F.lit(1)).over(Window.partitionBy()))
    joined = kept.join(F.broadcast(table.select("label", "label_index", "__m")), "label")
    positions = F.slice(F.sequence(F.lit(0), F.col("__m").cast("int")), 1, F.col("__m").cast("int") - 1)
    one_hot = F.transform(positions, lambda i: F.when(i == F.col("label_index"), 1.0).otherwise(0.0))
    return joined.select("song_id", "label", "label_index", one_hot.alias("one_hot"))


# --- split ---------------------------------------------------------------

def split_bucket(key: str = "song_id", seed: int = 42, salt: str = "") -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned integer."""
    text = F.concat(F.lit(f"{salt}{seed}:"), F.col(key))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def split_column(key: str = "song_id", seed: int = 42, train_percent: int = 80) -> Column:
    return F.when(split_bucket(key, seed) % 100 < train_percent, "train").otherwise("test")


def train_test_split(songs: DataFrame, seed: int = 42) -> DataFrame:
    """One row per distinct song_id with its side; depends on the id only."""
    return songs.select("song_id").distinct().select("song_id", split_column("song_id", seed).alias("split"))


# --- the training set ----------------------------------------------------

def genre_training_set(songs: DataFrame, fit_on: DataFrame | None = None,
                       carry: list[str] | None = None) -> DataFrame:
    """Cleaned, rounded, scaled and labelled rows, in this order of steps:
    drop incomplete and sentinel rows; round duration, tempo, loudness + 100;
    min-max scale the rounded values over all kept rows (or over ``fit_on``'s
    kept rows), 2 decimals halves up; label; drop unlabelled; index labels.
    ``carry`` names extra input columns to keep beside each row."""
    labelled = scaled_rows(songs, fit_on, carry).where(F.col(LABEL).isNotNull())
    table = index_labels(labelled, LABEL).select(LABEL, F.col("label_index").alias(LABEL_INDEX))
    return labelled.join(F.broadcast(table), LABEL).select(
        "song_id", "loudness", "tempo", "duration", "time_signature",
        "loudness_sc", "tempo_sc", "duration_sc", LABEL, LABEL_INDEX, *(carry or []))


def scaled_rows(songs: DataFrame, fit_on: DataFrame | None = None, carry: list[str] | None = None) -> DataFrame:
    """The kept rows of the training set, rounded and scaled, with or without a label."""
    kept = kept_rows(songs)
    rounded = kept.select(
        "song_id",
        round_half_away(F.col("loudness") + 100).alias("loudness"),
        round_half_away("tempo").alias("tempo"),
        round_half_away("duration").alias("duration"),
        "time_signature",
        label_column(songs).alias(LABEL),
        *(carry or []),
    )
    basis = rounded if fit_on is None else genre_training_set_basis(fit_on)
    bounds = minmax_fit(basis, SCALED_FEATURES)
    scaled = []
    for c in SCALED_FEATURES:
        lo, hi = bounds[c]
        if lo is None or hi is None or hi == lo:
            scaled.append(F.lit(0.5).alias(f"{c}_sc"))
        else:
            clipped = F.greatest(F.least(F.col(c), F.lit(hi)), F.lit(lo))
            scaled.append(ratio_round2(clipped - F.lit(lo), F.lit(hi - lo)).alias(f"{c}_sc"))
    return rounded.select("*", *scaled)


def genre_training_set_basis(songs: DataFrame) -> DataFrame:
    kept = kept_rows(songs)
    return kept.select(round_half_away(F.col("loudness") + 100).alias("loudness"),
                       round_half_away("tempo").alias("tempo"),
                       round_half_away("duration").alias("duration"))


def categorical_feature_index(train: DataFrame, cols: list[str] = CLASSIFIER_FEATURES,
                              max_categories: int = 20) -> DataFrame:
    """Per feature: distinct values, categorical when at most
    ``max_categories``, and then its categories ascending (code = position).

    Distinct (feature, value) pairs are aggregated once; only the smallest
    ``max_categories + 1`` values per feature are ever gathered.
    """
    pairs = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("p")).select("p.*").distinct()
    counts = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_values"))
    w = Window.partitionBy("feature").orderBy("value")
    small = (pairs.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= max_categories + 1)
             .groupBy("feature").agg(F.array_sort(F.collect_list("value")).alias("vals")))
    out = counts.join(small, "feature")
    cat = F.col("distinct_values") <= max_categories
    return out.select("feature", "distinct_values", cat.alias("categorical"),
                      F.when(cat, F.col("vals")).alias("categories"))


def genre_feature_ranking(songs: DataFrame, cols: list[str] = RANKED_FEATURES) -> DataFrame:
    """Numeric features by how well they tell the primary genres apart.

    ``explained`` is the share of a feature's variance that lies between
    genres: null for a constant feature or with fewer than two genres. Null and
    NaN values are skipped. The songs are aggregated once, to a row per genre;
    everything else works on those few rows.
    """
    labelled = songs.select(label_column(songs).alias("label"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    stats = {"n": F.count, "mean": F.avg, "within": lambda c: F.var_pop(c) * F.count(c), "low": F.min, "high": F.max}
    per_genre = labelled.where(F.col("label").isNotNull()).groupBy("label").agg(
        *[F.struct(F.lit(c).alias("feature"), *[f(c).alias(name) for name, f in stats.items()]).alias(c) for c in cols])
    rows = per_genre.select(F.inline(F.array(*cols))).where("n > 0")
    feature = Window.partitionBy("feature")
    rows = rows.withColumn("overall", F.sum(F.col("n") * F.col("mean")).over(feature) / F.sum("n").over(feature))
    between = F.sum(F.col("n") * (F.col("mean") - F.col("overall")) ** 2)
    varied = (F.count(F.lit(1)) > 1) & (F.min("low") < F.max("high"))
    found = rows.groupBy("feature").agg(F.sum("n").alias("songs"),
                                        F.when(varied, between / (between + F.sum("within"))).alias("explained"))
    every = songs.sparkSession.createDataFrame([(c,) for c in cols], "feature string").join(found, "feature", "left")
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("explained"), "feature"))
    return every.select("feature", F.coalesce("songs", F.lit(0)).alias("songs"), "explained", rank.alias("rank"))


# Expected-result SQL (DuckDB) over a view "songs".
def _present(c: str, double: bool = True) -> str:
    return f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if double else "")


_KEPT = (f"{_present('loudness')} AND {_present('tempo')} AND {_present('duration')} AND "
         f"{_present('time_signature', False)} AND time_signature <> 0 AND tempo <> 0")
_LABEL = duckdb_primary_genre(duckdb_string_list("artist_terms"))

QUANTIZE_FEATURES_SQL = """
SELECT song_id,
  CASE WHEN NOT isnan(duration) THEN CAST(round(duration) AS INT) END AS duration_q,
  CASE WHEN NOT isnan(tempo) THEN CAST(round(tempo) AS INT) END AS tempo_q,
  CASE WHEN NOT isnan(loudness) THEN CAST(round(loudness + 100) AS INT) END AS loudness_q
FROM songs
"""

PRIMARY_GENRE_LABEL_SQL = f"SELECT song_id, label FROM (SELECT song_id, {_LABEL} AS label FROM songs) WHERE label IS NOT NULL"

LABEL_INDEX_SQL = f"""
SELECT label, count(*) AS songs, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_index
FROM (SELECT {_LABEL} AS label FROM songs WHERE {_KEPT}) WHERE label IS NOT NULL GROUP BY label
"""

ONE_HOT_GENRE_SQL = f"""
WITH k AS (SELECT song_id, {_LABEL} AS label FROM songs WHERE {_KEPT}),
t AS ({LABEL_INDEX_SQL}), m AS (SELECT count(*) AS m FROM t)
SELECT k.song_id, k.label, t.label_index,
  list_transform(range(0, m.m - 1), lambda i: CASE WHEN i = t.label_index THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM k JOIN t USING (label), m
"""

MINMAX_SCALE_FEATURES_SQL = f"""
WITH r AS (SELECT song_id, loudness, tempo, duration FROM songs
           WHERE {_present('loudness')} AND {_present('tempo')} AND {_present('duration')}),
b AS (SELECT min(loudness) l0, max(loudness) l1, min(tempo) t0, max(tempo) t1, min(duration) d0, max(duration) d1 FROM r)
SELECT song_id,
  CASE WHEN l1 = l0 THEN 0.5 ELSE (loudness - l0) / (l1 - l0) END AS loudness_sc,
  CASE WHEN t1 = t0 THEN 0.5 ELSE (tempo - t0) / (t1 - t0) END AS tempo_sc,
  CASE WHEN d1 = d0 THEN 0.5 ELSE (duration - d0) / (d1 - d0) END AS duration_sc
FROM r, b
"""

STANDARD_SCALE_FEATURES_SQL = f"""
WITH r AS (SELECT song_id, duration, CAST(key AS DOUBLE) AS key, loudness, tempo,
                  CAST(time_signature AS DOUBLE) AS time_signature FROM songs
           WHERE {_present('duration')} AND {_present('key', False)} AND {_present('loudness')}
             AND {_present('tempo')} AND {_present('time_signature', False)}),
s AS (SELECT avg(duration) md, stddev_samp(duration) sd, avg(key) mk, stddev_samp(key) sk,
             avg(loudness) ml, stddev_samp(loudness) sl, avg(tempo) mt, stddev_samp(tempo) st,
             avg(time_signature) ms, stddev_samp(time_signature) ss FROM r)
SELECT song_id,
  CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (duration - md) / sd END AS duration_z,
  CASE WHEN coalesce(sk, 0) = 0 THEN 0.0 ELSE (key - mk) / sk END AS key_z,
  CASE WHEN coalesce(sl, 0) = 0 THEN 0.0 ELSE (loudness - ml) / sl END AS loudness_z,
  CASE WHEN coalesce(st, 0) = 0 THEN 0.0 ELSE (tempo - mt) / st END AS tempo_z,
  CASE WHEN coalesce(ss, 0) = 0 THEN 0.0 ELSE (time_signature - ms) / ss END AS time_signature_z
FROM r, s
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT song_id,
  CASE WHEN CAST(('0x' || substr(md5('42:' || song_id), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT song_id FROM songs)
"""

GENRE_TRAINING_SET_SQL = f"""
WITH k AS (SELECT song_id, CAST(round(loudness + 100) AS INT) AS loudness, CAST(round(tempo) AS INT) AS tempo,
                  CAST(round(duration) AS INT) AS duration, time_signature, {_LABEL} AS filtered_genre
           FROM songs WHERE {_KEPT}),
b AS (SELECT min(loudness) l0, max(loudness) l1, min(tempo) t0, max(tempo) t1, min(duration) d0, max(duration) d1 FROM k),
s AS (SELECT k.*,
        CASE WHEN l1 = l0 THEN 0.5 ELSE floor(((loudness - l0) * 200 + (l1 - l0)) / ((l1 - l0) * 2)) / 100.0 END AS loudness_sc,
        CASE WHEN t1 = t0 THEN 0.5 ELSE floor(((tempo - t0) * 200 + (t1 - t0)) / ((t1 - t0) * 2)) / 100.0 END AS tempo_sc,
        CASE WHEN d1 = d0 THEN 0.5 ELSE floor(((duration - d0) * 200 + (d1 - d0)) / ((d1 - d0) * 2)) / 100.0 END AS duration_sc
      FROM k, b WHERE filtered_genre IS NOT NULL),
t AS (SELECT filtered_genre, (row_number() OVER (ORDER BY count(*) DESC, filtered_genre) - 1)::INT AS filtered_genre_index
      FROM s GROUP BY filtered_genre)
SELECT song_id, loudness, tempo, duration, time_signature, loudness_sc, tempo_sc, duration_sc,
       filtered_genre, filtered_genre_index
FROM s JOIN t USING (filtered_genre)
"""

CATEGORICAL_FEATURE_INDEX_SQL = f"""
WITH ts AS ({GENRE_TRAINING_SET_SQL}),
v AS (SELECT 'loudness_sc' AS feature, loudness_sc AS value FROM ts
      UNION ALL SELECT 'tempo_sc', tempo_sc FROM ts
      UNION ALL SELECT 'duration_sc', duration_sc FROM ts
      UNION ALL SELECT 'time_signature', CAST(time_signature AS DOUBLE) FROM ts),
d AS (SELECT feature, count(DISTINCT value) AS distinct_values, list_sort(list(DISTINCT value)) AS vals
      FROM v GROUP BY feature)
SELECT feature, distinct_values, distinct_values <= 20 AS categorical,
       CASE WHEN distinct_values <= 20 THEN vals END AS categories
FROM d
"""

GENRE_FEATURE_RANKING_SQL = f"""
WITH l AS (SELECT *, {_LABEL} AS label FROM songs),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, label, {c}::DOUBLE AS x FROM l WHERE label IS NOT NULL AND {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in RANKED_FEATURES)}),
w AS (SELECT *, avg(x) OVER (PARTITION BY feature) AS m, avg(x) OVER (PARTITION BY feature, label) AS g FROM v),
e AS (SELECT feature, count(*) AS songs, CASE WHEN count(DISTINCT label) > 1 AND min(x) < max(x)
        THEN sum((g - m) ** 2) / sum((x - m) ** 2) END AS explained FROM w GROUP BY feature),
f AS (SELECT unnest({RANKED_FEATURES}) AS feature)
SELECT feature, coalesce(songs, 0) AS songs, explained,
  row_number() OVER (ORDER BY explained DESC NULLS LAST, feature)::INT AS rank
FROM f LEFT JOIN e USING (feature)
"""
