"""Jobs for artists, features, clustering and genre classification.

Each takes the session and the folder of tables. Model-fitting jobs run
their fits when called (as Spark ML does) and return the results as
DataFrames; the rest are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import artists, classify, clustering, features, similarity
from tunelake.plans.tables import songs_text
from tunelake.session import new_work_dir, run_concurrently

ARTIST_FEATURES = artists.PROFILE_FEATURES
ARTIST_Z = [f"{c}_z" for c in ARTIST_FEATURES]
SONG_Z = [f"{c}_z" for c in features.CLUSTER_FEATURES]


# --- artists -------------------------------------------------------------

def artist_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: name, songs, mean features and first/last known year."""
    return artists.artist_profile(songs_text(spark, tables_dir))


def artist_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parsed known similar-artist list per artist."""
    return artists.artist_neighbors(songs_text(spark, tables_dir))


def similarity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed known-similarity edges, flagged when the target is catalogued."""
    return artists.similarity_edges(songs_text(spark, tables_dir))


def artist_radio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A playlist per artist from the most popular songs of its known similar artists."""
    return artists.artist_radio(songs_text(spark, tables_dir))


def similar_artist_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists that the same similar-artist lists name together with each artist."""
    return artists.similar_artist_suggestions(songs_text(spark, tables_dir))


def artist_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each artist is in the web of known similar-artist lists."""
    return artists.artist_rank(songs_text(spark, tables_dir))


def artist_points(songs: DataFrame) -> DataFrame:
    """Artists of the profile with their four means standardised over artists."""
    prof = artists.artist_profile(songs).select("artist_id", "artist_name", *ARTIST_FEATURES)
    return features.standardize(prof, ARTIST_FEATURES)


def artist_kmeans(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Artists clustered by their standardised mean features."""
    points = artist_points(songs_text(spark, tables_dir))
    model = clustering.fit_kmeans(points, ARTIST_Z, k, seed)
    return clustering.assign_clusters(model, points, ARTIST_Z).select("artist_id", "cluster")


def artist_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten artists that sound most like each artist, and which of them its
    known similar-artist list confirms."""
    songs = songs_text(spark, tables_dir)
    return similarity.confirmed_recommendations(artist_points(songs), artists.artist_neighbors(songs), ARTIST_Z, k)


def evaluate_artist_clustering(assigned: DataFrame, neighbors: DataFrame) -> DataFrame:
    """One row: mean cluster size, silhouette, mean and maximum overlap.

    Per-artist silhouettes and overlaps are joined on the artist key and
    reduced in one aggregate.
    """
    sil = clustering.silhouette_values(assigned, ARTIST_Z).select("artist_id", "cluster", "silhouette")
    ov = similarity.neighbor_overlap(assigned.select("artist_id", "cluster"), neighbors).select("artist_id", "overlap")
    joined = sil.join(ov, "artist_id")
    return joined.agg(
        (F.count(F.lit(1)) / F.count_distinct("cluster")).alias("mean_size"),
        F.avg("silhouette").alias("silhouette"),
        F.avg("overlap").alias("mean_overlap"),
        F.max("overlap").alias("max_overlap"),
    )


def artist_similarity_sweep(spark: SparkSession, tables_dir: str, ks=(5, 10, 20, 50, 100),
                            seed: int = 1) -> DataFrame:
    """For each k: k-means on artists, then how well clusters recover the
    known lists (mean size, silhouette, mean and maximum overlap)."""
    songs = songs_text(spark, tables_dir)
    points = artist_points(songs).persist()
    neighbors = artists.artist_neighbors(songs).persist()
    try:
        def one(k: int):
            model = clustering.fit_kmeans(points, ARTIST_Z, k, seed)
            assigned = clustering.assign_clusters(model, points, ARTIST_Z).persist()
            try:
                r = evaluate_artist_clustering(assigned, neighbors).first()
            finally:
                assigned.unpersist()
            return (int(k), float(r["mean_size"]), float(r["silhouette"]),
                    float(r["mean_overlap"]), float(r["max_overlap"]))

        rows = run_concurrently(one, ks, workers=3)
    finally:
        points.unpersist()
        neighbors.unpersist()
    return spark.createDataFrame(
        rows, "k int, mean_size double, silhouette double, mean_overlap double, max_overlap double")


# --- features ------------------------------------------------------------

def quantize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """duration, tempo and loudness + 100 rounded to whole numbers."""
    return features.quantize_features(songs_text(spark, tables_dir))


def primary_genre_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song's primary genre: the first main genre in its own term order."""
    return features.primary_genre_label(songs_text(spark, tables_dir))


def minmax_scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """loudness, tempo and duration scaled to [0, 1] over the complete rows."""
    return features.minmax_scale_features(songs_text(spark, tables_dir))


def standard_scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five song clustering features standardised over the complete rows."""
    return features.standard_scale_features(songs_text(spark, tables_dir))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre labels numbered from 0, most frequent first."""
    return features.label_index(songs_text(spark, tables_dir))


def one_hot_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator vector of each labelled song's genre, last category dropped."""
    return features.one_hot_genre(songs_text(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test side of every song id, from a seeded hash of the id."""
    return features.train_test_split(songs_text(spark, tables_dir))


def genre_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, rounded, scaled and labelled rows for the genre classifiers."""
    return features.genre_training_set(songs_text(spark, tables_dir))


def categorical_feature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which classifier features are categorical, with their category codes."""
    return features.categorical_feature_index(genre_training_set(spark, tables_dir))


def genre_feature_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song features ranked by how well they tell the primary genres apart."""
    return features.genre_feature_ranking(songs_text(spark, tables_dir))


def genre_backfill(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """A primary genre for every complete song: its own, or one predicted by a
    forest that is stored under ``model_dir`` and read back to score the catalogue."""
    songs = songs_text(spark, tables_dir)
    path = f"{model_dir or new_work_dir(spark, 'genre-model')}/forest"
    classify.store_genre_model(features.genre_training_set(songs), path)
    return classify.backfill_genres(features.scaled_rows(songs), path)


# --- classifiers ---------------------------------------------------------

def mlp_genre_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the multilayer perceptron."""
    return classify.predictions("perceptron", genre_training_set(spark, tables_dir))


def tree_genre_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the decision tree."""
    return classify.predictions("decision_tree", genre_training_set(spark, tables_dir))


def forest_genre_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of the random forest."""
    return classify.predictions("random_forest", genre_training_set(spark, tables_dir))


def genre_classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of the three classifiers on one shared split."""
    return classify.compare_models(spark, genre_training_set(spark, tables_dir))


def forest_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-fold accuracy of the forest, then its refit scored on the test rows."""
    return classify.forest_cross_validation(spark, genre_training_set(spark, tables_dir))


def forest_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of 27 forest settings, the best one flagged."""
    return classify.forest_grid_search(spark, genre_training_set(spark, tables_dir))


# --- song clustering -----------------------------------------------------

def song_points(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Songs rows with all five clustering features, standardised."""
    return features.clustering_points(songs_text(spark, tables_dir), keep=keep)


SONG_KMEANS_RESTARTS = 8


def song_kmeans(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 1,
                restarts: int = SONG_KMEANS_RESTARTS) -> DataFrame:
    """song_id and cluster of every point (repeats stay)."""
    points = song_points(spark, tables_dir)
    model = clustering.fit_kmeans(points, SONG_Z, k, seed, restarts=restarts)
    return clustering.assign_clusters(model, points, SONG_Z).select("song_id", "cluster")


def cluster_centers(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 1,
                    restarts: int = SONG_KMEANS_RESTARTS) -> DataFrame:
    """Size and standardised centre of each song cluster (member means)."""
    points = song_points(spark, tables_dir)
    model = clustering.fit_kmeans(points, SONG_Z, k, seed, restarts=restarts)
    assigned = clustering.assign_clusters(model, points, SONG_Z)
    return clustering.cluster_centers(assigned, SONG_Z, features.CLUSTER_FEATURES)


def silhouette_sweep(spark: SparkSession, tables_dir: str, ks=range(2, 13), seed: int = 1) -> DataFrame:
    """Mean silhouette of k-means for each k, in the standardised space."""
    results = clustering.silhouette_sweep(song_points(spark, tables_dir), SONG_Z, ks, seed)
    return spark.createDataFrame([(int(k), float(s)) for k, s, _ in results], "k int, silhouette double")


def auto_playlists(spark: SparkSession, tables_dir: str, ks=range(2, 13), seed: int = 1,
                   clusters=(0, 2), n: int = 20) -> DataFrame:
    """Pick k by silhouette, then list playlists of two clusters of that fit."""
    points = song_points(spark, tables_dir)
    results = clustering.silhouette_sweep(points, SONG_Z, ks, seed)
    k, _, model = clustering.best_k(results)
    assigned = clustering.assign_clusters(model, points, SONG_Z)
    lists = clustering.cluster_playlist(assigned, clusters, n)
    return lists.select(F.lit(int(k)).alias("chosen_k"), "cluster", "position", "song_id")
