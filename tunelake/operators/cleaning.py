"""Row filters and repeat handling for the catalogue.

All filters are narrow transformations that Catalyst pushes into the Parquet
scan where it can; repeat handling is one hash aggregation on the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.numeric import present

MODEL_FEATURES = ["loudness", "tempo", "duration", "time_signature"]
SENTINEL_COLUMNS = ["year", "time_signature", "tempo"]


def project_fields(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None) -> DataFrame:
    """Keep a list of columns, or drop one."""
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    return df


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where one column is present."""
    return df.where(F.col(column).isNotNull())


def drop_incomplete(df: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """Drop a row when any chosen column is null, or NaN for floating columns."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & present(df, name)
    return df.where(cond)


def drop_sentinels(df: DataFrame, columns: list[str] = SENTINEL_COLUMNS) -> DataFrame:
    """Drop rows where 0 stands for unknown; nulls go too, NaN stays (NaN != 0)."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull() & (F.col(name) != 0)
    return df.where(cond)


def duration_range(df: DataFrame, lo: float, hi: float, column: str = "duration") -> DataFrame:
    """Keep rows with lo <= duration <= hi (inclusive); null and NaN go."""
    c = F.col(column)
    return df.where(present(df, column) & (c >= lo) & (c <= hi))


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls and NaN equals NaN.

    One hash aggregation over the whole row, so a hot key spreads by the
    other columns' values.
    """
    return df.dropDuplicates()


def duplicate_song_report(df: DataFrame, key: str = "song_id") -> DataFrame:
    """Per key stored more than once: rows, distinct row versions, conflict flag.

    Two aggregation levels: distinct rows with their multiplicity first (map
    side combined), then per key, so no group is collected.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(key).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
    )
    return (per_key.where(F.col("rows") > 1)
            .select(key, "rows", "versions", (F.col("versions") > 1).alias("conflicting")))


# Expected-result SQL (DuckDB) for the queries of this module, over a view "songs".
DROP_INCOMPLETE_ROWS_SQL = """
SELECT song_id, artist_id, loudness, tempo, duration, time_signature FROM songs
WHERE loudness IS NOT NULL AND NOT isnan(loudness) AND tempo IS NOT NULL AND NOT isnan(tempo)
  AND duration IS NOT NULL AND NOT isnan(duration) AND time_signature IS NOT NULL
"""

DROP_SENTINEL_ROWS_SQL = """
SELECT song_id, artist_id, year, time_signature, tempo FROM songs
WHERE year IS NOT NULL AND year <> 0 AND time_signature IS NOT NULL AND time_signature <> 0
  AND tempo IS NOT NULL AND (isnan(tempo) OR tempo <> 0)
"""

DURATION_RANGE_FILTER_SQL = """
SELECT song_id, artist_id, duration FROM songs
WHERE duration IS NOT NULL AND NOT isnan(duration) AND duration BETWEEN 30 AND 900
"""

DROP_REPEATED_ROWS_SQL = """
SELECT artist_id, song_id, title, artist_name, duration, loudness, tempo, year, artist_terms
FROM (SELECT DISTINCT * FROM songs)
"""

DUPLICATE_SONG_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM songs GROUP BY ALL)
SELECT song_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY song_id HAVING sum(n) > 1
"""
