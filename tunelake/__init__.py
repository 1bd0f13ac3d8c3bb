"""tunelake: music-catalogue analytics on Spark.

Every operator is a function from DataFrames to DataFrames. Column names are
parameters with the catalogue's names as defaults; nothing prints and nothing
collects row-level data to the driver.

Subpackages
-----------
sources    reading and writing the catalogue, song files and saved service replies
functions  column expressions: list-text parsing, term cleaning, rounding, geometry
operators  cleaning, statistics, tags, enrichment, artists, features, models
plans      end-to-end jobs over a folder of tables (one function per job)
streaming  incremental versions of the ingest and lookup jobs
"""

__all__ = ["session"]
