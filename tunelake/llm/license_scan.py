"""Licences of files, from their own notices and from the folders above them.

The words around each mention of a licence are compared with known notices by the
cosine of their TF-IDF weights; version numbers must agree. Files without a notice inherit the licence of the nearest
licence file in their own folder or one above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.lineage import durable

# Notices by which licences are recognised.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-1.1", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("EPL-1.0", "Licensed under the Eclipse Public License, version 1.0."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "Released into the public domain under the Unlicense."),
    ("CC-BY-3.0", "Licensed under CC BY 3.0, Creative Commons Attribution."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, Creative Commons Attribution ShareAlike."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, Creative Commons Attribution NonCommercial."),
)
_SPEAKS_OF_LICENCE = r"(?i)licen[sc]e|permission is hereby|redistribution and use"
#: Words before and after a mention of a licence that are compared with the notices.
REACHES = ((3, 2), (6, 4), (8, 8), (0, 16))
_LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"


def _versions(text: Column) -> Column:
    """The numbers of a notice in order, without a final .0."""
    return F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"(\d+(?:\.\d+)*)"), 1), lambda v: F.regexp_replace(v, r"(\.0)+$", ""))))


def _passages(line: Column) -> Column:
    """A line and the words around each mention of a licence in it."""
    words = F.split(F.trim(line), r"\s+")
    mentions = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.array_join(F.slice(words, i, 3), " ").rlike(
        r"(?i)^\S*licen[sc]e|^\W*permission is hereby|^\W*redistribution and use"))
    around = lambda before, after: F.transform(mentions, lambda i: F.array_join(
        F.slice(words, F.greatest(i - before, F.lit(1)), F.least(i - 1, F.lit(before)) + after + 1), " "))
    return F.array_distinct(F.concat(F.array(line), *(around(*reach) for reach in REACHES)))


def _weights(rows: DataFrame, key: str, text: Column, idf: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(key, word, weight) with vectors of length 1, and the idf (word, idf) used.
    Without a given idf, it comes from ``rows``."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    counts = rows.select(key, F.explode(words).alias("word")).groupBy(key, "word").count()
    if idf is None:
        idf = durable(counts.groupBy("word").agg((1 / F.log2(F.count(F.lit(1)) + 1.0)).alias("idf")))
    weighed = counts.join(F.broadcast(idf), "word", "left").withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(0.5)))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(key)))
    return weighed.select(key, "word", (F.col("weight") / length).alias("weight")), idf


def scan_licenses(files: DataFrame, min_cosine: float = 0.6) -> DataFrame:
    """path, license, cosine and origin for every path of ``files`` (path, text).

    All lines of a file count, and in long lines the words around each mention of
    a licence. A notice with a version only matches words with that version. The notice with the highest cosine of at least
    ``min_cosine`` wins, then the first in alphabetical order. origin is "own",
    "inherited" (cosine is then that of the licence file) or null with a null
    license. Null and empty texts have no notice of their own; null paths are
    left out; rows that repeat a path count as one file. Other columns are
    ignored. An empty table gives an empty result.
    """
    spark = files.sparkSession
    notices = spark.createDataFrame([(i, *n) for i, n in enumerate(NOTICES)], "notice int, license string, text string")
    known, idf = _weights(notices, "notice", F.col("text"))
    known = durable(known.join(F.broadcast(notices.select("notice", "license", _versions(F.col("text")).alias("versions"))), "notice"))

    spoken = files.where(F.col("path").isNotNull() & F.col("text").rlike(_SPEAKS_OF_LICENCE))
    lines = F.filter(F.split("text", r"\n"), lambda line: line.rlike(_SPEAKS_OF_LICENCE))
    stated = durable(spoken.select("path", F.explode(lines).alias("line")).distinct())
    # Many files share a line: each distinct one is compared once.
    passages = durable(stated.select("line").distinct().select("line", F.explode(_passages(F.col("line"))).alias("passage")))
    weights, _ = _weights(passages.select("passage").distinct(), "passage", F.col("passage"), idf)
    cosines = weights.join(F.broadcast(known.withColumnRenamed("weight", "known")), "word").groupBy(
        "passage", "notice", "license", "versions").agg(F.round(F.sum(F.col("weight") * F.col("known")), 9).alias("cosine"))
    agree = F.size(F.array_except("versions", _versions(F.col("passage")))) == 0
    best = cosines.where((F.col("cosine") >= min_cosine) & agree).join(passages, "passage").groupBy("line").agg(
        F.min(F.struct((-F.col("cosine")).alias("rank"), "license")).alias("best"))
    own = stated.join(best, "line").groupBy("path").agg(F.min("best").alias("best"))
    own = durable(own.select("path", F.col("best.license").alias("own"), (-F.col("best.rank")).alias("own_cosine")))

    # Every folder looks up its ancestors, itself included; the deepest with a licence file counts.
    folder = F.regexp_replace("path", r"[^/]*$", "")
    granted = own.where(F.col("path").rlike(_LICENCE_FILE)).groupBy(folder.alias("above")).agg(
        F.min(F.struct((-F.col("own_cosine")).alias("rank"), F.col("own").alias("license"))).alias("grant"))
    paths = files.where("path is not null").select("path").distinct().withColumn("folder", folder)
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: F.when(i == 0, "").otherwise(
        F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))
    inherited = paths.select("folder").distinct().select("folder", F.explode(ancestors).alias("above")).join(granted, "above").groupBy(
        "folder").agg(F.max_by("grant", F.length("above")).alias("grant"))
    full = paths.join(own, "path", "left").join(inherited, "folder", "left")
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("grant").isNotNull(), "inherited")
    return full.select("path", F.coalesce("own", "grant.license").alias("license"),
                       F.coalesce("own_cosine", -F.col("grant.rank")).alias("cosine"), origin.alias("origin"))
