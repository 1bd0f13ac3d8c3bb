"""Dimension tables built from saved replies of the tag and geocoding services.

Replies are parsed JVM-side with ``from_json`` and a declared schema. A body
"parses" when it is a JSON object that fits the declared schema (see
``tunelake.functions.json``).
When a key was asked about several times, the latest reply wins (ties: the
highest request id), chosen with ``max_by`` in one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.json import parse_json_object

# The service writes no tags as "" and a single tag as a bare object, so the
# tags are kept as JSON text at first.
TAG_BODY_SCHEMA = "struct<artist: struct<name: string, tags: string>>"
PLACE_BODY_SCHEMA = "struct<address: struct<country: string>>"


def latest(df: DataFrame, keys: list[str], value: Column, time: str = "fetched_at",
           tiebreak: str = "request_id") -> DataFrame:
    """Per key, the value of the latest row (ties: highest ``tiebreak``)."""
    order = F.struct(F.col(time), F.col(tiebreak))
    return df.groupBy(*keys).agg(F.max_by(value, order).alias("__v")).select(*keys, "__v.*")


def usable_tag_replies(replies: DataFrame) -> DataFrame:
    """Replies with status 200 whose body is a JSON object holding an 'artist'
    object; adds ``tags``, the tag names in reply order (nulls skipped; empty
    when there are none)."""
    parsed, parses = parse_json_object("body", TAG_BODY_SCHEMA)
    tag = F.get_json_object(parsed["artist"]["tags"], "$.tag")
    several = F.from_json(F.when(tag.startswith("{"), F.concat(F.lit("["), tag, F.lit("]"))).otherwise(tag),
                          "array<struct<name: string>>")
    tag_names = F.transform(F.coalesce(several, F.array()), lambda t: t["name"])
    tags = F.filter(tag_names, lambda x: x.isNotNull())
    ok = (F.col("http_status") == 200) & parses & parsed["artist"].isNotNull()
    return replies.where(ok).select("request_id", "artist_name", "fetched_at",
                                    tags.cast("array<string>").alias("tags"))


def lookup_worklist(songs: DataFrame, tag_replies: DataFrame, place_replies: DataFrame) -> DataFrame:
    """Artist names without usable tags and points without an address, with the
    songs that wait for each and the replies that failed so far.

    Songs and replies are both counted per key before they are joined, so a
    name that many songs share is one row of the join.
    """
    tag_body, parses = parse_json_object("body", TAG_BODY_SCHEMA)
    tags_ok = (F.col("http_status") == 200) & parses & tag_body["artist"].isNotNull()
    place_body, parses = parse_json_object("body", PLACE_BODY_SCHEMA)
    place_ok = parses & place_body["address"].isNotNull()

    def waiting(keys: list[str], wanted: DataFrame, replies: DataFrame, ok: Column) -> DataFrame:
        asked = replies.groupBy(*keys).agg(F.count(F.lit(1)).alias("failed"), F.max(F.coalesce(ok, F.lit(False))).alias("answered"))
        counted = wanted.groupBy(*keys).agg(F.count(F.lit(1)).alias("songs")).join(asked, keys, "left")
        return counted.where(~F.coalesce("answered", F.lit(False))).withColumn("failed", F.coalesce("failed", F.lit(0)))

    names = waiting(["artist_name"], songs.where("artist_name is not null"), tag_replies, tags_ok)
    points = songs.select(F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    points = points.where("latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)")
    places = waiting(["latitude", "longitude"], points, place_replies, place_ok)
    nothing = F.lit(None)
    return names.select(F.lit("tags").alias("kind"), "artist_name", nothing.cast("double").alias("latitude"),
                        nothing.cast("double").alias("longitude"), "songs", "failed").union(
        places.select(F.lit("place"), nothing.cast("string"), "latitude", "longitude", "songs", "failed"))


def artist_tags(replies: DataFrame) -> DataFrame:
    """The artist-to-tags dimension: per exact artist_name with a usable reply,
    the tags and fetch time of its latest usable reply."""
    usable = usable_tag_replies(replies)
    return latest(usable, ["artist_name"], F.struct("tags", "fetched_at"))


def country_from_replies(replies: DataFrame) -> DataFrame:
    """Per exact (latitude, longitude): the latest reply's country; '' when
    its address has no country; null without an address or a parsable body."""
    parsed, parses = parse_json_object("body", PLACE_BODY_SCHEMA)
    address = parsed["address"]
    country = (F.when(~parses | address.isNull(), F.lit(None).cast("string"))
               .when(address["country"].isNull(), F.lit(""))
               .otherwise(address["country"]))
    return latest(replies, ["latitude", "longitude"], F.struct(country.alias("country")))


# Expected-result SQL (DuckDB) over views "tag_responses" and "place_responses".
ARTIST_TAGS_FROM_RESPONSES_SQL = """
WITH u AS (
  SELECT request_id, artist_name, fetched_at, body FROM tag_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.artist') = 'OBJECT'),
t AS (SELECT artist_name, arg_max(struct_pack(b := body, f := fetched_at), (fetched_at, request_id)) AS r
      FROM u GROUP BY artist_name)
SELECT artist_name,
  coalesce(list_filter(
    CASE WHEN json_type(r.b, '$.artist.tags.tag') = 'ARRAY'
         THEN list_transform(json_extract(r.b, '$.artist.tags.tag[*]'), lambda x: json_extract_string(x, '$.name'))
    END, lambda y: y IS NOT NULL), []) AS tags,
  r.f AS fetched_at
FROM t
"""

COUNTRY_FROM_RESPONSES_SQL = """
WITH t AS (SELECT latitude, longitude, arg_max(body, (fetched_at, request_id)) AS b
           FROM place_responses GROUP BY latitude, longitude)
SELECT latitude, longitude,
  CASE WHEN NOT coalesce(json_valid(b), false) OR json_type(b) <> 'OBJECT' THEN NULL
       WHEN coalesce(json_type(b, '$.address'), 'NULL') <> 'OBJECT' THEN NULL
       WHEN json_extract_string(b, '$.address.country') IS NULL THEN ''
       ELSE json_extract_string(b, '$.address.country') END AS country
FROM t
"""

LOOKUP_WORKLIST_SQL = """
WITH t AS (
  SELECT artist_name, count(*) AS failed, bool_or(CASE WHEN http_status = 200 AND json_valid(body)
    THEN coalesce(json_type(body, '$.artist') = 'OBJECT', false) ELSE false END) AS answered
  FROM tag_responses GROUP BY artist_name),
p AS (
  SELECT latitude, longitude, count(*) AS failed, bool_or(CASE WHEN json_valid(body)
    THEN coalesce(json_type(body, '$.address') = 'OBJECT', false) ELSE false END) AS answered
  FROM place_responses GROUP BY latitude, longitude)
SELECT 'tags' AS kind, s.artist_name, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, count(*) AS songs,
  coalesce(any_value(t.failed), 0) AS failed
FROM songs s LEFT JOIN t ON s.artist_name = t.artist_name
WHERE s.artist_name IS NOT NULL AND NOT coalesce(t.answered, false) GROUP BY s.artist_name
UNION ALL
SELECT 'place', NULL, s.artist_latitude, s.artist_longitude, count(*), coalesce(any_value(p.failed), 0)
FROM songs s LEFT JOIN p ON s.artist_latitude = p.latitude AND s.artist_longitude = p.longitude
WHERE NOT isnan(s.artist_latitude) AND NOT isnan(s.artist_longitude) AND NOT coalesce(p.answered, false)
GROUP BY s.artist_latitude, s.artist_longitude
"""
