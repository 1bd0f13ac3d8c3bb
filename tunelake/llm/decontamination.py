"""Benchmark decontamination by template matching.

Numbers, units and names become typed placeholders, so a benchmark question is
recognised even with other values in it. Windows of the resulting templates are
joined by hash. Where a match has placeholders, its values are then compared:
a re-parameterised question replaces each old value by one new value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.lineage import broadcast_if_small, durable

#: Words per template window.
WINDOW = 8
#: Items of up to SHORT_ITEM words have windows of SHORT_WINDOW words, so that one
#: changed word leaves some whole. Items below WINDOW words are a single window.
SHORT_ITEM, SHORT_WINDOW = 25, 5
#: Most different beginnings of windows that tasks carry along.
MOST_FIRSTS = 100_000
#: Share of a benchmark item's windows that a contaminated text repeats.
MIN_SHARE = 0.4

# Units of measurement that may follow a number.
UNITS = ("km|m|cm|mm|kg|g|mg|lb|lbs|oz|l|ml|mph|kmh|ft|feet|inches|miles?|meters?|metres?|kilometers?|kilometres?|"
         "grams?|kilograms?|pounds?|lit(?:er|re)s?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|"
         "dollars?|euros?|cents?|usd|eur|percent|degrees?")
_UNIT = rf"(?i)(?<=\d )(?:{UNITS})(?![\p{{L}}\p{{N}}])"
_NUMBER = r"(?<![\p{L}\p{N}])\d[\d.,:/]*(?![\p{L}\p{N}])"
_INNER_NAME = r"(?<=[\p{Ll},;] )\p{Lu}\p{L}+"
# Any capitalised word that begins a sentence may be a name.
_NAME = r"\p{Lu}(?:(?<=[\p{Ll},;] \p{Lu})\p{L}+|(?<=(?:^|\n|[.!?]\s{1,2})\p{Lu})\p{Ll}\p{L}*)"
_PUNCTUATION = r"[^\p{L}\p{N}\s]+"


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), _PUNCTUATION, ""), r"\s+", " ")), " ")


def template_words(text: Column, name: str = _NAME) -> Column:
    """The words of a text in lower case without punctuation, with placeholders
    0unit, 0num and 0name."""
    for pattern, placeholder in ((_UNIT, "0unit"), (_NUMBER, "0num"), (name, "0name")):
        text = F.regexp_replace(text, pattern, placeholder)
    return _words(text)


def value_words(text: Column) -> Column:
    """The same words, place by place, with their own values."""
    return _words(text)


def _first_two(words: Column, at: Column) -> Column:
    """Hash of the word at a place and the one after it, or of a last word alone."""
    return F.xxhash64(F.get(words, at), F.get(words, at + 1))


def _windows(texts: DataFrame, items: DataFrame) -> DataFrame:
    """key, at and window (hash) of those windows of ``words`` that may be an item's.

    Few places have the first two words of an item's window. Only there windows are
    made at all, unless the items are too many to carry their first words along.
    """
    widths = sorted(r["width"] for r in items.select("width").distinct().collect()) or [WINDOW]
    firsts = [str(r["first_two"]) for r in items.select("first_two").distinct().limit(MOST_FIRSTS + 1).collect()] or ["0"]
    places = "sequence(0, size(words) - 1)"
    if len(firsts) <= MOST_FIRSTS:
        alone = f"or xxhash64(get(words, i)) in ({','.join(firsts)})" if widths[0] == 1 else ""
        places = f"filter({places}, i -> xxhash64(get(words, i), get(words, i + 1)) in ({','.join(firsts)}) {alone})"
    texts = texts.withColumn("places", F.expr(places))
    windows = [f"transform(places, i -> struct(i AS at, xxhash64(slice(words, i + 1, {w})) AS window))" for w in widths]
    return texts.select("key", F.expr(f"inline(concat({', '.join(windows)}))"))


def _slots(words: Column) -> Column:
    return F.size(F.filter(words, lambda w: w.startswith("0")))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, item_at, window, width, whole and total: the windows to look for.

    A window that is mostly placeholders would match anything. Items that have no
    other, and those below WINDOW words, are whole: their most telling window
    only finds places where the whole template is then compared.
    """
    text = F.col("text")
    items = benchmark.where("text is not null").select(
        "item_id", template_words(text).alias("words"), template_words(text, _INNER_NAME).alias("inner"), value_words(text).alias("own"))
    n = F.size("words")
    items = items.where(_slots(F.col("inner")) < n).where(F.col("own")[0] != "").withColumn(
        "width", F.when(n < WINDOW, n).when(n <= SHORT_ITEM, SHORT_WINDOW).otherwise(WINDOW))
    starts = F.transform(F.sequence(F.lit(0), n - F.col("width")), lambda i: F.struct(
        _slots(F.slice("words", i + 1, F.col("width"))).alias("slots"), i.alias("at")))
    telling = F.filter("starts", lambda s: s["slots"] <= F.floor(F.col("width") / 2))
    items = items.withColumn("starts", starts).withColumn("telling", telling)
    items = items.withColumn("whole", (n < WINDOW) | (F.size("telling") == 0))
    items = items.withColumn("telling", F.when(F.col("whole"), F.array(F.array_min("starts"))).otherwise(F.col("telling")))
    # The text around a copy decides whether its first word, or any in capitals, looks like a name.
    first = F.concat(F.slice("own", 1, 1), F.slice("words", 2, n))
    forms = F.explode(F.array("words", first, "inner")).alias("form")
    items = items.select("item_id", "width", "whole", F.size("telling").alias("total"), "telling", forms)
    items = items.select("item_id", "width", "whole", "total", "form", F.explode("telling.at").alias("item_at"))
    window = F.xxhash64(F.slice("form", F.col("item_at") + 1, F.col("width")))
    first_two = F.when(F.col("width") > 1, _first_two(F.col("form"), F.col("item_at"))).otherwise(F.xxhash64(F.get("form", "item_at")))
    return durable(items.select("item_id", "item_at", window.alias("window"), first_two.alias("first_two"), "width", "whole", "total").distinct())


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Texts that repeat benchmark items, also with other numbers, units or names.

    ``docs`` has key and text, ``benchmark`` item_id and text. Returns one row
    per key and item: windows (distinct item windows found), share (of all the
    item's windows) and kind ("exact" or "other values"). Items below WINDOW words
    must occur as a whole. Null and empty texts match nothing, nor do items without
    a word besides numbers, units and names. Rows repeating a key count as one
    text. Other columns are ignored.
    """
    items = _item_windows(benchmark)
    texts = docs.where("text is not null").select("key", template_words(F.col("text")).alias("words"))
    matches = _windows(texts, items).join(broadcast_if_small(items.drop("width", "first_two")), "window")
    matches = durable(matches.select("key", "item_id", "at", "item_at", "whole", "total").distinct())
    found = matches.groupBy("key", "item_id", "total").agg(F.countDistinct("item_at").alias("windows"))
    found = durable(found.where(F.col("windows") >= MIN_SHARE * F.col("total")).drop("windows"))
    return _consistent(found, matches, docs, benchmark).select("key", "item_id", "windows", "share", "kind")


def _consistent(found: DataFrame, matches: DataFrame, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep matches whose placeholders swap every value for one other value.

    A text may hold an item several times with different values, so each
    alignment of text and item is checked alone. Two values may become the same.
    """
    keys = broadcast_if_small(durable(found.select("key").distinct()))
    texts = docs.where("text is not null").join(keys, "key", "left_semi").select(
        "key", template_words(F.col("text")).alias("template"), value_words(F.col("text")).alias("values"))
    questions = benchmark.select("item_id", template_words(F.col("text")).alias("item_template"), value_words(F.col("text")).alias("item_values"))
    aligned = matches.join(found.select("key", "item_id"), ["key", "item_id"]).groupBy(
        "key", "item_id", "whole", "total", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("starts"))
    both = aligned.join(texts, "key").join(questions, "item_id")
    n = F.size("item_values")
    width = F.when(n <= SHORT_ITEM, SHORT_WINDOW).otherwise(WINDOW)
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + width - 1))))
    # Outside the text, get() finds nothing.
    places = F.transform(F.sequence(F.lit(0), n - 1), lambda p: F.struct(
        F.get("template", p + F.col("shift")).alias("slot"), F.get("item_template", p).alias("item_slot"),
        F.get("item_values", p).alias("old"), F.get("values", p + F.col("shift")).alias("new")))
    both = both.select("key", "item_id", "whole", "total", "starts", covered.alias("covered"), places.alias("places"))
    alike = lambda p: F.coalesce((p["old"] == p["new"]) | (p["slot"].startswith("0") & (p["slot"] == p["item_slot"])), F.lit(False))
    both = both.where(~F.col("whole") | F.forall("places", alike))
    # Numbers and units alone say nothing: a word must stay.
    both = both.where(F.exists("places", lambda p: (p["old"] == p["new"]) & ~p["slot"].isin("0num", "0unit")))
    # Values between telling windows count where the words beside them agree.
    beside = lambda i: F.get("places", i).isNull() | alike(F.get("places", i))
    pairs = F.filter("places", lambda p, i: alike(p) & (F.array_contains("covered", i) | (beside(i - 1) & beside(i + 1))))
    both = both.select("key", "item_id", "total", "starts", pairs.alias("pairs"))
    # A word that only looks like a name at the start of a sentence may stay in one place and change in another.
    swapped = F.filter("pairs", lambda p: p["slot"].startswith("0") & ((p["old"] != p["new"]) | ~p["slot"].startswith("0name")))
    both = both.withColumn("pairs", F.array_distinct(F.transform(swapped, lambda p: F.struct(p["old"].alias("old"), p["new"].alias("new")))))
    steady = both.where(F.size(F.array_distinct("pairs.old")) == F.size("pairs"))
    same = F.forall("pairs", lambda p: p["old"] == p["new"])
    # Alignments add up: a word put in or left out shifts the rest of a copy.
    kept = steady.select("key", "item_id", "total", same.alias("same"), F.explode("starts").alias("item_at")).groupBy(
        "key", "item_id", "total").agg(F.countDistinct("item_at").alias("windows"), F.min("same").alias("same"))
    return kept.where(F.col("windows") >= MIN_SHARE * F.col("total")).withColumn("share", F.col("windows") / F.col("total")).withColumn(
        "kind", F.when(F.col("same"), "exact").otherwise("other values"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat benchmark items, with the item and how much of it they hold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumnRenamed("doc_id", "key")
    found = find_contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.withColumnRenamed("key", "doc_id")
