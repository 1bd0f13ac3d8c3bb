"""Mining of phrases whose words keep company more often than chance brings them together.

Phrases are counted by length, shorter ones first. The counts are streams that
sorting puts in the order of their first words (prefix order) or of their last
words (suffix order). Merging a stream with the shorter phrases in the same order
gives the counts of both parts of every phrase, and of its longer forms, without
any table of phrases in memory.

A phrase can only be frequent if the two phrases that are one word shorter are.
Tasks look that up in a bit map of fixed size, which may let a rare phrase through
to be counted and dropped, but never holds back a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.llm.lineage import durable
from tunelake.llm.word_hashes import HashedWords, mix, ngram_hashes

#: The language of texts without one.
UNKNOWN = "und"
#: Bits of the map of frequent shorter phrases (16 MB).
MAP_BITS = 1 << 27
#: Characters whose phrases a task counts together before it passes them on.
BATCH_CHARACTERS = 1 << 20
#: Different hashes that a task counts together before it passes them on.
TASK_HASHES = 1 << 22
#: The ranges that 32-bit hashes are counted in, and the bits that tell the hashes of one range apart.
HASH_RANGES, RANGE_BITS = 1 << 10, 22

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[32, 9]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _language_hashes(langs: list[str]) -> np.ndarray:
    codes = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    return np.array([codes[lang] for lang in langs], np.uint64)


class _Pieces:
    """The words of a list of texts, and which of them follow each other without a break."""

    def __init__(self, texts: list[str], langs: list[str]) -> None:
        words = HashedWords(texts, _SEPARATORS)
        self.hashes = words.hashes()
        self.text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        self._language = _language_hashes(langs)[self.text] if len(self.text) else np.zeros(0, np.uint64)
        raw = np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "surrogatepass"), np.uint8)
        breaks = np.concatenate(([0], np.cumsum(_BREAKS[raw], dtype=np.int64)))
        self.joined = breaks[words.ends[:-1]] == breaks[words.starts[1:]]
        # All words with one space after each, so that every phrase is one slice.
        edges = np.zeros(len(raw) + 2, np.int8)
        edges[words.starts] += 1
        edges[words.ends + 1] -= 1
        self._plain = _LOWER[raw[np.cumsum(edges[: len(raw)], dtype=np.int8).astype(bool)]]
        self._sizes = words.ends - words.starts
        self._starts = np.concatenate(([0], np.cumsum(self._sizes + 1)))[:-1]
        if len(self._sizes):
            self._plain[self._starts + self._sizes] = 32

    def phrases(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from every word on that has so many after it."""
        if len(self.hashes) < n:
            return np.zeros(0, np.uint64)
        return mix(ngram_hashes(self.hashes, n) ^ self._language[: len(self.hashes) - n + 1])

    def strings(self, at: np.ndarray, n: int) -> pa.Array:
        """The phrases of ``n`` words that begin at these words."""
        last = at + n - 1
        sizes = self._starts[last] + self._sizes[last] - self._starts[at]
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat(self._starts[at] - offsets[:-1], sizes) + np.arange(offsets[-1])
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int32).tobytes()),
                                           pa.py_buffer(self._plain[source].tobytes()))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[str]]]:
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
            texts.append(text.as_py())
            langs.append(lang.as_py())
            size += len(texts[-1])
            if size >= BATCH_CHARACTERS:
                yield texts, langs
                texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


def _set_bits(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(MAP_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _kept(pieces: _Pieces, n: int, shorter) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``n`` words begin, both parts of which may be frequent, and their hashes."""
    hashes = pieces.phrases(n)
    keep = np.ones(len(hashes), bool)
    if n > 1:
        frequent = _set_bits(shorter.value, pieces.phrases(n - 1))
        keep = frequent[: len(hashes)] & frequent[1 : len(hashes) + 1]
        for k in range(n - 1):
            keep &= pieces.joined[k : len(hashes) + k]
    return np.flatnonzero(keep), hashes[keep]


def _summed(units: list[np.ndarray], most: int) -> np.ndarray:
    """Adds up counts of equal hashes. Each number holds a hash in its upper half and a count in its lower one."""
    found = np.sort(np.concatenate(units))
    hashes = found >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    counts = np.add.reduceat(found & np.uint64(0xFFFFFFFF), first)
    return hashes[first] << np.uint64(32) | np.minimum(counts, np.uint64(most))


def _packed(found: np.ndarray, most: int) -> pa.RecordBatch:
    """Hashes and their counts, one row per range of hashes. Sorted hashes need only their
    last 16 bits, and how many of them share the bits before."""
    hashes = (found >> np.uint64(32)).astype(np.int64)
    blocks = np.bincount(hashes >> 16, minlength=1 << 16).astype(np.uint32)
    bounds = np.searchsorted(hashes, np.arange(HASH_RANGES + 1) << RANGE_BITS)

    def column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = (ends * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), HASH_RANGES, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])

    rows = pa.RecordBatch.from_arrays(
        [pa.array(np.arange(HASH_RANGES, dtype=np.int32)), column(blocks, np.arange(HASH_RANGES + 1) * (len(blocks) // HASH_RANGES)),
         column(hashes.astype(np.uint16), bounds), column(found.astype(np.uint32).astype(np.min_scalar_type(most)), bounds)],
        ["range", "blocks", "hashes", "counts"])
    return rows.filter(pa.array(np.diff(bounds) > 0))


def _count_hashes(batches: Iterator[pa.RecordBatch], n: int, shorter, min_count: int) -> Iterator[pa.RecordBatch]:
    """How often the hashes of phrases of ``n`` words occur, packed by range of hashes.

    32 bits of them are more than the map tells apart. Counts stop at ``min_count``,
    as more makes no difference to whether a hash is frequent."""
    units, size = [], 0
    for texts, langs in _units(batches):
        hashes, counts = np.unique(_kept(_Pieces(texts, langs), n, shorter)[1].astype(np.uint32), return_counts=True)
        units.append(hashes.astype(np.uint64) << np.uint64(32) | counts.astype(np.uint64))
        size += len(hashes)
        if size >= TASK_HASHES:
            units = [_summed(units, min_count)]
            size = len(units[0])
            if size >= TASK_HASHES // 2:
                yield _packed(units[0], min_count)
                units, size = [], 0
    if size:
        yield _packed(_summed(units, min_count), min_count)


def _frequent_hashes(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """The hashes that occur ``min_count`` times or more, from packed counts in the order of their ranges."""
    current, units, size = None, [], 0

    def frequent() -> pa.RecordBatch:
        found = _summed(units, min_count)
        hashes = (found >> np.uint64(32))[found & np.uint64(0xFFFFFFFF) >= min_count]
        return pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.uint32).view(np.int32))], ["hash"])

    for batch in batches:
        for row in range(batch.num_rows):
            part, blocks, hashes, counts = (column[row].as_py() for column in batch.columns)
            if part != current and units:
                yield frequent()
                units, size = [], 0
            current, blocks = part, np.frombuffer(blocks, np.uint32)
            starts = (part << RANGE_BITS) + (np.arange(len(blocks)) << 16)
            hashes = (np.repeat(starts, blocks) + np.frombuffer(hashes, np.uint16)).astype(np.uint64)
            units.append(hashes << np.uint64(32) | np.frombuffer(counts, np.min_scalar_type(min_count)).astype(np.uint64))
            size += len(hashes)
            if size >= 2 << RANGE_BITS:  # a range has half as many different hashes at most
                units = [_summed(units, min_count)]
                size = len(units[0])
    if units:
        yield frequent()


def _count_phrases(batches: Iterator[pa.RecordBatch], maps: list) -> Iterator[pa.RecordBatch]:
    """How often each phrase occurs whose hash is frequent. A null phrase counts all words."""
    names = ["lang", "words", "phrase", "f"]
    for texts, langs in _units(batches):
        pieces, all_langs = _Pieces(texts, langs), pa.array(langs, pa.string())
        for n, frequent in enumerate(maps, 1):
            at, hashes = _kept(pieces, n, maps[n - 2])
            held = _set_bits(frequent.value, hashes)
            _, first, counts = np.unique(hashes[held], return_index=True, return_counts=True)
            at = at[held][first]
            yield pa.RecordBatch.from_arrays(
                [all_langs.take(pa.array(pieces.text[at], pa.int64())), pa.array(np.full(len(at), n, np.int32)), pieces.strings(at, n),
                 pa.array(counts, pa.int64())], names)
        totals = np.bincount(pieces.text, minlength=len(texts))
        yield pa.RecordBatch.from_arrays([all_langs, pa.array(np.zeros(len(texts), np.int32)), pa.nulls(len(texts), pa.string()),
                                          pa.array(totals, pa.int64())], names)


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """The map of frequent hashes; the driver receives no more than its fixed size."""
    place = F.pmod("hash", F.lit(MAP_BITS))
    words = hashes.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(hash, {MAP_BITS}) & 63 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(MAP_BITS // 64, np.uint64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def phrase_counts(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of up to ``max_words`` words that occur ``min_count`` times or more.

    Returns (lang, words, phrase, f) and the number of all words (lang, n). Hashes
    are counted first, as they take less room than phrases; then the phrases with
    frequent hashes are counted as they are written.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    context, maps = docs.sparkSession.sparkContext, []
    for n in range(1, max_words + 1):
        shorter = maps[-1] if maps else None
        packed = texts.mapInArrow(lambda b, n=n, shorter=shorter: _count_hashes(b, n, shorter, min_count),
                                  "range int, blocks binary, hashes binary, counts binary")
        ranges = packed.repartition("range").sortWithinPartitions("range")
        maps.append(context.broadcast(_bit_map(ranges.mapInArrow(lambda b: _frequent_hashes(b, min_count), "hash int"))))
    counts = texts.mapInArrow(lambda b: _count_phrases(b, maps), "lang string, words int, phrase string, f long")
    counts = counts.groupBy("lang", "words", "phrase").agg(F.sum("f").alias("f"))
    counts = durable(counts.where((F.col("f") >= min_count) | F.col("phrase").isNull()))
    return counts.where("phrase is not null"), counts.where("phrase is null").select("lang", F.col("f").alias("n"))


def _first_words(phrase: Column | str, k: Column | str) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(1), k), " ")


def _last_words(phrase: Column | str, k: Column | str) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), -k, k), " ")


def mine_phrases(docs: DataFrame, max_words: int = 4, min_count: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The strongest phrases of 2 to ``max_words`` words of every language.

    ``docs`` has text and lang. Words are lower-cased (A-Z) and end at spaces and tabs;
    phrases do not cross ``.,;:!?`` or line ends. A phrase scores its count over the
    mean count of its two parts, in millionths, at the cut where this is lowest. Phrases
    of which ``covered_percent`` or more lie inside one longer phrase are left out.

    Returns lang, rank (from 1), phrase, a (its count), l and r (counts of the parts), n
    (words of the language) and score. Null texts are empty, null languages ``und``;
    repeated rows count again. Other columns are ignored.
    """
    counts, totals = phrase_counts(docs, max_words, min_count)
    phrases = counts.where("words > 1")
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f)).hint("merge")

    # In prefix order every phrase meets its beginnings, in suffix order its ends.
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", _first_words("phrase", F.col("k"))).hint("merge").join(part("left", "l"), ["lang", "left"])
    cuts = cuts.withColumn("right", _last_words("phrase", F.col("words") - F.col("k"))).hint("merge").join(
        part("right", "r"), ["lang", "right"])
    score = F.expr("(cast(f as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("f").alias("a"))

    # A phrase inside a longer one is inside one with a single word more, which is at least as frequent.
    shorter = F.explode(F.array(_first_words("phrase", F.col("words") - 1), _last_words("phrase", F.col("words") - 1)))
    longer = phrases.where("words > 2").select("lang", shorter.alias("phrase"), "f").groupBy("lang", "phrase").agg(
        F.max("f").alias("longer"))
    alone = weakest.hint("merge").join(longer.hint("merge"), ["lang", "phrase"], "left").where(
        F.coalesce(F.expr(f"cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {int(covered_percent)}"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return mine_phrases(spark.read.parquet(f"{tables}/documents.parquet"))
