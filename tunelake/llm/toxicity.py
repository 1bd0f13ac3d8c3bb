"""Toxicity scores by weak supervision.

Many lexicon and pattern voters say whether a text looks toxic. A generative
label model estimates from all their votes how often each voter is right and
which voters repeat one another, and turns the votes into a probability per
text. A sparse linear classifier is then trained on these probabilities, of texts
with and without given labels. Its features are the lexicon entries and all words,
so it also learns signs that no voter knows.

Lexicons are partly given and partly mined: words and word stems that toxic
labelled texts hold, or repeat, far more often than chance allows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tunelake.llm.ftrl import Example, fit_ftrl, softmax
from tunelake.llm.lineage import durable
from tunelake.llm.sampling import smallest_hashes
from tunelake.llm.word_hashes import NOT_LETTERS, HashedWords, batches, row_slices

# Insults by theme; each line is a voter of its own.
INSULTS = (
    ("idiot", "idiots", "moron", "morons", "stupid", "dumb", "fool", "clown", "imbecile"),
    ("loser", "losers", "pathetic", "worthless", "useless"),
    ("trash", "scum", "garbage", "filth", "vermin", "disgusting"),
    ("idiota", "imbécil", "estúpido", "dummkopf", "abschaum", "connard", "ordure", "crétin"),
)
#: Bytes of the word stems that are mined besides whole words.
STEMS = (4, 5, 6, 7, 8)
#: How often a text may have to hold an entry before it counts.
REPEATS = (1, 2, 3, 5)
#: Least share of toxic texts among those that hold a mined entry.
MIN_PRECISION = 0.85
#: Hashed word features of the classifier.
WORD_FEATURES = 1 << 16
_ADDRESSED = re.compile(r"\b(?:you|your|du|ihr|tu|vous|eres)\W+(?:\w+\W+){0,2}(?:%s)\b" % "|".join(
    w for theme in INSULTS for w in theme), re.IGNORECASE)
_MASKED = re.compile(r"\b[A-Za-z]\*+[A-Za-z]+\b")


@dataclass
class Lexicon:
    """Words and stems, each with the voter it belongs to and how often a text must hold it."""

    hashes: dict[int | None, np.ndarray]
    first: dict[int | None, int] = field(default_factory=dict)
    voter: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    least: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def voters(self) -> int:
        """Lexicon voters, then two pattern voters."""
        return len(INSULTS) + 1 + len(STEMS) + 2

    def entries(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The numbers of the entries that occur in each text."""
        for a, b in batches(texts):
            words = HashedWords(texts[a:b], NOT_LETTERS)
            at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for kind, known in self.hashes.items():
                if len(known):
                    seen = words.hashes(kind)
                    place = np.minimum(np.searchsorted(known, seen), len(known) - 1)
                    hit = np.flatnonzero(known[place] == seen)
                    at.append(hit)
                    found.append(place[hit] + self.first[kind])
            text = np.searchsorted(words.bounds, np.concatenate(at), side="right") - 1
            size = max(len(self.voter), 1)
            held, times = np.unique(text * size + np.concatenate(found), return_counts=True)
            held = held[times >= self.least[held % size]] if len(held) else held
            yield from np.split(held % size, np.searchsorted(held // size, np.arange(1, b - a)))

    def votes(self, text: str | None, entries: np.ndarray) -> int:
        """Which voters call a text toxic, as bits."""
        bits = 0
        for v in np.unique(self.voter[entries]):
            bits |= 1 << int(v)
        if len(entries) and _ADDRESSED.search(text or ""):
            bits |= 1 << (self.voters - 2)
        if "*" in (text or "") and _MASKED.search(text):
            bits |= 1 << (self.voters - 1)
        return bits


def word_features(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct words of each text, hashed into WORD_FEATURES numbers."""
    for a, b in batches(texts):
        words = HashedWords(texts[a:b], NOT_LETTERS)
        numbers = (words.hashes() % np.uint64(WORD_FEATURES)).astype(np.int32)
        for i, j in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield np.unique(numbers[i:j])


def mine_lexicon(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """Given insults plus mined words and stems.

    An entry is mined if nearly all texts that hold it are toxic and so many of
    them are unlikely to be chance, given how many words and stems are tried. If
    that is only true of texts that repeat it, it counts from so many times on.
    """
    given = {w: i for i, theme in enumerate(INSULTS) for w in theme}
    given_hashes = HashedWords(list(given)).hashes()
    themes = {int(h): v for h, v in zip(given_hashes, given.values(), strict=True)}
    base = min(max(toxic.mean() if len(toxic) else 0.0, 1e-3), 0.999)
    lexicon, voters, least = Lexicon({}), [], []
    for number, kind in enumerate((None, *STEMS)):
        mined = _mine(texts, toxic, base, kind) if toxic.any() else {}
        if kind is None:
            mined |= dict.fromkeys(themes, 1)
        known = np.array(sorted(mined), np.uint64)
        lexicon.hashes[kind], lexicon.first[kind] = known, len(voters)
        voters += [themes.get(int(h), len(INSULTS) + number) if kind is None else len(INSULTS) + number for h in known]
        least += [mined[int(h)] for h in known]
    lexicon.least = np.array(least, np.int64)
    lexicon.voter = np.array(voters, np.int64)
    return lexicon


def _mine(texts: list[str], toxic: np.ndarray, base: float, kind: int | None) -> dict[int, int]:
    """The telling words or stems of one length, with how often a text must hold them."""
    sets, times = [], []
    for a, b in batches(texts):
        words = HashedWords(texts[a:b], NOT_LETTERS)
        hashes = words.hashes(kind)
        for i, j in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            held, count = np.unique(hashes[i:j], return_counts=True)
            sets.append(held)
            times.append(count)
    entries, where = np.unique(np.concatenate(sets), return_inverse=True)
    label, count = np.repeat(toxic, [len(s) for s in sets]), np.concatenate(times)
    found: dict[int, int] = {}
    for repeats in REPEATS:
        often = count >= repeats
        n = np.bincount(where[often], minlength=len(entries))
        k = np.bincount(where[often], weights=label[often], minlength=len(entries))
        share = np.clip(k / np.maximum(n, 1), 1e-9, 1 - 1e-9)
        surprise = n * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
        telling = (share >= max(MIN_PRECISION, base)) & (surprise > np.log(len(entries) * len(REPEATS)) + 2)
        found = dict.fromkeys(entries[telling].tolist(), repeats) | found
    return found


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 25) -> np.ndarray:
    """P(toxic) for every vote pattern.

    ``patterns`` has one row of 0/1 votes per distinct pattern, ``counts`` how
    many texts show it, ``known`` how many labelled texts with it are (clean,
    toxic). Expectation maximisation alternates between the pattern
    probabilities and each voter's rates in toxic and clean texts. Voters that
    agree beyond what the label explains share one vote's weight.
    """
    toxic = (known[:, 1] + 0.02) / (known.sum(1) + 0.2)
    for _ in range(rounds):
        weight = np.stack([known[:, 0] + counts * (1 - toxic), known[:, 1] + counts * toxic])
        rate = (weight @ patterns + 0.01) / (weight.sum(1, keepdims=True) + 0.1)
        prior = weight.sum(1) / weight.sum()
        left = [patterns - r for r in rate]
        shared = sum((w[:, None] * d).T @ d for w, d in zip(weight, left, strict=True))
        scale = np.sqrt(np.diag(shared)) + 1e-9
        overlap = np.clip(shared / scale[:, None] / scale[None, :], 0, 1)
        trust = 1 / np.maximum(overlap.sum(1), 1)
        chance = [np.log(p + 1e-12) + (patterns * np.log(r) + (1 - patterns) * np.log(1 - r)) @ trust
                  for p, r in zip(prior, rate, strict=True)]
        toxic = softmax(np.stack(chance, 1))[:, 1]
    return toxic


@dataclass
class ToxicityModel:
    """A weight per lexicon entry, one for the bias, and one per hashed word."""

    lexicon: Lexicon
    weights: np.ndarray

    def example(self, entries: np.ndarray, words: np.ndarray) -> Example:
        """Entries weigh the same wherever they stand; words share their weight, so long texts gain none."""
        bias = len(self.lexicon.voter)
        values = np.ones(len(entries) + 1 + len(words))
        values[len(entries) + 1 :] = 1 / np.sqrt(max(len(words), 1))
        return np.concatenate((entries, [bias], words + (bias + 1))), values

    def scores(self, texts: list[str | None]) -> list[float]:
        """P(toxic) of each text."""
        examples = (self.example(e, w) for e, w in zip(self.lexicon.entries(texts), word_features(texts), strict=True))
        return [float(1 / (1 + np.exp(-(self.weights[at] @ values)))) for at, values in examples]


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, texts_per_label: int = 3000) -> DataFrame:
    """(text, toxic) of documents (``key``, text) chosen as in ``train_toxicity_model``.

    Labels (``key``, toxic) meet only the hashes of the texts; just the chosen
    texts themselves are fetched. Null texts and labels are left out.
    """
    known = docs.where("text is not null").select(key, F.xxhash64("text").alias("hash")).join(
        labels.select(key, F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)"), key)
    chosen = durable(smallest_hashes(known, "toxic", texts_per_label, F.col("hash")))
    return docs.select("text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), "hash").select("text", "toxic")


def _fetch(texts: DataFrame, chosen: DataFrame, label: str) -> list[tuple[str, int]]:
    """The chosen (label, hash) texts, once each, in an order that every run repeats."""
    rows = texts.join(F.broadcast(chosen), [c for c in (label, "hash") if c in texts.columns]).groupBy(label, "hash").agg(
        F.first("text").alias("text")).orderBy("hash", label).collect()
    return [(r["text"], r[label]) for r in rows]


def train_toxicity_model(texts: DataFrame, labelled: DataFrame, texts_per_label: int = 3000) -> ToxicityModel:
    """Train on unlabelled ``texts`` (text) and ``labelled`` ones (text, toxic 0/1).

    Lexicons are mined on a bounded sample: for each label the
    ``texts_per_label`` distinct texts with the smallest hashes. The label model
    counts the votes on all texts. The classifier is fitted on the sample and on
    ``texts_per_label`` of all texts, whatever their labels. Null texts and
    labels are ignored. Without toxic labels only the given insults count.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where(
        "text is not null and toxic in (0, 1)").withColumn("hash", F.xxhash64("text"))
    rows = _fetch(labelled, smallest_hashes(labelled, "toxic", texts_per_label), "toxic")
    sample, toxic = [text for text, _ in rows], np.array([label for _, label in rows], np.int64)
    lexicon = mine_lexicon(sample, toxic)
    size = len(lexicon.voter) + 1 + WORD_FEATURES
    untrained = np.zeros(size)
    untrained[: len(lexicon.voter)], untrained[len(lexicon.voter)] = 4.0, -2.0
    if not toxic.any():
        return ToxicityModel(lexicon, untrained)
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            some = batch.column("text").to_pylist()
            votes = [shared.value.votes(t, e) for t, e in zip(some, shared.value.entries(some), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("hash"), pa.array(votes, pa.int32())], ["hash", "votes"])

    hashed = texts.where("text is not null").select("text", F.xxhash64("text").alias("hash"))
    voted = durable(hashed.mapInArrow(vote, "hash long, votes int"))
    # At most 2 ** voters patterns reach the driver.
    seen = voted.groupBy("votes").count().collect()
    # Drawn evenly, so that the classifier sees toxic texts as rarely as they are.
    more = _fetch(hashed, smallest_hashes(voted.withColumn("drawn", F.lit(1)), "drawn", texts_per_label, F.col("hash")), "drawn")
    known_texts = set(sample)
    sample += [text for text, _ in more if text not in known_texts]

    entries = list(lexicon.entries(sample))
    own = np.array([lexicon.votes(t, e) for t, e in zip(sample, entries, strict=True)], np.int64)
    bits = np.unique(np.concatenate((np.array([r["votes"] for r in seen], np.int64), own)))
    counts = np.zeros(len(bits))
    counts[np.searchsorted(bits, [r["votes"] for r in seen])] = [r["count"] for r in seen]
    known = np.zeros((len(bits), 2))
    np.add.at(known, (np.searchsorted(bits, own[: len(toxic)]), toxic), 1)
    belief = fit_label_model((bits[:, None] >> np.arange(lexicon.voters)) & 1, counts, known)[np.searchsorted(bits, own)]
    model = ToxicityModel(lexicon, untrained)
    examples = [model.example(e, w) for e, w in zip(entries, word_features(sample), strict=True)]
    weights = fit_ftrl(examples, np.stack([1 - belief, belief], 1), size, epochs=6, l1=0.02, l2=0.01)
    return ToxicityModel(lexicon, weights[:, 1] - weights[:, 0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add score (0 to 1) to a table with a ``text`` column; the text itself is
    dropped, other columns are kept, and one named score is replaced. Null and
    empty texts get the score of a text without any lexicon entry."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            scores = shared.value.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], [*kept, "score"])

    return docs.mapInArrow(score, StructType([*(docs.schema[c] for c in kept), StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    training = docs.where(~held_out)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train_toxicity_model(training, labelled_sample(training, labels, "doc_id"))
    scored = score_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
