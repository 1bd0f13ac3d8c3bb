"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF weights of hashed character n-grams. A multinomial logistic
regression is trained on them by follow-the-regularised-leader with an elastic
net, and a temperature fitted on held-back texts makes its scores honest
probabilities.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tunelake.llm.array_sums import chunked, summed
from tunelake.llm.ftrl import Example, fit_ftrl, fit_temperature, softmax
from tunelake.llm.sampling import smallest_hashes
from tunelake.llm.word_hashes import mix

FEATURES = 1 << 15
NGRAMS = (1, 2, 3)
UNKNOWN = "und"
#: Characters hashed at once; longer texts are counted piece by piece.
PIECE = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed character n-grams of a whole text, lower-cased and
    with every run of other characters than letters as one blank; None without
    letters."""
    total, seen = np.zeros(FEATURES, np.int64), False
    for start in range(0, len(text or ""), PIECE):
        points = np.frombuffer(text[start : start + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        if not letter.any():
            continue
        seen = True
        points = np.where(letter, points, 32)
        blank = np.concatenate(([True], ~letter))
        points = np.append(np.concatenate(([32], points))[~(blank & np.append(False, blank[:-1]))], 32).astype(np.uint64)
        rolling = np.zeros(len(points), np.uint64)
        for n in range(1, max(NGRAMS) + 1):
            rolling = rolling[: len(points) - n + 1] * np.uint64(0x110003) + points[n - 1 :]
            if n in NGRAMS:
                total += np.bincount((mix(rolling) % np.uint64(FEATURES)).astype(np.int64), minlength=FEATURES)
    return total if seen else None


@dataclass
class LanguageModel:
    """Everything a task needs to name the language of a text."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def example(self, counts: np.ndarray) -> Example:
        at = np.flatnonzero(counts)
        x = (1 + np.log(counts[at])) * self.idf[at]
        return at, x / (np.linalg.norm(x) or 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        at, x = self.example(counts)
        chances = softmax(x @ self.weights[at] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch.column("text"):
            counts = ngram_counts(text.as_py())
            if counts is not None:
                found += counts > 0
                texts += 1
    # Slot 0 of a second array carries the number of texts.
    rows = list(chunked(np.concatenate((found, np.eye(1, FEATURES, dtype=np.int64)[0] * texts))))
    yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows])],
                                     ["chunk", "counts"])


def train_language_model(labelled: DataFrame, texts_per_language: int = 400) -> LanguageModel:
    """Train on a table (text, lang).

    Document frequencies come from all its texts. The regression is fitted on a
    bounded sample of whole texts: the ``texts_per_language`` distinct texts of
    each language with the smallest hashes. Rows with a null text or language
    are ignored; without any other rows the model knows no language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    both = summed(labelled.select("text").mapInArrow(_document_frequencies, "chunk int, counts binary"), 2 * FEATURES)
    idf = np.log((1 + both[FEATURES]) / (1 + both[:FEATURES])) + 1
    chosen = smallest_hashes(labelled, "lang", texts_per_language)
    sample = labelled.withColumn("hash", F.xxhash64("text")).join(F.broadcast(chosen), ["lang", "hash"])
    rows = sample.groupBy("lang", "hash").agg(F.first("text").alias("text")).orderBy("hash", "lang").collect()
    languages = sorted({r["lang"] for r in rows})
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    examples = [(model.example(counts), languages.index(r["lang"])) for r in rows
                if (counts := ngram_counts(r["text"])) is not None]
    fit, held = [e for i, e in enumerate(examples) if i % 5], examples[::5]
    if fit:
        model.weights = fit_ftrl([e for e, _ in fit], np.eye(len(languages))[[y for _, y in fit]], FEATURES,
                                 l1=0.01, l2=0.01)
        scores = np.array([x @ model.weights[at] for (at, x), _ in held])
        model.temperature = fit_temperature(scores, np.array([y for _, y in held]))
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to a table with a ``text`` column.

    Null texts and texts without letters get ``und`` and 0. All other columns
    are kept; columns already named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column("text")]
            columns = [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(label, StructType([*docs.schema.fields, *added]))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
