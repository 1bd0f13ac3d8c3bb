"""Phrase mining against plain counting. All texts are made up."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tunelake.llm import phrases
from tunelake.llm.phrases import mine_phrases

DOCS = "lang string, text string"


def expected(rows, min_count, top):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {p: f for p, f in counts.items() if f >= min_count}
    covered = set()
    for (lang, words), f in frequent.items():
        inner = {words[i:j] for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {words}
        covered |= {(lang, p) for p in inner if 100 * f >= 80 * counts[lang, p]}
    found = collections.defaultdict(list)
    for (lang, words), a in frequent.items():
        if len(words) > 1 and (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score)
            for lang, all_of in found.items() for i, (score, a, p, l, r) in enumerate(sorted(all_of)[:top])}


@pytest.mark.parametrize(("min_count", "top"), [(3, 2000), (5, 7)])
def test_phrases_equal_plain_counting(spark, min_count, top):
    rng = random.Random(7)
    words = ["New", "york", "cITY", "the", "of", "übER", "naïve", "\x01odd", "a b", "end", "x-y", "(z)"]
    fixed = ["New York city hall", "the end of the", "state of the art"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", " \r\n", "! "]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words + fixed) + rng.choice(gaps) for _ in range(rng.randrange(40)))) for _ in range(120)]
    rows += [("en", None), (None, ""), ("fr", " .,\t"), ("en", "again and " * 20_000), ("de", " wide")] + rows[:20]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS + ", n int, phrase string").repartition(5)
    found = {tuple(r) for r in mine_phrases(docs, min_count=min_count, top=top).collect()}
    assert found == expected(rows, min_count, top)


def test_no_phrases_without_texts(spark):
    assert mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert mine_phrases(spark.createDataFrame([("en", None), (None, "one two")], DOCS)).count() == 0


@pytest.mark.parametrize("min_count", [3, 300])
def test_packed_counts_are_small_and_lose_no_frequent_hash(monkeypatch, min_count):
    monkeypatch.setattr(phrases, "BATCH_CHARACTERS", 20_000)
    monkeypatch.setattr(phrases, "TASK_HASHES", 10_000)
    rng = random.Random(5)
    texts = [" ".join(str(int(rng.paretovariate(0.3)) % 10**6) for _ in range(1000)) for _ in range(300)]
    batches = [pa.RecordBatch.from_pydict({"text": texts[i : i + 50], "lang": ["en"] * 50}) for i in range(0, 300, 50)]
    packed = pa.Table.from_batches(phrases._count_hashes(iter(batches), 1, None, min_count))
    hashes, counts = np.unique(phrases._Pieces(texts, ["en"] * 300).phrases(1).astype(np.uint32), return_counts=True)
    assert packed.num_rows > phrases.HASH_RANGES
    assert sum(packed[name].combine_chunks().buffers()[2].size for name in ("hashes", "counts")) < 8 * len(hashes)
    found = phrases._frequent_hashes(iter(packed.sort_by("range").to_batches()), min_count)
    found = np.concatenate([b["hash"].to_numpy() for b in found]).view(np.uint32)
    assert found.tolist() == hashes[counts >= min_count].tolist() and len(found)
