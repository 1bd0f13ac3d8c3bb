"""Packing against the tokenizers library and a piece-by-piece best fit. All texts are made up."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tunelake.llm.packing import byte_level_encoder, packed_documents, packed_sequences, place_pieces, plan_sequences, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

LIBRARY = Tokenizer.from_file(FILE)
with open(FILE, encoding="utf-8") as _file:
    DEFINITION = _file.read()


def ids_of(texts):
    return [[*e.ids, 2] for e in LIBRARY.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'stve1\x1c\x85\xa0"), st.characters(exclude_categories=["Cs"]))))
def test_ids_equal_those_of_the_library(text):
    assert [*byte_level_encoder(DEFINITION).encode(text, allowed_special="all"), 2] == ids_of([text])[0]


def best_fit(lengths, size):
    """Number of sequences when every piece in turn goes where it leaves the least room."""
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= length]
        if fits:
            free[min(fits, key=free.__getitem__)] -= length
        else:
            free.append(size - length)
    return len(free)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.sampled_from([20, 23, 50]))
def test_plan_equals_best_fit_of_single_pieces(lengths, size):
    counts, used = collections.Counter(lengths), collections.defaultdict(list)
    runs = plan_sequences(counts, size)
    for i, (length, first, each, sequence, offset) in enumerate(runs):
        after = next((r[1] for r in runs[i + 1 :] if r[0] == length), counts[length])
        for rank in range(first, after):
            used[sequence + (rank - first) // each].append((offset + (rank - first) % each * length, length))
    assert sorted(n for places in used.values() for _, n in places) == sorted(lengths)
    for places in used.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] <= size
    assert len(used) == best_fit(lengths, size)


def test_sequences_hold_every_document_once(spark):
    rng = random.Random(5)
    texts = [None, "", "<|endoftext|>", "a b " * 5000] + [" ".join(rng.choices(["one", "Zwei", "trois!", "四"], k=rng.randrange(300))) for _ in range(150)]
    texts += texts[10:40]
    docs = spark.createDataFrame([(i, t, 1.5, "x") for i, t in enumerate(texts)], "doc_id long, text string, length double, offset string")
    want = ids_of(texts)
    pieces = {(r["doc_id"], r["piece"]): r for r in token_pieces(docs, FILE, 128).collect()}
    assert all(p["length"] == 128 for (_, piece), p in pieces.items() if piece)
    for i, ids in enumerate(want):
        mine = [pieces[i, p] for p in range(-(-len(ids) // 128))]
        assert np.frombuffer(b"".join(p["ids"] for p in mine), "<u4").tolist() == ids
    found = packed_sequences(docs, FILE, 128).collect()
    assert len(found) == best_fit([p["length"] for p in pieces.values()], 128)
    assert all(r["tokens"] * 4 == len(r["ids"]) <= 512 for r in found)
    assert collections.Counter(d for r in found for d in r["doc_ids"]) == collections.Counter(d for d, _ in pieces)
    assert place_pieces(token_pieces(docs.limit(0), FILE)).count() == 0


def test_places_of_stored_documents(spark, tmp_path):
    rows = [(1, "Hello there."), (2, None), (3, "word " * 3000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(packed_documents(spark, str(tmp_path)).collect())
    ids = dict(zip([1, 2, 3], ids_of([t for _, t in rows]), strict=True))
    for r in found:
        piece = np.array(ids[r["doc_id"]][r["start"] :][: r["length"]], "<u4").tobytes()
        assert r["ids_crc32"] == zlib.crc32(piece)
    assert sum(r["length"] for r in found) == sum(map(len, ids.values()))
    assert len({r["sequence_id"] for r in found}) == 3
