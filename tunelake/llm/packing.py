"""Packing of tokenised documents into training sequences of one length, with little room left over.

The plan is made from the number of pieces per length, not from the pieces
themselves: longest first, each piece goes where it leaves the least room. Equal
pieces fill equal sequences, so a plan has at most a few thousand kinds of
sequences however many documents there are. Documents then take the planned
places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.lineage import number_rows, stored
from tunelake.llm.word_hashes import row_slices

#: Tokens of a sequence, and the token that ends a document.
SEQUENCE_TOKENS, END_TOKEN = 1024, 2

# The pattern by which byte-level encodings cut texts before merging bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(2)
def byte_level_encoder(definition: str) -> tiktoken.Encoding:
    """The fast encoder for the JSON text of a byte-level BPE tokenizer; its ids are
    those of the ``tokenizers`` library without added special tokens."""
    parts = json.loads(definition)
    before = parts["pre_tokenizer"] or {}
    if parts["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or parts["normalizer"]:
        raise ValueError("only byte-level BPE tokenizers without normaliser and prefix space are supported")
    # Vocabulary files show every byte as one printable character.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    ranks = {bytes(shown[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _cut(batches: Iterator[pa.RecordBatch], definition, size: int, end: int) -> Iterator[pa.RecordBatch]:
    encoder = byte_level_encoder(definition.value)
    for batch in row_slices(batches, 200):
        rows, pieces, starts, lengths, ids = [], [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            tokens = np.array([*encoder.encode(text or "", allowed_special="all"), end], "<u4")
            # Only the first piece may be shorter than a whole sequence.
            cuts = [0, *range(len(tokens) - (len(tokens) - 1) // size * size, len(tokens) + 1, size)]
            for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                rows.append(row)
                pieces.append(piece)
                starts.append(a)
                lengths.append(b - a)
                ids.append(tokens[a:b].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
             pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """The token ids of every document, followed by ``end``, in pieces of at most ``size``.

    ``docs`` has doc_id and text. Returns doc_id, piece (0, 1, ...), start (tokens of
    the document before it), length and ids (little-endian unsigned 32-bit numbers).
    Longer documents are cut into whole sequences, but for their first piece. Null
    and empty texts consist of ``end`` alone. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _cut(b, definition, size, end), f"doc_id {kind}, piece int, start long, length long, ids binary")


def plan_sequences(counts: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit places for ``counts`` pieces of each length.

    Returns runs (length, first, each, sequence, offset): the pieces of that length
    from rank ``first`` on fill the sequences from ``sequence`` on, ``each`` of them in
    every one, starting at ``offset``.
    """
    runs, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, how many)
    free_sizes: list[int] = []

    def keep(free: int, sequence: int, how_many: int) -> None:
        if free and how_many:
            if not room.get(free):
                insort(free_sizes, free)
            room.setdefault(free, []).append((sequence, how_many))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(free_sizes, length)
            if at < len(free_sizes):
                free = free_sizes[at]
                sequence, how_many = room[free].pop()
                if not room[free]:
                    free_sizes.pop(at)
            else:
                free, sequence = size, opened
                how_many = -(-(total - rank) // (size // length))
                opened += how_many
            each = min(free // length, total - rank)
            filled = min(how_many, (total - rank) // each)
            runs.append((length, rank, each, sequence, size - free))
            keep(free - each * length, sequence, filled)
            keep(free, sequence + filled, how_many - filled)
            rank += filled * each
    return runs


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place in that sequence, to a table with a
    ``length`` from 1 to ``size``. All other columns stay; repeated rows get a place each."""
    pieces = stored(pieces.drop("sequence_id", "offset"), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan: dict[int, list] = {length: [] for length in counts}
    for length, *run in plan_sequences(counts, size):
        plan[length].append(tuple(run))
    runs = pieces.sparkSession.createDataFrame(
        list(plan.items()), "length long, _runs array<struct<first: long, each: long, sequence: long, offset: long>>")
    spread = F.xxhash64(*[c for c, kind in pieces.dtypes if kind != "binary"])
    ranked = number_rows(pieces, ["length"], [F.pmod(spread, F.lit(256))], [spread], "_rank")
    # At most a few thousand runs, for any number of pieces.
    placed = ranked.join(F.broadcast(runs), "length").withColumn(
        "_run", F.element_at(F.filter("_runs", lambda r: r["first"] <= F.col("_rank")), -1))
    place = F.col("_rank") - F.col("_run.first")
    return placed.select(*pieces.columns, (F.col("_run.sequence") + F.floor(place / F.col("_run.each"))).alias("sequence_id"),
                         (F.col("_run.offset") + place % F.col("_run.each") * F.col("length")).alias("offset"))


def packed_sequences(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """The training sequences themselves: sequence_id, tokens, ids (little-endian unsigned
    32-bit numbers) and doc_ids, in the order of their pieces."""
    placed = place_pieces(token_pieces(docs, tokenizer_file, size, end), size)
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    together = F.aggregate("inside", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), inside.alias("inside")).select(
        "sequence_id", "tokens", together.alias("ids"), F.col("inside.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document goes in sequences of 1024 tokens. The
    tokenizer is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR unless given."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file)
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
