"""Operators on documents, against brute force and held-out labels, with nulls,
repeated rows, empty tables and clashing column names. All texts are made up."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelake.llm.decontamination import find_contamination
from tunelake.llm.language_id import identify_language, train_language_model
from tunelake.llm.license_scan import scan_licenses
from tunelake.llm.mixing import mix_copies
from tunelake.llm.ngram_join import ngram_components
from tunelake.llm.sharding import assign_shards, rendezvous_shard
from tunelake.llm.toxicity import score_toxicity, train_toxicity_model

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "sol", "fen") for b in ("n", "rak", "lo", "ti", "mesh", "x")]


def docs_of(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", {}).get(i, "en"), f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.mark.parametrize(("ngram", "threshold"), [(3, 0.9), (5, 0.8)])
def test_similarity_groups_equal_brute_force(spark, ngram, threshold):
    rng = random.Random(1)
    base = [sentence(rng, 60).split() for _ in range(4)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "x" * 50_000, sentence(rng, 20_000)]
    for k in range(120):  # near copies of few originals, some of them beyond the threshold
        words = list(base[k % 4])
        for _ in range(k % 5):
            words[rng.randrange(60)] = rng.choice(WORDS)
        texts.append("  ".join(words) if k % 2 else " ".join(words).upper())
    texts += texts[8:40] + [sentence(rng, 30) for _ in range(20)]

    def grams(t):
        words = (t or "").lower().split()
        return {tuple(words[i : i + ngram]) for i in range(max(len(words) - ngram + 1, min(len(words), 1)))}

    sets = [grams(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = docs_of(spark, texts).withColumn("key", F.lit(1)).withColumn("n", F.lit("x"))
    found = {r["id"]: (r["n"], r["component"]) for r in ngram_components(docs, ngram=ngram, threshold=threshold).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similarity_groups_of_repeated_and_null_ids(spark):
    rows = [(1, "a b c d e f", "en", "s", 1)] * 2 + [(None, "a b c d e f", None, None, None), (3, None, "en", "s", 0), (3, "z", "en", "s", 1)]
    found = collections.Counter((r["id"], r["component"]) for r in ngram_components(spark.createDataFrame(rows, DOCS)).collect())
    assert found == {(1, 1): 2, (None, 1): 1, (3, 3): 2}
    assert ngram_components(spark.createDataFrame([], DOCS)).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"aa": ["lorvak", "tistel", "groof"], "bb": ["ñoca", "perilla", "dosque"], "cc": ["über", "schlicht", "knapf"]}
    make = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice("aeiou") for _ in range(n))
    labelled = spark.createDataFrame([(make(x, 12), x) for x in words for _ in range(40)] + [(None, "aa"), ("text", None)], "text string, lang string")
    model = train_language_model(labelled)
    texts = [(make(x, 15), x) for x in words for _ in range(20)]
    tests = spark.createDataFrame(texts + [(None, "und"), ("", "und"), ("12 !?", "und"), (make("aa", 40_000), "aa")], "text string, want string")
    found = identify_language(tests.withColumn("score", F.lit("old")), model).collect()
    assert np.mean([r["lang_pred"] == r["want"] for r in found]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)
    assert all((r["lang_pred"] == "und") == (r["want"] == "und") for r in found)
    none = train_language_model(labelled.where("false"))
    assert {r["lang_pred"] for r in identify_language(tests, none).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)
    # "gromp" is a made-up insult that only the labels reveal, always with another ending.
    def text(toxic):
        words = [rng.choice(WORDS) for _ in range(40)]
        for _ in range(3 * toxic):
            words[rng.randrange(40)] = "gromp" + rng.choice(WORDS)
        return " ".join(words)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    frame = lambda part: spark.createDataFrame(part, "text string, toxic int")
    train = frame(rows[:400] + [(None, 1), ("ban", None)])
    model = train_toxicity_model(train, train)
    found = score_toxicity(frame(rows[400:] + [(None, 0), ("", 0), ("you are a pathetic idiot", 1)]), model).collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in found]) > 0.97
    empty = train_toxicity_model(train.where("false"), train.where("false"))
    assert [r["score"] >= 0.5 for r in score_toxicity(frame([("what an idiot", 1), ("hello", 0)]), empty).collect()] == [True, False]


def test_toxic_words_that_no_voter_knows_are_learned_from_texts_without_labels(spark):
    rng = random.Random(4)
    # "zorp" is made up. It stands beside known insults in texts without labels, and in no labelled text.
    def text(*extra):
        words = [rng.choice(WORDS) for _ in range(20)] + list(extra)
        rng.shuffle(words)
        return " ".join(words)

    labelled = [(text(*["idiot", "loser"] * (i % 2)), i % 2) for i in range(300)]
    unlabelled = [(text(*["idiot", "zorp", "loser"] * (i % 3 == 0)), None) for i in range(900)]
    frame = lambda rows: spark.createDataFrame(rows, "text string, toxic int")
    model = train_toxicity_model(frame(labelled + unlabelled), frame(labelled))
    plain = [text() for _ in range(50)]
    scores = {r["text"]: r["score"] for r in score_toxicity(frame([(t, 0) for t in plain + [f"{t} zorp" for t in plain]]).withColumn(
        "kept", F.col("text")), model).withColumnRenamed("kept", "text").collect()}
    assert all(scores[f"{t} zorp"] > scores[t] for t in plain)


def test_benchmark_questions_are_found_with_other_values(spark):
    question = "If Tom drives 30 km in 2 hours and then Tom rests, how far does the red car get before 30 km are left over"
    other = question.replace("30", "45").replace("Tom", "Ann").replace("2 hours", "3 hours")
    mixed = question.replace("30", "45", 1)  # the same value becomes two different ones
    texts = [f"some words before it. {question}", f"lead in. {other} and more", f"lead in. {mixed}", "nothing of the kind " * 9, None, "",
             question.upper(), f"{sentence(random.Random(4), 30_000)}. {question}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r["key"], r["item_id"]): r["kind"] for r in find_contamination(docs, benchmark).collect()}
    assert found[0, 7] == "exact" and found[1, 7] == "other values" and (7, 7) in found
    assert not {2, 3, 4, 5} & {k for k, _ in found}
    assert find_contamination(docs, benchmark.where("false")).count() == find_contamination(docs.where("false"), benchmark).count() == 0


def test_benchmark_names_at_sentence_starts_and_values_that_meet(spark):
    tom = "Tom has 3 apples. Tom buys 5 more. Tom eats 2 of them."
    pens = "How much does a shop in the old town take for a box if it sells 3 pens for 5 dollars and nothing else on that day"
    texts = ["Solve this. " + tom.replace("Tom", "Ann").replace("5", "7"), pens.replace("3", "4").replace("5", "4"), tom.upper(), f"He asks: {tom}"]
    benchmark = spark.createDataFrame([(1, tom), (2, pens)], "item_id long, text string")
    found = find_contamination(spark.createDataFrame(list(enumerate(texts)), "key long, text string"), benchmark).collect()
    kinds = {(r["key"], r["item_id"]): r["kind"] for r in found}
    assert kinds[0, 1] == kinds[1, 2] == "other values" and kinds[3, 1] == "exact"


def test_short_benchmark_items(spark):
    rng = random.Random(8)
    middle = sentence(rng, 15).split()
    changed = " ".join([*middle[:7], "other", *middle[8:]])
    items = ["why is the sky blue", " ".join(middle), "Add 3 km 4 km 5 km 6 km 7 km", "12 13", "", "..."]
    texts = ["Tell me why is the sky blue today", f"{sentence(rng, 9)} {changed} {sentence(rng, 9)}", "Now add 8 km 4 km 5 km 6 km 9 km", "why is the sea blue",
             "Drive 3 km 4 km 5 km 6 km", "12 13", "", "..."]
    frame = lambda rows, key: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    found = {(r["key"], r["item_id"]): r["kind"] for r in find_contamination(frame(texts, "key"), frame(items, "item_id")).collect()}
    assert found == {(0, 0): "exact", (1, 1): "exact", (2, 2): "other values"}


def test_mix_meets_targets_within_the_limit(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randrange(1, 60)), "en", ["a", "b", "c", None][min(i % 9, 3)], 0) for i in range(1500)]
    rows += [(5000, None, "en", "a", 0), (5001, "", "en", "d", 0), (5002, "w " * 300, "en", "a", 0)] + rows[:2]
    docs = spark.createDataFrame(rows, DOCS).withColumn("rank", F.lit(1))
    mix = mix_copies(docs, weights=(5, 2, 1)).collect()
    again = mix_copies(docs.repartition(7), weights=(5, 2, 1)).collect()
    assert collections.Counter(mix) == collections.Counter(again) and len(mix) == len(rows)
    taken, target, size = collections.Counter(), {}, {}
    for r in mix:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 0.03 * target[s] + 60 for s in target)
    free = [s for s in target if target[s] < 3 * size[s] - 1e-6]
    weight = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    assert len({round(target[s] / weight[s], 3) for s in free}) == 1
    assert mix_copies(docs.where("false")).count() == 0


def test_new_shards_take_only_their_own_rows(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(9).alias("slot"))
    rows = rows.union(spark.createDataFrame([(None, None, 9), (5, "t", 9), (5, "t", 9)], "doc_id long, text string, slot int"))
    found = assign_shards(rows, "doc_id", "text", [1.0] * 8).withColumn("grown", rendezvous_shard(F.col("doc_id"), [1.0] * 9)).collect()
    slots = collections.defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert r["grown"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(350 < len(s) < 650 for s in slots.values())
    heavy = rows.select(rendezvous_shard(F.col("doc_id"), [3.0, 1.0]).alias("s")).where("s = 0").count()
    assert 0.7 < heavy / len(found) < 0.8
    assert assign_shards(rows.where("false"), "doc_id", "text", [1.0]).count() == 0


def test_files_inherit_the_nearest_licence(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [("r/LICENSE", mit), ("r/a.txt", "no notice"), ("r/sub/COPYING", f"intro\n{apache}"), ("r/sub/deep/b.txt", None),
             ("r/sub/c.txt", f"code\n{mit}"), ("q/d.txt", "text"), ("q/d.txt", "text"), (None, mit), ("LICENSEE", ""), ("q/e.txt", "ask for a licence")]
    found = {r["path"]: (r["license"], r["origin"]) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "r/LICENSE": ("MIT", "own"), "r/a.txt": ("MIT", "inherited"), "r/sub/COPYING": ("Apache-2.0", "own"),
        "r/sub/deep/b.txt": ("Apache-2.0", "inherited"), "r/sub/c.txt": ("MIT", "own"), "q/d.txt": (None, None),
        "LICENSEE": (None, None), "q/e.txt": (None, None)}


def test_licences_within_long_lines_and_their_versions(spark):
    words = sentence(random.Random(9), 30)
    notices = {"MIT": f"{words} Released under the MIT License. {words}", "GPL-2.0": "GNU General Public License, version 2",
               "GPL-3.0": f"{words} under the GNU General Public License, version 3. {words}", "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
               "Apache-2.0": "Licensed under the Apache License, Version 2.0", None: "GNU General Public License, version 7"}
    files = spark.createDataFrame([(f"{k}/a.txt", text) for k, text in notices.items()], "path string, text string")
    assert {r["path"]: r["license"] for r in scan_licenses(files).collect()} == {f"{k}/a.txt": k for k in notices}
