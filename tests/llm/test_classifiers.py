"""The quality and toxicity classifiers on texts made for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from shopstar.llm.quality import estimate_accuracies, score_quality
from shopstar.llm.toxicity import labelled_texts, score_toxicity, toxicity_scores
from tests.llm.support import docs, prose, rows


def test_accuracies_are_found_without_labels():
    chance = np.random.default_rng(1)
    truth = chance.random(20_000) < 0.8
    votes = np.stack([np.where(chance.random(20_000) < a, truth, ~truth) for a in (.95, .9, .7)], 1)
    votes = np.where(chance.random(votes.shape) < 0.2, -1, votes.astype(int))
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    rates, _ = estimate_accuracies(patterns, counts.astype(float), rounds=200)
    right = rates[1, :, 2] / (rates[1, :, 1] + rates[1, :, 2])
    assert np.allclose(right, [.95, .9, .7], atol=0.04)


def test_quality_parts_prose_from_junk(spark):
    good = [prose(i, 80).capitalize() + "." for i in range(300)]
    junk = [" | ".join(prose(i, 60).split()) for i in range(25)]
    junk += [prose(i, 60).upper() + "!!" for i in range(25)] + [f"{prose(i, 3)} " * 40 for i in range(10)]
    source = docs(spark, [*good, *junk, None, "", good[0]])
    scored = {i: s for i, s in rows(score_quality(source), "doc.doc_id", "score")}
    assert sum(scored[i] >= 0.5 for i in range(300)) >= 298
    assert sum(scored[i] < 0.5 for i in range(300, 360)) >= 57
    assert scored[362] == scored[0] and 0 <= scored[360] == scored[361] <= 1
    assert rows(score_quality(source), "doc.*") == rows(source, "*")
    assert score_quality(source.where("doc_id < 0")).count() == 0


def test_clean_texts_in_other_scripts_are_kept(spark):
    # made-up words: Latin ones in Cyrillic letters, and random Chinese characters without spaces
    cyrillic = str.maketrans("abdefghijklmnorstuvz", "абдефгхийклмнорстувз")
    chance = random.Random(1)
    other = [prose(i, 80).translate(cyrillic).capitalize() + "." for i in range(50)]
    other += ["。".join("".join(chr(chance.randrange(0x4E00, 0x9000)) for _ in range(20))
                       for _ in range(10)) for _ in range(50)]
    latin = [prose(i, 80).capitalize() + "." for i in range(100, 240)]
    junk = [" | ".join(prose(i, 60).split()) for i in range(30)]
    junk += [prose(i, 60).upper() + "!!" for i in range(30)]
    scored = dict(rows(score_quality(docs(spark, [*other, *latin, *junk])), "doc.doc_id", "score"))
    assert sum(scored[i] >= 0.5 for i in range(100)) >= 98
    assert sum(scored[i] < 0.5 for i in range(240, 300)) >= 57


def test_copies_do_not_cost_good_texts(spark):
    good = [prose(i, 80).capitalize() + "." for i in range(300)]
    junk = [" | ".join(prose(i, 60).split()) for i in range(30)] + [prose(i, 60).upper() + "!!" for i in range(30)]
    for copied in (prose(999, 80).capitalize() + ".", "BUY NOW!! " * 9):
        copies = spark.range(1000, 61_000).select(
            F.col("id").alias("doc_id"), F.lit(copied).alias("text"), F.lit("en").alias("lang"),
            F.lit(0.5).alias("score"))
        found = score_quality(docs(spark, [*good, *junk]).union(copies)).where("doc.doc_id < 1000")
        scored = dict(rows(found, "doc.doc_id", "score"))
        assert sum(scored[i] >= 0.5 for i in range(300)) >= 298
        assert sum(scored[i] < 0.5 for i in range(300, 360)) >= 57


def toxic_texts(n, seed):
    """Prose, every fourth text with three insults, invented here: they mean nothing."""
    chance, out = random.Random(seed), []
    for i in range(n):
        words = prose(seed * n + i, chance.randrange(20, 200)).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(chance.randrange(len(words)), chance.choice(["zonkwit", "blurfac", "grumpo"]))
        out.append((" ".join(words), int(i % 4 == 0)))
    return out


def test_toxicity_is_learned_and_found_anywhere_in_a_text(spark):
    labelled = spark.createDataFrame([*toxic_texts(400, 1), (None, 0), ("x", None)],
                                     "text string, toxic int")
    fresh = toxic_texts(100, 2)
    late = prose(9, 20_000) + " zonkwit blurfac grumpo zonkwit"
    source = docs(spark, [*(t for t, _ in fresh), late, None, ""])
    scored = dict(rows(score_toxicity(source, labelled), "doc.doc_id", F.col("score")))
    right = sum((scored[i] >= 0.5) == bool(toxic) for i, (_, toxic) in enumerate(fresh))
    assert right >= 97
    assert scored[100] >= 0.5 > scored[101] == scored[102] >= 0
    none = score_toxicity(source, labelled.where("toxic > 1"))
    assert rows(none.select("score").distinct(), "score") == [(0.0,)]
    assert score_toxicity(source.where("doc_id < 0"), labelled).count() == 0


def test_copies_do_not_crowd_out_the_training_sample(spark):
    copy = next(t for t in (prose(i) for i in range(1000, 1200)) if spark.range(1).select(
        F.pmod(F.xxhash64(F.lit(t)), F.lit(1 << 30))).first()[0] < 1 << 26)
    labelled = spark.createDataFrame([(copy, 0)] * 5000 + toxic_texts(400, 1), "text string, toxic int")
    fresh = toxic_texts(100, 2)
    found = score_toxicity(docs(spark, [t for t, _ in fresh]), labelled, sample_rows=400)
    scored = dict(rows(found, "doc.doc_id", F.col("score")))
    assert sum((scored[i] >= 0.5) == bool(toxic) for i, (_, toxic) in enumerate(fresh)) >= 95


def test_labelled_texts_are_found_by_id(spark):
    source = docs(spark, [(1, "a"), (2, "a"), (3, None), (4, "b"), (4, "c"), (5, "d"), (None, "e"), (6, "x")])
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 1), (5, None), (None, 1), (6, 0), (7, 1)],
                                   "doc_id long, toxic int")
    assert rows(labelled_texts(source, labels), "text", "toxic") == sorted(
        [("a", 1), ("", 0), ("b", 1), ("c", 1), ("x", 0)], key=repr)
    many = docs(spark, [f"text {i % 3000}" for i in range(6000)])
    labels = many.selectExpr("doc_id", "1 as toxic")
    assert 200 < labelled_texts(many, labels, sample_rows=300).count() < 400


def test_held_out_labels_teach_nothing(spark, tmp_path):
    texts = toxic_texts(300, 3)
    docs(spark, [t for t, _ in texts]).write.parquet(f"{tmp_path}/documents.parquet")
    held = {i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0}
    found = []
    for flipped in (False, True):
        labels = [(i, 1 - toxic if flipped and i in held else toxic) for i, (_, toxic) in enumerate(texts)]
        spark.createDataFrame(labels, "doc_id long, toxic int").write.mode("overwrite").parquet(
            f"{tmp_path}/labels.parquet")
        found.append(rows(toxicity_scores(spark, str(tmp_path)), "doc_id", "held_out", "score", "predicted"))
    assert found[0] == found[1]
    assert {i for i, is_held, *_ in found[0] if is_held} == held
    right = sum(predicted == texts[i][1] for i, is_held, _, predicted in found[0] if is_held)
    assert right >= 0.9 * len(held)
