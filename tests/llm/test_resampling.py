"""Importance resampling equals a plain loop over all texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from shopstar.llm.resampling import resample
from tests.llm.support import docs, prose, rows

ODD = [None, "", " .,! ", "One word's", "Ärger über ÀB zwei-drei", "x" * 200_000, "wort " * 50_000]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def brute_force(texts, target, percent=25, min_words=20):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000
    raw = Counter(bucket(f) for _, t in texts for f in features(t)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t)[1])

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (raw.total() + 10_000)
                                          / ((raw[b] + 1) * (wanted.total() + 10_000))))
    out, able = {}, []
    for doc_id, text in texts:
        n_words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        out[doc_id] = [doc_id, len(found), weight, score, None]
        if n_words >= min_words:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:len(able) * percent // 100], 1):
        out[doc_id][4] = rank
    return sorted((tuple(r) for r in out.values()), key=repr)


def test_equals_a_plain_loop(spark):
    texts = list(enumerate([*ODD, *(prose(i, 5 + i % 60) for i in range(200)), prose(3), prose(3)]))
    target = [prose(3), prose(7, 200), None, ""]
    found = resample(docs(spark, texts), docs(spark, target))
    assert rows(found, "doc_id", "n_features", "weight", "score", "rank") == brute_force(texts, target)


def test_documents_like_the_target_are_drawn(spark):
    texts = [(i, prose(i, 80) if i % 4 == 0 else " ".join(f"w{i}x{j}" for j in range(80)))
             for i in range(400)]
    found = resample(docs(spark, texts), docs(spark, [prose(1000 + i, 80) for i in range(300)]))
    drawn = [r["doc_id"] for r in found.where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(i % 4 == 0 for i in drawn) > 60  # by chance 25


def test_empty_tables(spark):
    some = docs(spark, [prose(i) for i in range(8)])
    assert resample(some.limit(0), some).count() == 0
    assert resample(some, some.limit(0)).where("rank is not null").count() == 2
