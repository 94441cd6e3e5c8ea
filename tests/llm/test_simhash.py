"""Fingerprints and their components equal a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from shopstar.llm import simhash
from tests.llm.support import docs, prose, rows


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(ids, prints, distance=4):
    """component per id, by repeated comparison of everything."""
    component = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            least = min(component[j] for j, b in zip(ids, prints) if (a ^ b).bit_count() <= distance)
            changed |= least < component[i]
            component[i] = min(component[i], least)
    return component


def test_documents_equal_all_pairs(spark):
    chance = random.Random(2)
    texts = [None, "", "one", "One", "two words", "a b c", "a b c d", prose(1, 30_000), " \t\n"]
    for i in range(40):
        words = prose(i, 120).split()
        texts += [" ".join(words), " ".join(words).upper()]
        for _ in range(2):
            words[chance.randrange(120)] = "changed"
            texts.append("  ".join(words))
    ids = [(7 * i) % 997 for i in range(len(texts))]
    prints = [plain_fingerprint(t) for t in texts]
    component = all_pairs(ids, prints)
    got = rows(simhash.simhash_components(docs(spark, list(zip(ids, texts)))),
               "doc_id", "fingerprint", "component_id")
    assert got == sorted(((i, f"{p:016x}", component[i]) for i, p in zip(ids, prints)), key=repr)
    assert len(set(component.values())) < len(set(prints))  # some near copies were linked


def near(chance, bits, flips):
    for bit in chance.sample(range(64), flips):
        bits ^= 1 << bit
    return bits


def test_chains_and_crowded_buckets_equal_all_pairs(spark):
    chance = random.Random(3)
    centre = chance.getrandbits(64)
    prints = {near(chance, centre, chance.randint(0, 7)) for _ in range(500)}
    for _ in range(60):  # chains of links of 3 to 5 bits
        at = chance.getrandbits(64)
        for _ in range(5):
            prints.add(at)
            at = near(chance, at, chance.randint(3, 5))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = {r["node"]: r["root"] for r in simhash.linked_fingerprints(
        spark.createDataFrame([(s,) for s in signed], "fingerprint long")).collect()}
    component = all_pairs(signed, prints)
    groups = {}
    for s in signed:
        groups.setdefault(component[s], set()).add(found.get(s, s))
    assert all(len(roots) == 1 for roots in groups.values())
    assert len({r for roots in groups.values() for r in roots}) == len(groups)


def test_more_fingerprints_have_longer_bucket_names():
    for rows_ in (10, 10 ** 7, 10 ** 9, 10 ** 12):
        masks = simhash._bucket_masks(rows_, 4)
        assert rows_ <= 64 << min(m.bit_count() for m in masks)
        for _ in range(50):  # any four bits leave one bucket that two fingerprints share
            changed = near(random.Random(rows_), 0, 4)
            assert any(not changed & m for m in masks)


def test_empty_table_and_lone_rows(spark):
    assert simhash.simhash_components(docs(spark, []).limit(0)).count() == 0
    assert rows(simhash.simhash_components(docs(spark, [(None, "a b"), (4, "A b"), (2, "other")])),
                "doc_id", "component_id") == [(2, 2), (4, 4), (None, 4)]
