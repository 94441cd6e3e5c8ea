"""Near-copy components against a comparison of all pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from pyspark.sql import functions as F

from shopstar.llm import ngrams
from shopstar.llm.components import connected_components
from shopstar.llm.ngrams import drop_near_duplicates, ngram_components
from shopstar.llm.trie import LinkTrie
from tests.llm.support import docs, prose, rows


def shingles(text):
    words = (text or "").lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def all_pairs(texts):
    """(id, set size, component) by comparing every text with every other."""
    sets, up = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            old, new = max(up[a], up[b]), min(up[a], up[b])
            up = [new if u == old else u for u in up]
    return sorted(((i, len(s), u) for i, (s, u) in enumerate(zip(sets, up))), key=repr)


def edited(text, *places):
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def texts():
    base, long = prose(1), prose(2, 3000)
    chain = [" ".join(prose(3, 120).split()[i:i + 90]) for i in range(0, 30, 3)]
    return [base, base.upper(), edited(base, 5), edited(base, 59), edited(base, 5, 40, 59), None, "",
            " \n\t", "one two", "One  two", "two one", "a b c d e", long, edited(long, 7, 800, 2500),
            *chain, *[prose(s) for s in range(10, 20)]]


@pytest.mark.parametrize("block", [200, 3])
def test_components_equal_all_pairs(spark, block):
    found = ngram_components(docs(spark, texts()), block_sets=block)
    assert rows(found, "doc_id", "n_shingles", "component_id") == all_pairs(texts())


def test_large_groups_of_near_copies_in_blocks(spark):
    base, other = prose(4, 80), prose(5, 80)
    # each copy is edited elsewhere; the last ones lie near the limit of similarity
    made = [edited(base, i % 80) for i in range(60)] + [edited(base, i, i + 30) for i in range(20)]
    made += [edited(base, 10 + i, 30 + i, 50 + i, 70) for i in range(9)] + [other, edited(other, 3)]
    found = ngram_components(docs(spark, made), block_sets=8)
    assert rows(found, "doc_id", "n_shingles", "component_id") == all_pairs(made)


def test_pages_of_one_template_cost_in_proportion(spark, monkeypatch):
    shipped, links = [], ngrams._links
    monkeypatch.setattr(ngrams, "_links", lambda groups, *rest: shipped.append(groups.count()) or links(groups, *rest))

    def pages(n):
        """They share 85 per cent of their n-grams, a similarity of 0.74; the last two are near copies."""
        made = [f"{prose(6, 342)} {prose(100 + i, 60)}" for i in range(n)]
        return [*made, edited(made[0], 390)]

    costs = []
    for n in (150, 300):
        shipped.clear()
        found = ngram_components(docs(spark, pages(n)), block_sets=20)
        assert [r[0] for r in rows(found.where("component_id <> doc_id"), "doc_id")] == [n]
        costs.append(sum(shipped))
    assert costs[1] <= 2.2 * costs[0] + 10


def test_bytes_of_a_batch_do_not_grow_with_its_ranges(spark):
    source = docs(spark, [prose(i, 12) for i in range(2000)]).select("doc_id", F.col("text").cast("binary"))
    few, many = (ngrams._hash_batches(source, 5, ranges).where("range >= 0").agg(
        F.sum(F.length("docs") + F.length("grams"))).first()[0] for ranges in (64, 4096))
    assert few == many


def test_repeated_and_missing_ids_and_empty_tables(spark):
    base = prose(1)
    found = ngram_components(docs(spark, [(3, base), (3, base), (None, base), (7, prose(2))]))
    assert rows(found, "doc_id", "component_id") == [(3, 3), (3, 3), (7, 7), (None, 3)]
    assert ngram_components(docs(spark, [(1, None)])).count() == 1
    assert ngram_components(docs(spark, []).where("doc_id > 0")).count() == 0


def test_dropping_keeps_one_of_each_group_with_all_columns(spark):
    source = docs(spark, [(4, prose(1)), (2, prose(1)), (9, prose(2)), (None, prose(1))])
    kept = drop_near_duplicates(source)
    assert kept.columns == source.columns
    assert rows(kept, "doc_id") == [(2,), (9,)]


def test_dropping_keeps_one_row_where_ids_repeat_or_are_missing(spark):
    base = prose(1)
    twice = [(3, base), (5, prose(2)), (None, prose(3)), (None, edited(prose(3), 5)), (8, None), (8, "")]
    kept = drop_near_duplicates(docs(spark, [*twice, *twice, (None, base), (3, edited(base, 59))]))
    assert rows(kept, "doc_id") == [(3,), (5,), *[(8,)] * 4, (None,)]
    assert drop_near_duplicates(docs(spark, []).where("doc_id > 0")).count() == 0


def test_components_of_chains_loops_and_repeats(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70), (60, 55), (None, 1)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert rows(found, "node", "root") == sorted(
        [(i, 0) for i in range(41)] + [(50, 50), (55, 50), (60, 50), (70, 70)], key=repr)


def test_trie_links_what_all_pairs_link():
    chance = np.random.default_rng(1)
    sets = [np.arange(100)[chance.random(100) < 0.9] for _ in range(60)]
    trie = LinkTrie(100, 85)
    for s in sets:
        trie.add(s, len(s))
    up = list(range(60))
    for a, b in itertools.combinations(range(60), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            old, new = max(up[a], up[b]), min(up[a], up[b])
            up = [new if u == old else u for u in up]
    assert [trie.find(i) for i in range(60)] == up
