"""Benchmark overlap against a search for every window."""

from __future__ import annotations

import re

from shopstar.llm.decontaminate import SuffixAutomaton, decontaminate, find_items, hit_words
from tests.llm.support import docs, prose, rows


def words(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+",
                      (text or "").translate({c: c + 32 for c in range(65, 91)}))


def searched(text, items, window=13):
    """(words, hit words, ids of items found) by trying every window at every place."""
    found, hit, own = set(), set(), words(text)
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == item[i:i + size]:
                    found.add(name)
                    hit.update(range(at, at + size))
    return len(own), len(hit), sorted(str(f) for f in found if f is not None)


def cases():
    item, other = prose(1, 30), prose(2, 20)
    items = [(10, item), (9, other), (11, "Short item here"), (12, "item here"), (13, None), (14, ""),
             (15, " ".join(item.split()[8:28])), (9, "another text of the same item"), (None, "lone")]
    part = item.split()
    texts = [item, f"{prose(3)} {' '.join(part[5:18])} {prose(4)}", " ".join(part[:12]), None, "",
             f"x {other.upper()}! {', '.join(part)}", "a SHORT,item-here b item here", "lone wolf",
             " ".join(part[:13] + part[14:]), " ".join(part[3:20] + part[1:19]), prose(5, 2000)]
    return items, texts


def test_spans_and_items_equal_a_full_search(spark):
    items, texts = cases()
    table = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(((i, *searched(t, items)) for i, t in enumerate(texts)), key=repr)
    for block in (16_000_000, 150):  # one block of items, and several
        found = find_items(docs(spark, texts), table, block_chars=block)
        assert rows(found, "doc.doc_id", "n_words", hit_words(), "items") == want


def test_contaminated_documents_are_dropped_or_cut(spark):
    item = prose(1, 20)
    source = docs(spark, [f"Before. {item}, after", f"{prose(3, 500)} {item}", prose(4), None])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert rows(decontaminate(source, items), "doc_id") == [(1,), (2,), (3,)]
    cut = decontaminate(source, items, cut=True)
    assert cut.columns == source.columns
    assert rows(cut, "doc_id", "text")[0] == (0, "Before. , after")
    assert rows(cut.where("doc_id > 0"), "*") == rows(source.where("doc_id > 0"), "*")


def test_no_items_or_no_documents(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate(docs(spark, [prose(1), None]), items).count() == 2
    assert decontaminate(docs(spark, []), items).count() == 0


def test_automaton_knows_runs_of_repeated_words():
    automaton = SuffixAutomaton([("a", [b"x"] * 5), ("b", [b"x", b"x", b"y"])], 3)
    assert automaton.scan([b"x"] * 4) == ([(0, 4)], {"a"})
    assert automaton.scan([b"z", b"x", b"x", b"x", b"y"]) == ([(1, 5)], {"a", "b"})
