"""The conversation tree equals one built turn by turn. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from shopstar.llm.prefixes import as_sequences, conversation_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def plain_tree(sequences):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in sequences:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    out = []
    for node, own in members.items():
        tree = list(below(node))
        ends = sorted(c for c, turns in sequences if turns == node)
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
            sum(not children[n] for n in tree),
            sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in tree if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def check(spark, sequences):
    table = spark.createDataFrame([(c, list(t)) for c, t in sequences], SCHEMA)
    assert sorted((tuple(r) for r in conversation_tree(table).collect()), key=repr) == plain_tree(sequences)


def test_equals_a_tree_built_turn_by_turn(spark):
    chance = random.Random(5)
    turns = [("user", ""), ("user", "a b"), ("", "a b"), ("assistant", "c\td  e"), ("assistant", "x" * 9)]
    ids = [*range(0, 60), *range(200_000, 200_300, 7), -3, -70_000, 10 ** 12]
    check(spark, [(c, tuple(chance.choice(turns) for _ in range(chance.randint(0, 5)))) for c in ids])


def test_copies_long_and_turnless_conversations(spark):
    long = tuple(("user", f"turn {i}") for i in range(1000))
    check(spark, [*((i, (("user", "same start"), ("assistant", "same answer"))) for i in range(500)),
                  (900, long[:3]), (901, long[:3]), (902, long[:500]), (903, long[:700]), (904, ())])
    check(spark, [(5, ()), (3, ())])


def test_rows_become_sequences(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "assistant", "z"), (2, 0, "user", "x"),
            (2, 0, "user", "x"), (None, 1, "user", "lost")]
    found = as_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()} == {
        1: [("", ""), ("assistant", "z"), ("user", "b")], 2: [("user", "x"), ("user", "x")]}


def test_no_conversations_give_no_tree(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
