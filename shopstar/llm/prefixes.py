"""Prefix tree of conversations: how much of their turns many of them share from the start.

1. Whole conversations collapse: identical ones become one weighted sequence, with the list of those
   that end there. Turns are told apart by 128 hash bits, so texts are shuffled only by their digests.
2. Every prefix of a sequence is a node of the tree, named by the exclusive or of its turns' hashes,
   each hashed with its place.
3. Sequences that are a proper prefix of others are dropped by an anti-join; the rest are the leaves.
4. Weighted prefixes are summed by node. A node is counted once in the sums over subtrees because it
   belongs to one sequence alone, that of its smallest member; from some depth on, a sequence owns all
   of its nodes.

So no step follows the tree level by level, and a common first turn is summed before it is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.llm.text import stored

_WORD = r"[^\x20\x09-\x0D]+"
_NODE = ["depth", "a", "b"]
_TURNS = "array<struct<role:string,text:string>>"


def as_sequences(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: conv_id and its turns (role, text) in order.

    Turns are ordered by turn, role and text, nulls first; null roles and texts are empty. Rows without
    a conv_id take no part.
    """
    turns = F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"))))
    return (conversations.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).alias("conv_id"))
            .agg(F.transform(turns, lambda t: F.struct(t["role"], t["text"])).cast(_TURNS).alias("turns")))


def _digests(sequences: DataFrame) -> DataFrame:
    """conv_id, its turns as hashes and word counts, and the node it ends at (depth, a, b)."""
    steps = F.transform("turns", lambda turn, i: F.struct(
        F.xxhash64(F.lit(1), i, turn["role"], turn["text"]).alias("a"),
        F.xxhash64(F.lit(2), i, turn["role"], turn["text"]).alias("b"),
        F.regexp_count(turn["text"], F.lit(_WORD)).alias("words")))

    def joined(part: str) -> F.Column:
        return F.aggregate("steps", F.lit(0).cast("long"), lambda x, s: x.bitwiseXOR(s[part])).alias(part)

    return (sequences.where("conv_id is not null").select(F.col("conv_id").cast("long"), steps.alias("steps"))
            .select("conv_id", "steps", F.size("steps").alias("depth"), joined("a"), joined("b")))


def _end_digests(found: DataFrame, chunk_ids: int = 1 << 16) -> DataFrame:
    """Per node with ends: SHA-256 of the ids that end there, ascending and joined by commas.

    The ids are first joined in ranges of ``chunk_ids``, then hashed range after range, so no list of
    ids is ever held whole.
    """
    chunks = found.groupBy(*_NODE, F.floor(F.col("conv_id") / chunk_ids).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def row(nodes: list, digests: list) -> pa.RecordBatch:
            columns = list(zip(*nodes)) or [()] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int64()), pa.array(digests, pa.string())],
                names=[*_NODE, "ends_sha256"])

        for batch in batches:
            nodes, digests = [], []
            for *own, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if own == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = own, hashlib.sha256(ids.encode())
            yield row(nodes, digests)
        if node:
            yield row([node], [digest.hexdigest()])

    return (chunks.repartition(*_NODE).sortWithinPartitions(*_NODE, "chunk").select(*_NODE, "ids")
            .mapInArrow(run, "depth int, a long, b long, ends_sha256 string"))


def _prefixes(whole: DataFrame) -> DataFrame:
    """A row for each prefix of each sequence, the empty one included, named by node and parent.

    Adds ``last_words`` (of the prefix's last turn) and ``tail_words`` (of that and all later turns) and,
    counting only turns deeper than ``owned_from``, ``own_words``. Keeps the columns of ``whole``.
    """
    root = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"),
                            F.lit(0).alias("words")))
    turns = whole.withColumnsRenamed({"depth": "end", "a": "end_a", "b": "end_b"}).select(
        "*", F.posexplode(F.concat(root, "steps")).alias("depth", "step")).drop("steps")
    sequence = Window.partitionBy("end", "end_a", "end_b")
    so_far = sequence.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    onward = sequence.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    words = F.col("step.words").cast("long")
    return turns.select(
        "*", F.bit_xor("step.a").over(so_far).alias("a"), F.bit_xor("step.b").over(so_far).alias("b"),
        F.sum(words).over(onward).alias("tail_words"),
        F.sum(F.when(F.col("depth") >= F.col("owned_from"), words).otherwise(0)).over(onward)
        .alias("own_words")
    ).withColumns({"parent_a": F.col("a").bitwiseXOR(F.col("step.a")), "parent_b": F.col("b").bitwiseXOR(F.col("step.b"))})


def conversation_tree(sequences: DataFrame) -> DataFrame:
    """The prefix tree of ``sequences`` (conv_id, turns: array of role and text), a row for each node.

    A node is a distinct sequence of first turns; the root has none. Its members are the conversations
    that start with it. Returns conv_id (the smallest member), depth, parent_conv_id (the parent's, null
    for the root), n_convs, n_children, n_leaves (in the subtree, the node itself included), saved_tokens
    (words that needn't be repeated if each node of the subtree is written once) and ends_sha256 (of the
    ids of members without further turns, ascending and joined by commas). Conversations with empty turns
    end at the root; repeated ids count one by one; null ids take no part; no rows give no tree.
    """
    found = stored(_digests(sequences), "turn-digests")
    whole = stored(found.groupBy("steps", *_NODE).agg(
        F.count("*").alias("weight"), F.min("conv_id").alias("first")), "sequences")

    # from which depth on a sequence has the smallest member of its nodes
    owner = F.struct("first", "end", "end_a", "end_b")
    plain = _prefixes(whole.withColumn("owned_from", F.lit(0)))
    nodes = plain.groupBy(*_NODE).agg(F.min(owner).alias("owner"))
    owned = nodes.groupBy(F.col("owner.end").alias("depth"), F.col("owner.end_a").alias("a"),
                          F.col("owner.end_b").alias("b")).agg(F.min("depth").alias("owned_from"))
    inner = plain.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")
    ).distinct()
    leaves = whole.select(*_NODE).join(inner, _NODE, "left_anti").withColumn("leaf", F.lit(1))
    marked = stored(whole.join(owned, _NODE, "left").join(leaves, _NODE, "left")
                    .join(_end_digests(found), _NODE, "left"), "sequences-marked")

    tree = stored(_prefixes(marked).groupBy(*_NODE).agg(
        F.min("first").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("tail_words") - F.col("own_words")).alias("saved_tokens"),
        F.max(F.when(F.col("depth") == F.col("end"), F.col("ends_sha256"))).alias("ends_sha256"),
        F.any_value("parent_a").alias("parent_a"), F.any_value("parent_b").alias("parent_b")),
        "conversation-tree")
    parents = tree.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")
    ).agg(F.count("*").alias("n_children"))
    above = stored(tree.select(*_NODE, "conv_id").join(parents, _NODE), "conversation-parents")
    named = above.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"),
                         F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (tree.join(named, ["depth", "parent_a", "parent_b"], "left")
            .join(above.select(*_NODE, "n_children"), _NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
