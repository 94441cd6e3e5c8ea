"""N-gram Jaccard join: documents whose sets of word n-grams are nearly equal, found exactly.

1. Each text becomes its set of hashed n-grams. Sets are counted in compact batches: one row holds a
   batch's n-grams of one hash range, so counting an n-gram costs a few bytes a document.
2. The global order puts rare n-grams first. Two sets of the wanted similarity share one that is among
   the first of each (its prefix), and for the smaller set even among its very first (its core: at a
   similarity of 0.8, a ninth of the set). Documents whose prefix occurs nowhere else are done.
3. Equal sets become one. The others meet in groups: all sets that have an n-gram in their prefix, one
   of them in its core, know the smallest of them, the centre, and each set is sent once to each of its
   centres. Pages that share a template but less than the similarity have no such n-gram.
4. A group is joined in a prefix tree (``trie.LinkTrie``), which stops where sets are linked already.
   Large groups are split into blocks: every block alone, then with the first block, then with the
   sets still apart from the group's largest component, unless neither set has the n-gram in its core. So a huge group of near copies costs about as
   much as its size, and no link between different texts is lost.
5. Links are merged into components on the cluster.

N-grams are told apart by at least 40 hash bits inside a group, whole sets by 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.components import connected_components
from shopstar.llm.text import LOWER, slices, stored, utf8
from shopstar.llm.words import hashed_words, mixed
from shopstar.llm.trie import LinkTrie

_U = np.uint64

HASHED = "batch long, range int, docs binary, grams binary, counts binary"
SETS = "doc_id long, size long, node long, rare int, core int, grams array<long>"


def hashed_ngrams(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Each text's sorted distinct n-gram hashes; of fewer than ``n`` words, their sequence's."""
    words, upto, _ = hashed_words(texts, LOWER)
    grams = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for i in range(n):
        grams = mixed(grams + words[i:len(words) - n + 1 + i])
    out, start = [], 0
    for stop in upto.tolist():
        if stop - start >= n:
            out.append(np.unique(grams[start:stop - n + 1]))
        else:
            few = np.full(min(stop - start, 1), stop - start, np.uint64)
            for i in range(start, stop):
                few = mixed(few + words[i])
            out.append(few)
        start = stop
    return out


def _fingerprint(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little",
                          signed=True)


def _steps(owner: np.ndarray) -> bytes:
    """Each n-gram's document number in its batch as the step from the one before, mostly 0."""
    return np.diff(owner, prepend=0).astype("<u2").tobytes()


def _owners(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, "<u2"), dtype=np.int64)


def _hash_batches(docs: DataFrame, n: int, ranges: int, batch_docs: int = 8192,
                  batch_grams: int = 4_000_000) -> DataFrame:
    """Per batch: a header row (range -1: ids, sizes, fingerprints) and a row for each hash range.

    A range's row holds its n-grams' document numbers and low bits, so its size doesn't depend on the
    number of ranges. A batch is named by its content, so parts of different batches can't be taken for one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        number = TaskContext.get().partitionId() << 32  # names equal batches apart
        ids, sets, held = [], [], 0

        def rows() -> pa.RecordBatch:
            sizes = np.array([len(s) for s in sets], np.int64)
            grams = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            place = ((grams >> _U(32)) * _U(ranges)) >> _U(32)
            order = np.argsort(place.astype(np.uint16 if ranges < 65536 else np.int64),
                               kind="stable")
            cuts = np.searchsorted(place[order], np.arange(ranges + 1, dtype=np.uint64))
            owner, low = owner[order], grams[order].astype("<u4")
            known = np.array([i is not None for i in ids])
            head = np.stack([np.array([i or 0 for i in ids], np.int64), known, sizes,
                             np.array([_fingerprint(s) for s in sets], np.int64)])
            used = [r for r in range(ranges) if cuts[r] < cuts[r + 1]]
            name = _fingerprint(np.append(head.ravel(), number))
            return pa.RecordBatch.from_arrays([
                pa.array([name] * (len(used) + 1), pa.int64()),
                pa.array([-1, *used], pa.int32()),
                pa.array([head.tobytes(), *(_steps(owner[cuts[r]:cuts[r + 1]]) for r in used)],
                         pa.binary()),
                pa.array([b"", *(low[cuts[r]:cuts[r + 1]].tobytes() for r in used)], pa.binary()),
                pa.nulls(len(used) + 1, pa.binary()),
            ], names=["batch", "range", "docs", "grams", "counts"])

        for batch in slices(batches, 128):
            found = hashed_ngrams(batch.column(1).to_pylist(), n)
            ids += batch.column(0).to_pylist()
            sets += found
            held += sum(map(len, found))
            if len(sets) + 128 > batch_docs or held > batch_grams:
                yield rows()
                number, ids, sets, held = number + 1, [], [], 0
        if sets:
            yield rows()

    return docs.mapInArrow(run, HASHED)


def _shared_grams(frame: pd.DataFrame) -> pd.DataFrame:
    """One hash range of all batches: the n-grams found in several documents.

    ``counts`` becomes the number of documents on a logarithmic scale, enough to order n-grams by it.
    Headers pass through.
    """
    if frame["range"].iloc[0] < 0:
        return frame
    sizes = frame["grams"].map(len).to_numpy() // 4
    grams = np.frombuffer(b"".join(frame["grams"]), "<u4")
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    scale = np.minimum(8 * np.log2(counts), 255).astype(np.uint8)[which]
    rows, start = [], 0
    for batch, place, docs, size in zip(frame["batch"], frame["range"], frame["docs"], sizes):
        own = scale[start:start + size]
        keep = own > 0
        if keep.any():
            rows.append((batch, place, _steps(_owners(docs)[keep]),
                         grams[start:start + size][keep].tobytes(), own[keep].tobytes()))
        start += size
    return pd.DataFrame(rows, columns=frame.columns)


def _candidate_sets(percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        """One batch: every document, with its shared n-grams if some are in its prefix."""
        head, rest = frame[frame["range"] == -1], frame[frame["range"] >= 0]
        if len(head) != 1:
            raise RuntimeError("documents came in another order when they were read again; "
                               "write them to files first")
        ids, known, sizes, nodes = np.frombuffer(head["docs"].iloc[0], np.int64).reshape(4, -1)
        grams = np.frombuffer(b"".join(rest["grams"]), "<u4")
        places = np.repeat(rest["range"].to_numpy(np.int64), rest["grams"].map(len) // 4)
        grams = (places << 32) + grams
        docs = np.concatenate([_owners(d) for d in rest["docs"]] or [np.empty(0, np.int64)])
        order = np.lexsort((grams, np.frombuffer(b"".join(rest["counts"]), np.uint8), docs))
        cuts = np.searchsorted(docs[order], np.arange(len(sizes) + 1))
        nowhere = sizes - np.diff(cuts)  # n-grams found in no other document come first
        rare = sizes - -(-percent * sizes // 100) + 1 - nowhere
        core = sizes - -(-2 * percent * sizes // (100 + percent)) + 1 - nowhere
        return pd.DataFrame({
            "doc_id": pd.arrays.IntegerArray(ids.copy(), known == 0),
            "size": sizes, "node": nodes, "rare": rare, "core": core,
            "grams": [grams[order[cuts[i]:cuts[i + 1]]] if rare[i] > 0 and cuts[i] < cuts[i + 1]
                      else None for i in range(len(ids))]})
    return run


def _join_group(percent: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        """Links between the sets of one group, enough to connect what is connected."""
        frame = frame.drop_duplicates("node").sort_values(["size", "node"])
        grams = np.concatenate(frame["grams"].to_list())
        # frequent n-grams first: similar sets then share the upper part of the tree
        _, first, ids, counts = np.unique(grams, return_index=True, return_inverse=True,
                                          return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.lexsort((first, -counts))] = np.arange(len(counts))
        ids = rank[ids]
        trie, nodes, at = LinkTrie(len(counts), percent), frame["node"].to_numpy(), 0
        for size, own in zip(frame["size"], frame["grams"]):
            trie.add(np.sort(ids[at:at + len(own)]), size)
            at += len(own)
        links = [(nodes[i], nodes[trie.find(i)]) for i in range(len(nodes)) if trie.find(i) != i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _links(groups: DataFrame, keys: list[str], percent: int) -> DataFrame:
    return groups.groupBy(*keys).applyInPandas(_join_group(percent), "a long, b long")


def ngram_components(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text", block_sets: int = 100) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer than ``n`` words is
    one n-gram; a null or empty text has none and is linked with nothing. Returns per row doc_id,
    n_shingles and component_id, the smallest id reachable by links, the row's own included. Rows
    that share an id are judged apart; rows without an id link others but are no component's id.
    """
    ranges = max(64, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hashed = _hash_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                       utf8(text_col).alias("text")), n, ranges)
    # headers are dealt by batch, as each alone would make a group of all
    place = F.when(F.col("range") < 0, F.col("batch")).otherwise(F.col("range"))
    shared = hashed.groupBy(place.alias("place"), F.col("range") < 0).applyInPandas(
        _shared_grams, HASHED)
    judged = stored(shared.groupBy("batch").applyInPandas(_candidate_sets(percent), SETS), "ngrams")
    sets = stored(judged.where("grams is not null").groupBy("node").agg(
        F.any_value("size").alias("size"), F.any_value("rare").alias("rare"),
        F.any_value("core").alias("core"), F.any_value("grams").alias("grams")), "ngram-sets")

    rare = sets.select("node", "core", F.posexplode(F.slice("grams", F.lit(1), F.col("rare"))).alias(
        "place", "gram")).select("node", "gram", (F.col("place") < F.col("core")).alias("core"))
    centres = stored(rare.groupBy("gram").agg(
        F.min("node").alias("centre"), F.count("*").alias("n"), F.max("core").alias("any_core"))
        .where("n > 1 and any_core").select("gram", "centre"), "ngram-centres")
    members = stored(rare.join(centres, "gram").groupBy("centre", "node").agg(
        F.max("core").alias("core")), "ngram-groups")
    sizes = members.groupBy("centre").agg(
        F.ceil(F.count("*") / block_sets).cast("int").alias("blocks"))
    members = stored(members.join(sizes, "centre").withColumn(
        "block", F.pmod(F.xxhash64("node", "centre"), F.col("blocks")).cast("int")),
        "ngram-blocks")
    links = stored(_links(members.drop("core").join(sets, "node"), ["centre", "block"], percent), "ngram-links")

    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = stored(links.union(_across(large, sets, links, percent)), "ngram-links")
    return _labelled(judged, connected_components(links))


def _across(large: DataFrame, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between the blocks of large groups."""
    first = large.where("block = 0").withColumn(
        "block", F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)))
    pairs = large.where("block > 0").unionByName(first)
    more = stored(_links(pairs.drop("core").join(sets, "node"), ["centre", "block"], percent), "ngram-links")

    # sets outside their group's largest component may still be linked to any block
    roots = connected_components(links.union(more))
    placed = stored(large.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "ngram-placed")
    counts = placed.groupBy("centre", "root").count()
    main = stored(counts.groupBy("centre").agg(
        F.max_by("root", F.struct("count", "root")).alias("main")), "ngram-main")
    apart = stored(placed.join(main, "centre").where("root <> main").drop("root", "main"),
                   "ngram-apart")
    if apart.isEmpty():
        return more
    return more.union(_between(apart.where("core"), large, sets, percent)).union(
        _between(apart.where("not core"), large.where("core"), sets, percent))


def _between(some: DataFrame, others: DataFrame, sets: DataFrame, percent: int, block_sets: int = 100
             ) -> DataFrame:
    """Links between some sets and others of the same group, block by block."""
    def blocks(members: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        counts = stored(members.groupBy("centre").agg(
            F.ceil(F.count("*") / block_sets).cast("int").alias(f"{name}s")), "ngram-parts")
        return counts, members.select("centre", "node").join(counts, "centre").select(
            "centre", "node", F.pmod(F.xxhash64("node"), F.col(f"{name}s")).cast("int").alias(name))

    def to_all(members: DataFrame, counts: DataFrame, name: str) -> DataFrame:
        return members.join(counts, "centre").withColumn(
            name, F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1))).drop(f"{name}s")

    (parts, probes), (blocks_held, held) = blocks(some, "part"), blocks(others, "block")
    met = to_all(probes, blocks_held, "block").unionByName(to_all(held, parts, "part"))
    return _links(met.join(sets, "node"), ["centre", "part", "block"], percent)


def _labelled(judged: DataFrame, roots: DataFrame) -> DataFrame:
    """Every document with its set's size and the smallest id of its component."""
    docs = stored(judged.select("doc_id", "size", "node").join(roots, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("root", "node")).alias("root")), "ngram-roots")
    smallest = stored(docs.where("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "ngram-smallest")
    return docs.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Keep one row of each component, with all its columns.

    The smallest id wins, rows without an id come last; among rows that share an id, the text's hash and
    then the row's place decide. Rows without words all stay.
    """
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "ngram-rows")
    found = ngram_components(docs, n, percent, "_row", text_col)
    copies = stored(found.where("component_id <> doc_id").select(
        F.col("doc_id").alias("_row"), "component_id"), "ngram-copies")
    firsts = copies.select(F.col("component_id").alias("_row"), "component_id").distinct()
    members = copies.union(firsts)
    ranked = docs.select("_row", F.struct(
        F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("hash"), F.col("_row").alias("row")).alias("rank"))
    kept = members.join(ranked, "_row").groupBy("component_id").agg(
        F.min("rank")["row"].alias("_row"))
    gone = members.join(kept, "_row", "left_anti").select("_row")
    return docs.join(gone, "_row", "left_anti").drop("_row")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's component of near copies: five-word shingles, similarity 0.8 or more."""
    return ngram_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
