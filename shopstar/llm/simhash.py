"""SimHash near copies: documents whose 64-bit fingerprints differ in few bits, found exactly.

1. Each text becomes a fingerprint: a bit is set if it is set in over half of its shingles' hashes.
   Equal fingerprints become one.
2. Fingerprints are cut into parts. Two that differ in at most d bits agree in all but d parts, so each
   fingerprint goes to one bucket for every choice of the others. With more fingerprints there are
   more and thus longer parts, which keeps buckets small.
3. In a bucket, a table holds the Hamming distance of each fingerprint to many fixed pivots. Two
   fingerprints can't be closer than their distances to any pivot differ; this discards nearly all
   pairs, and the rest are compared bit by bit. What is linked to the largest component already is
   compared only with what isn't, so a bucket full of near copies costs about as much as its size.
4. Links are merged into components on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.components import connected_components
from shopstar.llm.text import LOWER, slices, stored, utf8

#: Random reference fingerprints. A pair that differs in about half its bits passes each with 57 per cent.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 16, dtype=np.uint64)


def fingerprint(text: bytes, n: int = 4, seed: int = 42) -> int:
    """Of all runs of ``n`` words, repeats included; of fewer words, their sequence's; of none, 0."""
    import xxhash
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, stops[:-1] + 1)[:max(len(words) - n + 1, 1)].tolist()
    stops = stops[min(n, len(words)) - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 50_000):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in
                           zip(starts[at:at + 50_000], stops[at:at + 50_000])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
                                ).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, n: int = 4, id_col: str = "doc_id", text_col: str = "text"
                 ) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of each whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            found = np.array([fingerprint(t, n) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text")
                       ).mapInArrow(run, "doc_id long, fingerprint long")


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows, and all that share their labels, the smallest label."""
    while (labels[a] != labels[b]).any():
        least = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], least)
        np.minimum.at(labels, labels[b], least)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_bucket(bits: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the smallest row it is linked to within the bucket."""
    table = np.bitwise_count(bits ^ PIVOTS[:, None]).astype(np.int8)
    labels = np.arange(len(bits))
    width = max(1, 4_000_000 // len(bits))  # rows compared with all at a time

    def compare(rows: np.ndarray) -> None:
        for start in range(0, len(rows), width):
            own = rows[start:start + width]
            a, b = np.nonzero(np.abs(table[0, own][:, None] - table[0]) <= distance)
            a = own[a]
            for pivot in table[1:]:
                near = np.abs(pivot[a] - pivot[b]) <= distance
                a, b = a[near], b[near]
            near = np.bitwise_count(bits[a] ^ bits[b]) <= distance
            _merge(labels, a[near], b[near])

    compare(labels[:128].copy())
    if len(bits) > 128:
        compare(np.flatnonzero(labels != np.bincount(labels).argmax()))
    return labels


def _linker(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of rows (choice, part, bits) sorted by bucket; a bucket may span batches."""
        def links(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
            a, b = [], []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if stop - start > 1:
                    bits = rows[2, start:stop]
                    labels = link_bucket(bits.view(np.uint64), distance)
                    linked = np.flatnonzero(labels != np.arange(len(bits)))
                    a.append(bits[linked])
                    b.append(bits[labels[linked]])
            none = [np.empty(0, np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a or none)),
                                               pa.array(np.concatenate(b or none))], names=["a", "b"])

        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            changes = (held[:2, 1:] != held[:2, :-1]).any(axis=0)
            cuts = np.concatenate([[0], np.flatnonzero(changes) + 1])
            yield links(held, cuts)
            held = held[:, cuts[-1]:]
        yield links(held, np.array([0, held.shape[1]]))
    return run


def _bucket_masks(rows: int, distance: int, mean_bucket: int = 64) -> list[int]:
    """The bits that name a bucket, for each choice of the parts that agree."""
    for parts in range(distance + 1, 65):
        edges = [64 * i // parts for i in range(parts + 1)]
        masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        shortest = 64 * (parts - distance) // parts
        if rows <= mean_bucket << shortest or parts == distance + 6:
            return [sum(chosen) for chosen in combinations(masks, parts - distance)]
    raise ValueError("distance must be below 64")


def linked_fingerprints(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """node and root of each fingerprint within ``distance`` bits of another one."""
    masks = _bucket_masks(distinct.count(), distance)
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    buckets = distinct.select(F.col("fingerprint").alias("bits"), F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed))).alias("choice", "part")
    ).select(F.col("choice").cast("long").alias("choice"), "part", "bits")
    links = (buckets.repartition("choice", "part").sortWithinPartitions("choice", "part", "bits")
             .mapInArrow(_linker(distance), "a long, b long"))
    return connected_components(links)


def simhash_components(docs: DataFrame, distance: int = 4, n: int = 4, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Components of documents linked by fingerprints that differ in at most ``distance`` bits.

    Words are runs without ASCII white space, A-Z lower-cased; shingles are ``n`` words. Returns per
    row doc_id, fingerprint (16 lower-case hex digits) and component_id, the smallest id reachable by
    links, the row's own included. Null and empty texts have fingerprint zero and are linked like any
    other; repeated rows are copies of each other; rows without an id link others but name no
    component. An empty table gives an empty result.
    """
    found = stored(fingerprints(docs, n, id_col, text_col), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("copies")), "fingerprints-distinct")
    roots = linked_fingerprints(distinct, distance)
    placed = stored(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
                    .where("copies > 1 or root is not null")
                    .select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")),
                    "fingerprints-placed")
    names = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = stored(placed.join(names, "root").select("fingerprint", "component_id"),
                   "fingerprints-named")
    return found.join(named, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    return simhash_components(spark.read.parquet(f"{source_dir}/documents.parquet"))
