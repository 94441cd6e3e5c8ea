"""Importance resampling: draw documents that resemble a target text collection.

Texts are split into words by an untrained pre-tokeniser, whose offsets give the windows of
consecutive words. Each window falls into a bucket by its CRC. Where a bucket holds a larger share of
the target than of the raw documents, it gains; a document's weight is the mean gain of its windows.
Adding Gumbel noise to the weights and taking the highest scores draws documents without replacement,
each with a chance in proportion to its importance.

Texts are read once: only the bucket numbers, two bytes a window, are kept for counting and weighing.
Nothing but the counts by bucket leaves the cluster.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.text import slices, stored
from shopstar.operators.ranking import with_running_totals

#: What parts words: every ASCII character but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _splitter():
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split
    return Split(Regex(BETWEEN_WORDS), behavior="removed")


def window_buckets(text: str, splitter, longest: int = 2, buckets: int = 10_000) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` consecutive words, joined by one space."""
    text = text.translate(_LOWER)
    words = [text[start:stop].encode() for _, (start, stop) in splitter.pre_tokenize_str(text)]
    found, ends = [], [zlib.crc32(w) for w in words]
    for length in range(1, longest + 1):
        found += ends
        # a window grows by the next word: its CRC goes on from the shorter window's
        ends = [zlib.crc32(b" " + w, crc) for crc, w in zip(ends, words[length:])]
    return (np.array(found, np.int64) % buckets).astype("<u2")


def _bucketed(docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """id, n_features and the buckets of each text's windows as unsigned 16-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _splitter()
        for batch in slices(batches, 200):
            found = [window_buckets(t, splitter, longest, buckets) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, found), pa.int64()),
                 pa.array([f.tobytes() for f in found], pa.binary())],
                names=["id", "n_features", "found"])

    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).mapInArrow(
        run, "id long, n_features long, found binary")


def _counts(bucketed: DataFrame, buckets: int) -> np.ndarray:
    """How many windows of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch.column(0):
                counts += np.bincount(np.frombuffer(found.as_py(), "<u2"), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])],
                                         names=["bucket", "n"])

    rows = bucketed.select("found").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share of the target over its share of the raw windows."""
    n, raw_all, target_all = len(raw), float(raw.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (raw_all + n) / ((s + 1) * (target_all + n))))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             longest: int = 2, buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, the likelier the more they
    resemble ``target``.

    Returns per row doc_id, n_features, weight, score and rank: 1, 2, 3 and so on for the drawn ones by
    falling score, ties to the smaller id, else null. Null and empty texts have no features and weight 0.
    Repeated rows are drawn one by one; an empty target makes rare features gain; an empty table gives an
    empty result. ``buckets`` may be 65,536 at most.
    """
    found = stored(_bucketed(docs, id_col, text_col, longest, buckets), "windows")
    wanted = _bucketed(target.select(F.lit(0).alias("id"), F.col(target_col).alias("text")),
                       "id", "text", longest, buckets)
    sent = docs.sparkSession.sparkContext.broadcast(gains(_counts(found, buckets),
                                                          _counts(wanted, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = sent.value
        for batch in batches:
            rows = [np.frombuffer(f.as_py(), "<u2") for f in batch.column(2)]
            weights = [int(gain[row].sum()) // max(len(row), 1) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                              pa.array(weights, pa.int64())],
                                             names=["doc_id", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")
                                               ).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = stored(found.mapInArrow(weigh, "doc_id long, n_features long, weight long").withColumn(
        "score", F.col("weight") + F.coalesce(noise, F.lit(0))), "weights")

    # n words have n + (n - 1) + ... windows
    enough = sum(max(min_words - length, 0) for length in range(longest))
    able = scored.where(F.col("n_features") >= enough)
    limit = able.count() * percent // 100
    ranked = with_running_totals(able, [F.desc("score"), F.col("doc_id")]).select(
        "row.*", F.when(F.col("rank") <= limit, F.col("rank")).alias("rank"))
    return ranked.unionByName(scored.where(F.col("n_features") < enough).withColumn(
        "rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of all documents, drawn towards the benchmark's wording."""
    return resample(spark.read.parquet(f"{source_dir}/documents.parquet"),
                    spark.read.parquet(f"{source_dir}/benchmark.parquet"))
