"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, source_dir) whose result is written as Parquet and read back
as the next stage's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.decontaminate import decontaminate
from shopstar.llm.lines import dedup_lines
from shopstar.llm.ngrams import drop_near_duplicates
from shopstar.llm.packing import pack_documents
from shopstar.llm.quality import score_quality
from shopstar.llm.text import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return score_quality(docs).where("score >= 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that many documents repeat; n_chars follows the text."""
    text = F.array_join("kept", "\n")
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return dedup_lines(docs).select(*(
        F.when(F.size("kept") < F.col("n_lines"), changed[c]).otherwise(F.col(f"doc.`{c}`")).alias(c)
        if c in changed else F.col(f"doc.`{c}`") for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies, keep one row, that with the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up a twentieth or more."""
    return decontaminate(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all remaining documents in sequences of 4096 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, source_dir)
