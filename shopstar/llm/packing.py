"""Best-fit packing: cut documents into token pieces and place them in full sequences.

Pieces are placed by vector best fit: a bin is a training sequence with three residual
capacities (tokens, documents, attention cost), every one of which a piece must respect, and
the fitting bin is chosen by the norm of what would be left or by the weighted dot product of
demand and residual. Longest pieces go first.

Spark deals the pieces into groups of tokens for about ``group_sequences`` sequences and packs the
groups side by side. A group leaves at most a few sequences open, so the loss against packing all pieces
at once is a fraction of a per cent at any corpus size and length of texts, and no task ever holds more
than its groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopstar.llm.text import LOWER, slices, stored, utf8
from shopstar.llm.words import split_words

#: Between an ASCII letter and ASCII punctuation other than an apostrophe every word ends.
_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_PUNCTUATION = np.array([32 < c < 127 and not chr(c).isalnum() and c != 39 for c in range(256)])

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each dimension counts when bins are compared.

    ``attention`` bounds the sum of squared piece lengths. The defaults bind on tokens alone:
    a sequence of 4096 tokens can't hold more documents or attention cost than they allow.
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)


class WordIds:
    """Token ids by word, for tokenizers that never join characters across white space.

    Words are known by their hash. Of each batch, only words not seen yet are encoded; ``limit`` bounds how
    many are kept.
    """

    def __init__(self, tokenizer_json: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)  # ascending
        self.places = np.empty((2, 0), np.int64)  # where a word's ids start and how many there are
        self.ids = np.empty(0, "<u4")

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        encoded = [found.ids for found in self.tokenizer.encode_batch_fast(
            [w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in encoded], np.int64)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.places = np.insert(self.places, at, np.stack([starts, sizes]), axis=1)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), "<u4", sizes.sum())])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each text."""
        # a text that may hold a special token, which is matched as written, is encoded by itself
        special = {i: self.tokenizer.encode(t.decode("utf-8", "replace"), add_special_tokens=False).ids
                   for i, t in enumerate(texts) if b"<|" in t}
        words = split_words([b"" if i in special else t for i, t in enumerate(texts)], LOWER,
                            _LETTER, _PUNCTUATION)
        hashes, first, which = np.unique(words.hashes()[0], return_index=True, return_inverse=True)
        if len(self.hashes) > self.limit:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            data = words.data.tobytes()
            self._learn(hashes[new], [data[a:b] for a, b in zip(
                words.starts[first[new]].tolist(), words.stops[first[new]].tolist())])
        starts, sizes = self.places[:, np.searchsorted(self.hashes, hashes)][:, which]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.append(0, ends)[words.upto]
        found = np.split(ids, cuts[:-1])
        return [np.array(special[i], "<u4") if i in special else own for i, own in enumerate(found)]


def token_pieces(docs: DataFrame, tokenizer_json: str, piece_tokens: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut into pieces of ``piece_tokens``.

    For lower-casing tokenizers that split at white space. Returns doc_id, piece (from 0), start
    (ids of the document before it), length and ids_crc32 (of the ids as little-endian unsigned
    32-bit integers), with ``with_ids`` also those bytes as ``ids``. A null or empty text is one
    piece holding the end id; rows that repeat a document give repeated pieces; a null id stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})
    end = np.array([end_id], "<u4").tobytes()
    schema = PIECES + (", ids binary" if with_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value  # a Python worker keeps it, and so the words known, from task to task
        if "words" not in held:
            held["words"] = WordIds(held["tokenizer"])
        known = held["words"]
        for batch in slices(batches, 1000):
            rows = []
            for doc_id, found in zip(batch.column(0).to_pylist(), known.encode(batch.column(1).to_pylist())):
                ids = found.tobytes() + end
                for piece, at in enumerate(range(0, len(ids), 4 * piece_tokens)):
                    part = ids[at:at + 4 * piece_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t, _ in zip(zip(*rows), types, names)], names=names)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       utf8(text_col).alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity(),
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece, by vector best fit with the longest pieces first.

    ``rule`` "norm" takes the fitting bin with the smallest weighted norm of the residual left;
    "dot" the one with the largest weighted dot product of demand and residual. The earliest
    opened bin wins ties. A piece that fits no empty bin raises ``ValueError``.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    left = np.empty((3, len(lengths)))  # residual shares of the open bins
    names, open_bins, opened = np.empty(len(lengths), np.int64), 0, 0
    smallest = lengths.min() / limits[0] if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2]) / limits
        if (need > 1).any():
            raise ValueError(f"a piece of {lengths[i]} tokens exceeds an empty sequence")
        rest = left[:, :open_bins] - need[:, None]
        fits = (rest >= -1e-12).all(axis=0)
        if fits.any():
            if rule == "norm":
                score = np.where(fits, (weights * rest ** 2).sum(axis=0), np.inf)
            else:
                score = np.where(fits, -(weights * need[:, None] * left[:, :open_bins]).sum(axis=0),
                                 np.inf)
            at = int(score.argmin())
        else:
            at, open_bins = open_bins, open_bins + 1
            left[:, at], names[at], opened = 1.0, opened, opened + 1
        bins[i] = names[at]
        offsets[i] = round((1 - left[0, at]) * limits[0])
        left[:, at] -= need
        if left[0, at] < smallest - 1e-12:  # full: no piece fits any more
            left[:, at:open_bins - 1] = left[:, at + 1:open_bins]
            names[at:open_bins - 1] = names[at + 1:open_bins]
            open_bins -= 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), rule: str = "norm",
         group_sequences: int = 400) -> DataFrame:
    """Place every piece (doc_id, piece, length and any more columns) in a sequence.

    Adds sequence_id and offset (gapless from 0 in each sequence), in place of columns of these names.
    ``pieces`` should be a stored table: its tokens are added up before it is dealt into groups, row by
    row, so repeated rows spread over them. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group = "group"
    while group in pieces.columns:
        group += "_"
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / (group_sequences * capacity.tokens)))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = best_fit(frame["length"].to_numpy(), capacity, rule)
        number = int(frame[group].iloc[0])
        return frame.drop(columns=group).assign(sequence_id=(number << 32) + bins, offset=offsets)

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    dealt = pieces.withColumn(group, F.monotonically_increasing_id()).withColumn(
        group, F.pmod(F.xxhash64(group), F.lit(groups)))
    return dealt.groupBy(group).applyInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str, piece_tokens: int = 4096) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece (see ``token_pieces`` and ``pack``)."""
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = token_pieces(docs, file.read(), piece_tokens)
    return pack(stored(pieces, "pieces"),
                Capacity(piece_tokens, piece_tokens, piece_tokens * piece_tokens))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as training sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          os.environ["TOKENIZER_DIR"])
