"""Quality classifier trained without hand-made labels.

Overlapping heuristics each vote on a text (good, bad, or no opinion). Expectation-maximisation over
the counts of all vote patterns, by distinct texts of the corpus, estimates how accurate every heuristic is, without
knowing any true label. The posterior of a document's pattern is its training label for a linear
scorer over hashed features, which then judges every document, also where heuristics are silent.

Only the pattern counts (at most 3 ** heuristics rows) and a training sample of ``sample_rows``
documents, chosen by hash, come to Spark's driver; votes, counts and scores cover the whole corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.text import annotated

_SYMBOLS = b"#$%&*|<>{}~^=+\\@_"
_CAPITALS = bytes(range(65, 91))
#: Bytes that continue a UTF-8 character, and first bytes of characters in South and East Asian scripts.
_CONTINUED, _DENSE = bytes(range(0x80, 0xC0)), bytes([0xE0, *range(0xE3, 0xEA)])
#: First bytes of Burmese and Khmer characters.
_DENSE_PAIRS = (b"\xe1\x80", b"\xe1\x81", b"\xe1\x9e", b"\xe1\x9f")
#: Letters, digits and non-ASCII characters by class, so that a word becomes its shape.
_SHAPE = bytes(
    97 if c >= 128 or 97 <= c < 123 else 65 if 65 <= c < 91 else 48 if 48 <= c < 58 else c
    for c in range(256))

#: (measure, good up to, bad from): the vote between the two limits is "no opinion".
HEURISTICS = (
    ("symbols per word", 0.02, 0.2),
    ("capitals per byte", 0.05, 0.25),
    ("exclamation marks per word", 0.01, 0.1),
    ("repeated words", 0.4, 0.55),
    ("words like the one before", 0.02, 0.2),
    ("repeated sentences", 0.1, 0.3),
    ("characters per word beyond 3 to 8", 0.5, 2.0),
)

BUCKETS = 1 << 14


def measures(text: bytes, words: list[bytes]) -> tuple[float, ...]:
    """The heuristics' measures; 0 for a text without words. Higher is worse, NaN gives no opinion.

    Scripts that don't part words by spaces, or pile up signs in a word, have no usual word length.
    There, five characters count as a word for the rates of marks.
    """
    n, size = len(words), len(text)
    if not n:
        return (0.0,) * len(HEURISTICS)

    def count(marks: bytes) -> int:
        return size - len(text.translate(None, marks))

    chars, dense = size, 0
    if not text.isascii():
        chars -= count(_CONTINUED)
        dense = count(_DENSE) + sum(text.count(pair) for pair in _DENSE_PAIRS)
    spoken = max(n, dense // 5)
    sentences = text.split(b". ")
    # within 200 words at a time, as longer texts repeat more of their words anyway
    distinct = sum(len(set(words[i:i + 200])) for i in range(0, n, 200))
    return (count(_SYMBOLS) / max(spoken, 15), count(_CAPITALS) / max(size, 40),
            count(b"!") / spoken,
            1 - distinct / n,
            sum(a == b for a, b in zip(words, words[1:])) / n,
            1 - len(set(sentences)) / len(sentences),
            float("nan") if dense > chars / 4 else max(3 - chars / n, chars / n - 8, 0.0))


def votes(found: tuple[float, ...]) -> list[int]:
    """1 for good, 0 for bad, -1 for no opinion."""
    return [1 if m <= good else 0 if m >= bad else -1
            for m, (_, good, bad) in zip(found, HEURISTICS)]


def features(text: bytes, words: list[bytes], found: tuple[float, ...]) -> dict[int, float]:
    """Hashed word shapes by frequency, and each measure in steps of a tenth."""
    out: dict[int, float] = {}
    for shape, n in Counter(text.translate(_SHAPE).split()).items():
        at = zlib.crc32(shape[:3] + shape[-3:]) % BUCKETS
        out[at] = out.get(at, 0.0) + n / len(words)
    for i, m in enumerate(found):
        if m == m:  # not NaN
            out[zlib.crc32(b"%d:%d" % (i, min(int(10 * m), 20))) % BUCKETS] = 1.0
    return out


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50
                        ) -> tuple[np.ndarray, np.ndarray]:
    """EM over vote patterns: each heuristic's vote rates per class, and P(good) per pattern.

    ``patterns`` holds votes -1, 0, 1; the rates have shape (2 classes, heuristics, 3 votes). Starts
    from the share of bad votes, as a single bad sign usually decides. No patterns give no posterior.
    """
    one_hot = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.where((patterns == 0).any(axis=1), 0.1, 0.9)
    rates = np.full((2, patterns.shape[1], 3), 1 / 3)
    for _ in range(rounds):
        mass = np.stack([(1 - good) * counts, good * counts])
        rates = np.einsum("cp,phv->chv", mass, one_hot) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        prior = (mass.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior)[:, None] + np.einsum("phv,chv->cp", one_hot, np.log(rates))
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -60, 60)))
    return rates, good


def fit_linear(rows: list[dict[int, float]], labels: np.ndarray, epochs: int = 8) -> np.ndarray:
    """Logistic weights (the last is the bias) by Adagrad over sparse rows."""
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-6)
    sparse = [(np.array([*r, BUCKETS]), np.array([*r.values(), 1.0])) for r in rows]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(sparse)):
            at, x = sparse[i]
            slope = (1 / (1 + np.exp(-weights[at] @ x)) - labels[i]) * x
            seen[at] += slope ** 2
            weights[at] -= 0.3 * slope / np.sqrt(seen[at])
    return weights


def _make_votes():
    def compute(texts: list[bytes]) -> list[tuple]:
        return [(votes(measures(t, t.split())),) for t in texts]
    return compute


def score_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = 4000) -> DataFrame:
    """P(good) of each whole text, learned from the heuristics' agreement over ``docs``.

    Returns the row as the struct ``doc`` with votes and score. Null and empty texts score by the
    bias and the heuristics' empty measures; an empty table gives an empty result; repeated rows
    score alike. ``sample_rows`` bounds the training sample only.
    """
    voted = annotated(docs.select(F.col(text_col).alias("text")), "text", "votes array<int>",
                      _make_votes)
    # copies count once, or one text repeated often would decide how heuristics are trusted
    seen = voted.groupBy("votes").agg(
        F.approx_count_distinct(F.xxhash64("doc.text")).alias("count")).toPandas()
    if seen.empty:
        return docs.select(F.struct("*").alias("doc"),
                           F.lit(None).cast("array<int>").alias("votes"),
                           F.lit(None).cast("double").alias("score"))
    patterns = np.array(seen["votes"].tolist())
    _, good = estimate_accuracies(patterns, seen["count"].to_numpy(float))
    posterior = {tuple(p): g for p, g in zip(patterns.tolist(), good)}
    # a hash below the limit takes each text with equal chance; the limit aims at sample_rows
    share = min(1.0, sample_rows / float(seen["count"].sum()))
    chosen = (docs.select(F.col(text_col).cast("string").alias("text"))
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= int(share * (1 << 30)))
              .dropDuplicates().limit(2 * sample_rows))

    def make_rows():
        def compute(texts: list[bytes]) -> list[tuple]:
            out = []
            for text in texts:
                words = text.split()
                found = measures(text, words)
                row = features(text, words, found)
                out.append((votes(found), list(row), list(row.values())))
            return out
        return compute

    sample = annotated(chosen, "text", "votes array<int>, at array<int>, x array<double>",
                       make_rows).select("votes", "at", "x").toPandas()
    weights = fit_linear([dict(zip(a, x)) for a, x in zip(sample["at"], sample["x"])],
                         np.array([posterior.get(tuple(v), 0.5) for v in sample["votes"]]))
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def make_scores():
        learned = sent.value

        def compute(texts: list[bytes]) -> list[tuple]:
            out = []
            for text in texts:
                words = text.split()
                found = measures(text, words)
                row = features(text, words, found)
                z = learned[BUCKETS] + sum(learned[a] * x for a, x in row.items())
                out.append((votes(found), float(1 / (1 + np.exp(-np.clip(z, -60, 60))))))
            return out
        return compute

    return annotated(docs, text_col, "votes array<int>, score double", make_scores)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs).select("doc.doc_id", "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
