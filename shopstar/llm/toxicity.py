"""Toxicity: a convolutional text classifier over hashed word embeddings, in numpy.

A word is embedded by its hash and by that of its first bytes. Embeddings start as how much more often
these occur in toxic than in other labelled texts, and then learn with the network. Filters of several
widths slide over the whole text; each keeps its highest responses (max pooling), which a logistic
layer turns into a score. The start is taken from one half of the training rows and the network learns
on the other, so that words seen once don't mislead it. Last, the score is shifted for each language, guessed from function words in the
text, so that 0.5 is the best threshold there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.text import ALNUM, annotated, stored
from shopstar.llm.words import hashed_words

BUCKETS = 1 << 20
HEAD_BYTES = 6
WIDTHS, FILTERS, POOLED = (1, 3, 8), 4, 4

#: Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was on with as by are this be",
    "de": "der die und den von das mit sich des auf ist im dem nicht ein eine zu",
    "fr": "le et les des en un du une est pour qui dans que par sur au pas",
    "es": "el y los se las por con no una su para es al lo como del más",
}
_LANGUAGES = [np.sort(hashed_words([words.encode()], ALNUM)[0]) for words in FUNCTION_WORDS.values()]


def _prepared(texts: list[bytes]) -> list[tuple[np.ndarray, int]]:
    """Per text: buckets of its words and word heads (shape 2 x words), and its language (or 0)."""
    words, upto, heads = hashed_words(texts, ALNUM, HEAD_BYTES)
    buckets = np.stack([words % np.uint64(BUCKETS), heads % np.uint64(BUCKETS)]).astype(np.int32)
    spoken = np.stack([np.isin(words, own) for own in _LANGUAGES])
    out, start = [], 0
    for stop in upto.tolist():
        language = int(spoken[:, start:stop].sum(axis=1).argmax()) if stop > start else 0
        out.append((buckets[:, start:stop], language))
        start = stop
    return out


def _log_odds(rows: list[np.ndarray], toxic: np.ndarray, prior_rows: float = 4.0) -> np.ndarray:
    """Embeddings (2 x buckets): smoothed log-odds of toxic rows among those with the bucket."""
    seen = np.zeros((2, 2, BUCKETS), np.float32)
    for row, label in zip(rows, toxic):
        for kind in (0, 1):
            seen[kind, int(label), np.unique(row[kind])] += 1
    rate = np.clip(toxic.mean(), 0.01, 0.99)
    share = (seen[:, 1] + prior_rows * rate) / (seen.sum(axis=1) + prior_rows)
    out = np.log(share / (1 - share)) - np.log(rate / (1 - rate))
    out[seen.sum(axis=1) < 3] = 0
    return np.maximum(out - 0.5, 0).astype(np.float32)  # only clear evidence for toxicity counts


@dataclass
class Classifier:
    """Embeddings, filters (per width: width x 2 x filters), output weights, shifts by language."""

    embeddings: np.ndarray
    filters: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS)))

    def pooled(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Output inputs, the padded word vectors, and where each filter responds most."""
        pad = max(WIDTHS) + POOLED
        x = np.zeros((row.shape[1] + 2 * pad, 2), np.float32)
        x[pad:-pad, 0] = self.embeddings[0, row[0]]
        x[pad:-pad, 1] = self.embeddings[1, row[1]]
        out, at = [], []
        for taps in self.filters:
            n = len(x) - len(taps) + 1
            response = sum(x[j:n + j] @ tap for j, tap in enumerate(taps))
            top = np.argpartition(response, n - POOLED, axis=0)[n - POOLED:]
            values = np.take_along_axis(response, top, axis=0)
            order = np.argsort(-values, axis=0)
            at.append(np.take_along_axis(top, order, axis=0))
            out.append(np.maximum(np.take_along_axis(values, order, axis=0), 0).ravel())
        return np.concatenate([*out, [1.0]]), x, at

    def learn_words(self, row: np.ndarray, back: np.ndarray, at: list[np.ndarray], rate: float = 0.05
                    ) -> None:
        """Move the embeddings of the words under each filter's highest responses."""
        for taps, slope, top in zip(self.filters, back, at):
            word = top[..., None] + np.arange(len(taps)) - max(WIDTHS) - POOLED
            inside = (word >= 0) & (word < row.shape[1])
            step = rate * (slope[..., None, None] * taps.transpose(2, 0, 1))[inside]
            for kind in (0, 1):
                np.subtract.at(self.embeddings[kind], row[kind, word[inside]], step[:, kind])

    def logit(self, row: np.ndarray, language: int) -> float:
        return float(self.pooled(row)[0] @ self.weights + self.shifts[language])


def train(rows: list[tuple[np.ndarray, int]], toxic: np.ndarray, epochs: int = 6) -> Classifier:
    """Fit the classifier to prepared texts and 0/1 labels."""
    texts, languages = [r for r, _ in rows], np.array([lang for _, lang in rows])
    chance = np.random.default_rng(0)
    half = chance.permutation(len(rows))
    known, rest = half[::2], half[1::2]
    start = _log_odds([texts[i] for i in known], toxic[known])
    model = Classifier(start.copy())
    model.filters = [chance.normal(0.3, 0.2, (w, 2, FILTERS)).astype(np.float32) / w for w in WIDTHS]
    model.weights = np.concatenate([
        np.full(len(WIDTHS) * FILTERS * POOLED, 0.05), [-3.0]])
    seen = [np.full_like(f, 1e-4) for f in [*model.filters, model.weights]]
    for _ in range(epochs):
        for i in chance.permutation(rest):
            inputs, x, at = model.pooled(texts[i])
            slope = 1 / (1 + np.exp(-np.clip(inputs @ model.weights, -30, 30))) - toxic[i]
            back = (slope * model.weights[:-1] * (inputs[:-1] > 0)).reshape(
                len(WIDTHS), POOLED, FILTERS)
            steps = [np.stack([np.einsum("pf,pfd->df", back[w], x[at[w] + j])
                               for j in range(width)]) for w, width in enumerate(WIDTHS)]
            steps.append(slope * inputs)
            model.learn_words(texts[i], back, at)
            for values, step, square in zip([*model.filters, model.weights], steps, seen):
                square += step ** 2
                values -= 0.05 * step / np.sqrt(square)
            np.maximum(model.weights[:-1], 0, out=model.weights[:-1])  # no text hides a response
    logits = np.array([model.logit(texts[i], 0) for i in rest])
    for language in range(len(model.shifts)):
        own = languages[rest] == language
        model.shifts[language] = -_threshold(logits[own], toxic[rest][own])
    model.embeddings += _log_odds(texts, toxic) - start  # now from all rows
    return model


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle between the two neighbouring logits that best part the labels; 0 for one class."""
    if len(set(toxic.tolist())) < 2:
        return 0.0
    order = np.argsort(-logits)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    at = int(f1.argmax())
    low = logits[order[at + 1]] if at + 1 < len(order) else logits[order[at]] - 1
    return float(logits[order[at]] + low) / 2


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_rows: int = 6000) -> DataFrame:
    """text and toxic of about ``sample_rows`` different texts with a label (id, toxic), chosen by hash.

    Only ids and hashes of texts are joined to the labels; texts are read for the chosen rows alone.
    Null labels and ids give no row; a text labelled both ways gives two.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    hashed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"))
    known = stored(hashed.join(labels.where("toxic is not null").select(
        F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")), "id")
        .groupBy("hash", "toxic").agg(F.min("id").alias("id")), "labelled")
    share = min(1.0, sample_rows / max(known.count(), 1))
    # a hash below the limit takes each text with equal chance
    chosen = known.where(F.pmod("hash", F.lit(1 << 30)) <= int(share * (1 << 30))).limit(2 * sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("hash"))
    return stored(texts.join(F.broadcast(chosen), ["id", "hash"]).select("text", "toxic"), "labelled-texts")


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text",
                   sample_rows: int = 6000) -> DataFrame:
    """Score each whole text of ``docs`` from 0 to 1, learning from ``labelled`` (text, toxic).

    Training takes about ``sample_rows`` different labelled rows, at most twice as many, chosen by hash;
    repeated rows count once, and rows without a label are left out. Returns the row as the struct
    ``doc`` with score. Null and empty texts get the score of a text without words; without any
    labelled rows every score is 0.
    """
    known = labelled.select(F.col("text").cast("string"), F.col("toxic").cast("int")).where(
        "toxic is not null")
    distinct = known.agg(F.approx_count_distinct(F.xxhash64("text", "toxic"))).first()[0]
    share = min(1.0, sample_rows / max(distinct, 1))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= int(share * (1 << 30))
                         ).dropDuplicates().limit(2 * sample_rows)

    def make_rows():
        return lambda texts: [(words[0].tolist(), words[1].tolist(), language)
                              for words, language in _prepared(texts)]

    sample = annotated(chosen, "text", "words array<int>, heads array<int>, language int", make_rows
                       ).select("doc.toxic", "words", "heads", "language").toPandas()
    if sample.empty:
        return docs.select(F.struct("*").alias("doc"), F.lit(0.0).alias("score"))
    rows = [(np.stack([w, h]).astype(np.int32), lang) for w, h, lang in
            zip(sample["words"], sample["heads"], sample["language"])]
    learned = vars(train(rows, sample["toxic"].to_numpy(float)))
    sent = docs.sparkSession.sparkContext.broadcast(learned)

    def make_scores():
        model = Classifier(**sent.value)

        def compute(texts: list[bytes]) -> list[tuple]:
            return [(float(1 / (1 + np.exp(-np.clip(model.logit(row, language), -60, 60)))),)
                    for row, language in _prepared(texts)]
        return compute

    return annotated(docs, text_col, "score double", make_scores, rows=200)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, chosen by id, is held out from training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return score_toxicity(docs, labelled_texts(docs, labels.where(~held_out))).select("doc.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
