"""Benchmark decontamination: find and remove passages of test items in training documents.

A generalised suffix automaton of the items' normalised words reads each document as a stream and
always knows the longest run of words that ends here and also stands in some item. A run of a
whole window, or a whole item shorter than a window, marks its words as hit.

Items are the small side. They are read in blocks of at most ``block_chars`` characters, each
broadcast as one automaton; a benchmark of several blocks takes several passes over the documents.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.text import ALNUM, annotated, stored

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

FOUND = "n_words long, spans array<struct<start:long,stop:long>>, items array<string>"


class SuffixAutomaton:
    """All word runs of the items; state 0 is the empty run.

    A state stands for runs with the same ends, of lengths up to ``longest[state]``; ``link`` leads
    to their next shorter suffix with more ends.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.names: dict[int, set[str | None]] = {}
        self.whole: dict[int, list[tuple[int, str | None]]] = {}
        for name, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
                if len(words) >= window:
                    self.names.setdefault(state, set()).add(name)
            if 0 < len(words) < window:
                self.whole.setdefault(state, []).append((len(words), name))
        order = sorted(range(1, len(self.link)), key=self.longest.__getitem__)
        # the nearest state up the links, itself included, where a short item ends
        self.short = [0] * len(self.link)
        for s in order:
            self.short[s] = s if s in self.whole else self.short[self.link[s]]
        for s in reversed(order):  # an item holds every suffix of its runs
            if s in self.names and self.longest[self.link[s]] >= window:
                self.names.setdefault(self.link[s], set()).update(self.names[s])

    def _new(self, longest: int, link: int, step: dict[bytes, int]) -> int:
        self.step.append(step)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.step) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the run that ends in ``last``; returns the longer run's state."""
        if word in self.step[last]:
            return self._split(last, word)
        new, at = self._new(self.longest[last] + 1, 0, {}), last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def _split(self, at: int, word: bytes) -> int:
        """The state of exactly the run of ``at`` plus the word, apart from longer runs."""
        to = self.step[at][word]
        if self.longest[to] == self.longest[at] + 1:
            return to
        copy = self._new(self.longest[at] + 1, self.link[to], dict(self.step[to]))
        self.link[to] = copy
        while at >= 0 and self.step[at].get(word) == to:
            self.step[at][word] = copy
            at = self.link[at]
        return copy

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word spans that items cover, and the names of the items found."""
        step, link, longest, short, window = (self.step, self.link, self.longest, self.short,
                                              self.window)
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        state = length = 0
        for i, word in enumerate(words):
            to = step[state].get(word)
            while to is None and state:
                state = link[state]
                length = longest[state]
                to = step[state].get(word)
            if to is None:
                continue
            state, length = to, length + 1
            reach = 0
            if length >= window:
                reach, at = window, state
                while longest[link[at]] >= window:
                    at = link[at]
                found |= self.names[at]
            at = short[state]
            while at:
                for size, name in self.whole[at]:
                    if size <= length:
                        reach = max(reach, size)
                        found.add(name)
                at = short[link[at]]
            if reach:
                start = i + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, found - {None}


def find_items(docs: DataFrame, items: DataFrame, window: int = 13, text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text",
               block_chars: int = 2_000_000) -> DataFrame:
    """Where the items' windows occur in each document.

    Returns the document as the struct ``doc`` with n_words, spans (merged, in words from 0, stop
    exclusive) and items (ids found, sorted as strings). Words are runs of ASCII letters (lower-
    cased), digits and non-ASCII characters. Null or empty texts have no words; items without
    words find nothing; an item without an id marks words but is not named; items that share an
    id count as one; no items at all leave every document without spans.
    """
    texts = items.select(F.col(item_id).cast("string").alias("id"),
                         F.col(item_text).cast("string").alias("text")).where("text is not null")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_chars))
    found = None
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        words = [(r.id, r.text.encode().translate(ALNUM).split()) for r in part.toLocalIterator()]
        sent = docs.sparkSession.sparkContext.broadcast(words)

        def make(sent=sent):
            automaton = SuffixAutomaton(sent.value, window)

            def compute(texts: list[bytes]) -> list[tuple]:
                rows = []
                for text in texts:
                    words = text.translate(ALNUM).split()
                    spans, names = automaton.scan(words)
                    rows.append((len(words), [{"start": a, "stop": b} for a, b in spans],
                                 sorted(names)))
                return rows
            return compute

        if found is None:
            found = annotated(docs, text_col, FOUND, make)
        else:
            found = _joined(stored(found, "decontaminate"), text_col, make)
    return found


def _joined(found: DataFrame, text_col: str, make) -> DataFrame:
    """Add what a further block of items finds to what earlier ones found."""
    flat = found.select(F.struct("*").alias("before"), F.col(f"doc.`{text_col}`").alias("text"))
    both = annotated(flat, "text", FOUND, make)
    spans = F.array_sort(F.concat("doc.before.spans", "spans"))
    merged = F.aggregate(spans, F.slice(spans, 1, 0), _merge)
    return both.select(F.col("doc.before.doc").alias("doc"), "n_words", merged.alias("spans"),
                       F.array_sort(F.array_union("doc.before.items", "items")).alias("items"))


def _merge(done: F.Column, span: F.Column) -> F.Column:
    last = F.element_at(done, -1)
    longer = F.struct(last["start"].alias("start"),
                      F.greatest(last["stop"], span["stop"]).alias("stop"))
    return (F.when(F.size(done) == 0, F.array(span))
            .when(last["stop"] >= span["start"],
                  F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer)))
            .otherwise(F.concat(done, F.array(span))))


def hit_words() -> F.Column:
    """Number of words that lie in spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def contaminated(coverage: float = 0.05) -> F.Column:
    """Whether spans cover at least this share of a document's words, in steps of 0.0001."""
    return (hit_words() > 0) & (10_000 * hit_words() >= round(10_000 * coverage) * F.col("n_words"))


def decontaminate(docs: DataFrame, items: DataFrame, coverage: float = 0.05, window: int = 13,
                  cut: bool = False, text_col: str = "text") -> DataFrame:
    """Drop contaminated documents, or with ``cut`` only the spans in them; others stay as is."""
    found = find_items(docs, items, window, text_col)
    if not cut:
        return found.where(~contaminated(coverage)).select("doc.*")

    @F.udf("string")
    def without(text: str | None, spans: list) -> str | None:
        if text is None or not spans:
            return text
        data, kept, at = text.encode(), [], 0
        ends = [m.span() for m in _WORD.finditer(data)]
        for span in spans:
            kept.append(data[at:ends[span["start"]][0]])
            at = ends[span["stop"] - 1][1]
        return b"".join([*kept, data[at:]]).decode()

    spans = F.when(contaminated(coverage), F.col("spans"))
    names = [F.col(f"doc.`{c}`") for c in docs.columns]
    return found.select(*(without(c, spans).alias(text_col) if n == text_col else c
                          for n, c in zip(docs.columns, names)))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: words, words that benchmark items cover, and which items they are."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return find_items(docs, items).select(
        "doc.doc_id", "n_words", hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))
