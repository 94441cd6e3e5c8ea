"""Small documents for the tests of the corpus operators. All texts are made up."""

from __future__ import annotations

import random

WORDS = [a + b for a in "ba ke li mo nu ra se ti vo zu".split() for b in "dan fel gor hin jul".split()]

DOCS = "doc_id long, text string, lang string, score double"  # score clashes with results' names


def prose(seed: int, words: int = 60) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) for _ in range(words))


def docs(spark, texts):
    """Rows from texts or (id, text) pairs; ids count from 0 where not given."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", 0.5) for i, t in rows], DOCS)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
