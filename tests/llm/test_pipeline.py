"""The corpus pipeline on a few made-up documents, stage by stage and as a whole."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import prose, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Read more about this and other things on our pages"


def page(seed, words=80):
    return prose(seed, words).capitalize() + "."


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    leaked = prose(9000, 40)
    texts = [(i, page(i)) for i in range(200)]
    texts += [(i, " | ".join(prose(i, 60).split())) for i in range(200, 230)]  # no prose
    texts += [(i, f"{page(i)}\n{FOOTER}") for i in range(230, 240)]
    texts += [(240 + i, page(5) + " More" * i) for i in range(4)]  # near copies of document 5
    texts += [(250, f"{page(250)} {leaked}"), (251, page(6)), (251, page(6))]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", leaked), ("b2", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, source):
    docs, ids = spark.read.parquet(f"{source}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = corpus_pipeline.stored(stage(spark, docs, source), f"test-{name}")
        assert docs.schema == before.schema or docs.columns == before.columns
        ids.append([i for i, in rows(docs, "doc_id")])
    quality, lines, copies, benchmark = ids
    assert not set(range(200, 230)) & set(quality) and len(set(range(200)) & set(quality)) >= 198
    assert lines == quality
    assert set(quality) - set(copies) <= {240, 241, 242, 243, 251} and 5 in copies and 240 not in copies
    assert len(copies) == len(set(copies))
    assert set(copies) - set(benchmark) == {250}
    texts = dict(rows(docs, "doc_id", "text"))
    assert [i for i in range(230, 240) if FOOTER in texts[i]] == [239]
    assert all(n == len(texts[i]) for i, n in rows(docs, "doc_id", "n_chars"))


def test_all_that_remains_is_packed(spark, source):
    packed = corpus_pipeline.run(spark, source)
    assert packed.select("doc_id").distinct().count() >= 205
    assert packed.groupBy("sequence_id").sum("length").selectExpr("max(`sum(length)`)").first()[0] <= 4096


def test_stages_take_nulls_and_empty_tables(spark, source):
    odd = table(spark, [(1, None), (2, ""), (None, "one"), (3, "word " * 30_000), (3, "word " * 30_000)])
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, source)
            assert found.count() <= docs.count() or found.columns != docs.columns
