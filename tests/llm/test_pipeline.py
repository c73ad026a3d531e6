"""The corpus pipeline stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
from keyflow.llm.storage import read_table

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_each_stage_keeps_the_columns_and_the_last_gives_tokens(spark):
    docs = read_table(spark, SMALL, "documents")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality classifier"](spark, docs, SMALL)
    single = stages["n-gram Jaccard join"](spark, docs.union(docs.selectExpr("doc_id + 100000", "text", "lang", "source", "n_chars")), SMALL)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    assert single.agg({"doc_id": "max"}).first()[0] < 100000
    tokens = corpus_pipeline.run(spark, SMALL)
    assert tokens.columns == ["doc_id", "n_tokens", "token_ids"] and tokens.where("n_tokens = 0").count() == 0


def test_stages_on_null_and_repeated_ids(spark):
    words, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(5, words, "a"), (3, words + " end", "a"), (3, other, "a"), (3, other, "a"), (None, words, "a"), (None, "alone here", None), (7, None, "b"), (8, "", "b")]
    docs = spark.createDataFrame([(i, text, "en", source, len(text or ""), "x", "y") for i, text, source in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, copies string, key string")
    stages = dict(corpus_pipeline.STAGES)
    single = stages["n-gram Jaccard join"](spark, docs, SMALL)
    assert sorted(((r.doc_id or 0, r.text or "") for r in single.collect())) == sorted([(3, words + " end"), (3, other), (0, "alone here"), (7, ""), (8, "")])
    for name in ("line dedup", "mixing sources"):
        got = stages[name](spark, docs, SMALL)
        assert got.columns == docs.columns and {r.doc_id for r in got.collect()} >= {3, None}
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.where("false"), SMALL).count() == 0, name
