"""The corpus pipeline: every stage acts on what its predecessor kept."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from nubila.llm.common import saved
from nubila.sources.tables import read_table


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_stages_keep_good_documents_once(spark, small_dir):
    documents = read_table(spark, small_dir, "documents")
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, small_dir), "test-stage")
        kept[name] = docs.collect()
        if name != "pieces":
            assert sorted(docs.columns) == sorted(documents.columns)
    ids = {name: {r["doc_id"] for r in rows} for name, rows in kept.items()}
    assert ids["quality rules"] >= ids["exact dedup"] >= ids["near dedup"] >= ids["source mix"] == ids["pieces"]
    texts = [r["text"].lower() for r in kept["exact dedup"]]
    assert len(texts) == len(set(texts)) and ids["near dedup"]
    assert all(len(r["text"].split()) >= 50 for r in kept["quality rules"])
    good = {r["doc_id"] for r in read_table(spark, small_dir, "labels").where("quality = 1").collect()}
    assert len(good & ids["quality rules"]) >= 0.8 * len(good)
