"""Every stage of the corpus preparation on dirty and empty documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridlens.llm import unigram
from gridlens.llm.common import read, staged, word_count


@pytest.mark.parametrize("empty", [False, True])
def test_stages_hand_on_what_they_keep(spark, empty, monkeypatch):
    from test_corpus import vocabulary

    monkeypatch.setattr(unigram, "read_model", vocabulary)
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    # A column that some stage might want to use for itself.
    docs = read(spark, root, "documents").withColumn("_surplus", F.lit("mine"))
    docs = docs.limit(0) if empty else docs
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], root), "test-stage"))
    given, good, single, masked, mixed, encoded = results
    assert all(r.columns == docs.columns for r in results[:-1])
    if empty:
        assert encoded.count() == 0
        return
    assert 0 < good.count() < given.count() and good.exceptAll(given).count() == 0
    assert single.exceptAll(good).count() == 0
    assert single.groupBy("text").count().where("count > 1").count() == 0
    assert masked.count() == single.count()
    assert masked.where("text RLIKE '[A-Za-z0-9]@[A-Za-z0-9-]+[.][a-z]'").count() == 0
    assert mixed.groupBy("doc_id").count().where("count > 2").count() == 0
    words = {n: r.agg(F.sum(word_count(F.col("text")))).first()[0] for n, r in (("in", masked), ("out", mixed))}
    assert 1.3 < words["out"] / words["in"] < 1.7
    assert encoded.count() == mixed.count() and encoded.where("n_tokens != size(token_ids)").count() == 0
