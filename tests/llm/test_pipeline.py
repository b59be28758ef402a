"""The corpus pipeline on a small table: each stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import documents, sentence


def test_stages_follow_each_other(spark, tmp_path):
    draw = random.Random(14)
    leak = sentence(draw, 40)
    texts = [sentence(draw, 150 + 20 * i) for i in range(12)]
    texts += [texts[0]] * 5 + [f"{sentence(draw, 100)} {leak}", None, "1234 5678"]
    folder = str(tmp_path)
    documents(spark, texts, extra=True).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(range(12))
