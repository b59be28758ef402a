"""Benchmark passages are found with words replaced, and only those."""

from __future__ import annotations

import random

from spendscope.llm import decontamination
from tests.llm.rows import ODD, documents, sentence


def test_passages_are_found(spark):
    draw = random.Random(10)
    items = [sentence(draw, n) for n in (7, 14, 40, 60, 200)] + ODD
    texts = list(ODD) + [sentence(draw, 300) for _ in range(20)]
    wanted = set()
    for i, item in enumerate(items[:5]):
        words = item.split()
        if len(words) > 12:
            for place in range(5, len(words) - 5, 10):
                words[place] = "replaced"
        wanted.add((len(texts), i))
        texts.append(f"{sentence(draw, 50)}. {', '.join(words).upper()}! {sentence(draw, 50)}")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_overlaps(documents(spark, texts, extra=True), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted
    for r in found:
        size = len(items[r.item_id].split())
        assert r.first_word == 50 and r.words == size and r.equal_words >= 0.8 * size


def test_words_may_be_replaced_anywhere(spark):
    draw = random.Random(14)
    items = [sentence(draw, n) for n in (12, 14, 15, 18)]
    texts, wanted = [], set()
    for i, item in enumerate(items):
        size = len(item.split())
        # One word replaced, or two from 14 words on.
        for places in [{p, q} for p in range(size) for q in range(p, size) if p == q or size >= 14]:
            words = ["replaced" if p in places else word for p, word in enumerate(item.split())]
            wanted.add((len(texts), i, size, size - len(places)))
            texts.append(f"{sentence(draw, 20)} {' '.join(words)} {sentence(draw, 20)}")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_overlaps(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id, r.words, r.equal_words) for r in found} == wanted


def test_blocks_give_the_same(spark, monkeypatch):
    draw = random.Random(11)
    items = [sentence(draw, 30) for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [sentence(draw, 20) + " " + item for item in items])
    whole = sorted(decontamination.find_overlaps(docs, table).collect())
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1000)
    assert sorted(decontamination.find_overlaps(docs, table).collect()) == whole and len(whole) == 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_overlaps(documents(spark, ["a b c d e f"]), none).count() == 0
    assert decontamination.find_overlaps(documents(spark, []), none).count() == 0
