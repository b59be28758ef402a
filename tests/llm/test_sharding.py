"""Ring shards are balanced, gapless and mostly stay when one is added."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from spendscope.llm import sharding
from tests.llm.rows import ODD, documents


def test_rows_are_balanced_and_numbered(spark):
    texts = ODD + ["copy of one text"] * 200 + [f"text {i}" for i in range(794)]
    rows = sharding.shard_on_ring(documents(spark, texts, extra=True), shards=40).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        slots[r.shard].append(r.slot)
    counts = [len(s) for s in slots.values()]
    assert len(counts) == 40 and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_slack_limits_load_and_movement(spark):
    docs = documents(spark, [None] * 20_000)
    before = {r.doc_id: r.shard for r in sharding.shard_on_ring(docs, 10, slack=0.25).collect()}
    after = {r.doc_id: r.shard for r in sharding.shard_on_ring(docs, 11, slack=0.25).collect()}
    assert max(Counter(before.values()).values()) <= 2500
    assert max(Counter(after.values()).values()) <= 2273
    moved = sum(before[i] != after[i] for i in before) / len(before)
    assert moved < 0.25


def test_repeated_and_no_rows(spark):
    docs = documents(spark, ["a", "b"])
    assert sharding.shard_on_ring(docs.unionAll(docs), 3).count() == 4
    assert sharding.shard_on_ring(documents(spark, []), 3).count() == 0
