"""Fingerprints of texts and their edited copies against a plain version."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from spendscope.llm import fingerprinting
from tests.llm.rows import ODD, documents, sentence


def prose(draw: random.Random, words: int) -> str:
    anchors = fingerprinting.ANCHORS.split()
    return " ".join(draw.choice(anchors) if draw.random() < 0.3 else sentence(draw, 1) for _ in range(words))


def test_every_document_meets_the_next(spark):
    draw = random.Random(12)
    texts = ODD + [prose(draw, draw.randint(1, 300)) for _ in range(60)]
    texts += [texts[-1], texts[-1]]
    rows = {r.doc_id: r for r in fingerprinting.fingerprint_documents(documents(spark, texts, extra=True)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        own, changed = (set(fingerprinting.signatures(t).tolist()) for t in (text, edited))
        r = rows[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == (len(own & changed) / len(own | changed) if own | changed else 1.0)
        if len(text) > 500 and text != after:
            assert r.near_edited > r.near_next
    assert rows[len(texts) - 1].near_next == 1.0 and rows[len(texts) - 1].fingerprint == rows[len(texts) - 2].fingerprint


def test_one_edit_changes_little():
    draw = random.Random(15)
    for chains in range(1, 30):
        text = sentence(draw, 280).split()
        for i in range(chains):
            text[9 * i] = "the"
        edited = ["replaced", *text[1:]]
        left, right = (fingerprinting.signatures(" ".join(t)) for t in (text, edited))
        assert fingerprinting.likeness(left, right) > 0.75


def test_sizes_prune_the_comparison():
    left, right = np.arange(10, dtype=np.uint32), np.arange(5, 40, dtype=np.uint32)
    assert fingerprinting.likeness(left, right) == 5 / 40
    assert fingerprinting.likeness(left, right, least=0.5) == 0.0


def test_one_and_no_rows(spark):
    only = fingerprinting.fingerprint_documents(documents(spark, ["the one text of all"])).collect()
    assert len(only) == 1 and only[0].near_next == 1.0
    assert fingerprinting.fingerprint_documents(documents(spark, [])).count() == 0
