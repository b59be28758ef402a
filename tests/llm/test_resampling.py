"""Weights, noise and the draw equal a plain computation over small texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from spendscope.llm import resampling
from tests.llm.rows import ODD, documents, sentence


def _features(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _plain(texts, target, percent, least_words, longest, buckets):
    def totals(many):
        return Counter(zlib.crc32(f.encode()) % buckets for text in many for f in _features(text, longest)[1])

    corpus, wanted = totals(texts), totals(target)
    all_corpus, all_wanted = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in range(buckets)]
    rows, eligible = {}, []
    for i, text in enumerate(texts):
        words, features = _features(text, longest)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in features) // max(len(features), 1)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(features), weight, score, None]
        if len(words) >= least_words:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: len(eligible) * percent // 100], 1):
        rows[i][3] = rank
    return rows


def test_equals_a_plain_computation(spark):
    draw = random.Random(3)
    texts = ODD + ["Word " * 5000, "one TWO\tthree-4 " * 300] + ["the same text " * 9] * 40
    texts += [sentence(draw, draw.randint(1, 60), "abcde") for _ in range(300)]
    target = [None, "", *(sentence(draw, 40, "abc") for _ in range(20))]
    for longest, buckets in ((1, 10_000), (2, 97)):
        out = resampling.resample(
            documents(spark, texts, extra=True), documents(spark, target), percent=25, longest=longest, buckets=buckets
        )
        assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert {r[0]: list(r[1:]) for r in out.collect()} == _plain(texts, target, 25, 20, longest, buckets)


def test_bit_planes_sum_signed_gains():
    draw = np.random.default_rng(0)
    gains = draw.integers(-9000, 9000, 500)
    counts = draw.integers(0, 3000, (40, 500)) * (draw.random((40, 500)) < 0.1)
    assert (resampling.summed_gains(counts, *resampling.gain_planes(gains)) == counts @ gains).all()
    assert (resampling.summed_gains(counts, *resampling.gain_planes(gains * 0)) == 0).all()


def test_texts_like_the_target_are_drawn(spark):
    draw = random.Random(5)
    wanted, other = sentence(draw, 200).split(), sentence(draw, 200).split()
    texts = [" ".join(draw.choices(wanted if i % 10 == 0 else other, k=30)) for i in range(500)]
    out = resampling.resample(documents(spark, texts), documents(spark, [" ".join(draw.choices(wanted, k=6000))]))
    drawn = [r.doc_id for r in out.filter("rank is not null").collect()]
    assert len(drawn) == 50 and sum(i % 10 == 0 for i in drawn) >= 40


def test_repeated_and_no_rows(spark):
    docs = documents(spark, ["a b " * 20, None])
    assert resampling.resample(docs.unionAll(docs), docs, percent=100).filter("rank > 0").count() == 2
    assert resampling.resample(documents(spark, []), docs).count() == 0
    assert resampling.resample(docs, documents(spark, [])).count() == 2
    nameless = docs.selectExpr("cast(null as long) doc_id", "text")
    assert resampling.resample(nameless, docs, percent=100).filter("rank = 1").count() == 1
