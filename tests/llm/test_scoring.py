"""The network learns which words stand together."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from spendscope.llm import scoring, words
from tests.llm.rows import ODD, documents, sentence


def test_natural_order_scores_higher(spark):
    draw = random.Random(13)
    groups = [sentence(draw, 40).split() for _ in range(6)]
    texts = []
    for _ in range(300):
        # Each text keeps to the words of one group.
        own = draw.choice(groups)
        texts.append(" ".join(draw.choice(own) for _ in range(400)))
    mixed = [" ".join(draw.choice(draw.choice(groups)) for _ in range(400)) for _ in range(10)]
    docs = documents(spark, [*texts, *mixed, *ODD], extra=True).coalesce(1)
    rows = {r.doc_id: r for r in scoring.score_documents(docs, rounds=8).collect()}
    usual = sum(rows[i].per_word for i in range(300)) / 300
    assert all(rows[300 + i].per_word < usual - 0.2 for i in range(10))
    assert rows[310].n_words == 0 and rows[310].log_likelihood == 0 and rows[310].per_word is None
    assert len(rows) == 310 + len(ODD)


def test_empty_table(spark):
    assert scoring.score_documents(documents(spark, [])).count() == 0


def test_scores_equal_a_plain_computation(spark, monkeypatch):
    """Word by word, with counts from a Counter and few common words, so that
    most words share an entry."""
    draw = random.Random(3)
    known = sentence(draw, 3000).split()
    texts = [" ".join(draw.choices(known, range(len(known), 0, -1), k=60)) for _ in range(80)] + ODD
    docs = documents(spark, texts)
    docs = docs.unionAll(docs.filter("doc_id < 3"))
    vocabulary, shares = scoring.learn_vocabulary(scoring.count_words(docs), common=50)
    network = scoring.train_network(docs, vocabulary)
    monkeypatch.setattr(scoring, "learn_vocabulary", lambda counted: (vocabulary, shares))
    monkeypatch.setattr(scoring, "train_network", lambda *_: network)
    found = scoring.score_documents(docs).collect()
    assert len(found) == len(texts) + 3

    split = [words.word_hashes(text) for text in texts]
    counts = Counter(int(word) for text in [*split, *split[:3]] for word in text)
    common = set(sorted(counts, key=lambda word: (-counts[word], word if word < 1 << 63 else word - (1 << 64)))[:50])
    shared = Counter()
    for word, n in counts.items():
        if word not in common:
            shared[word >> (64 - scoring.SHARED_BITS)] += n
    for row in found:
        hashes = split[row.doc_id]
        codes = [scoring.EDGE, scoring.EDGE, *vocabulary.entries(hashes)[0], scoring.EDGE, scoring.EDGE]
        total = 0.0
        for i, word in enumerate(map(int, hashes)):
            around = np.array([[codes[i], codes[i + 1], codes[i + 3], codes[i + 4]]])
            total += float(network.log_chances(around, np.array([codes[i + 2]]))[0])
            if word not in common:
                total += math.log(counts[word] / shared[word >> (64 - scoring.SHARED_BITS)])
        assert row.n_words == len(hashes) and math.isclose(row.log_likelihood, total, rel_tol=1e-4, abs_tol=1e-4)

    # The probabilities of all entries at one place add up to one.
    around = np.repeat(np.array([codes[:1] * 4]), scoring.ENTRIES, axis=0)
    assert abs(np.exp(network.log_chances(around, np.arange(scoring.ENTRIES))).sum() - 1) < 1e-3


def test_rare_words_score_as_rare_at_every_size(spark):
    draw = random.Random(5)
    for size in (100, 1000):
        usual = sentence(draw, 200).split()
        texts = [" ".join(draw.choices(usual, k=50)) for _ in range(size)]
        # Other words in each text, none of which occurs twice.
        texts += [" ".join(f"{draw.getrandbits(60):x}" for _ in range(50)) for _ in range(size)]
        rows = {r.doc_id: r.per_word for r in scoring.score_documents(documents(spark, texts)).collect()}
        rare = sum(rows[size + i] for i in range(size)) / size
        # Half of all words are rare, each one of 50 * size.
        assert -math.log(100 * size) - 0.7 < rare < -math.log(50 * size) + 0.3
