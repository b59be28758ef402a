"""Runs equal those of a search over all periods."""

from __future__ import annotations

import random

from spendscope.llm import repetition
from tests.llm.rows import ODD, documents, sentence


def _all_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = period
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            if i - first >= period and i - first + period >= least:
                found.setdefault((first - period, i - first + period), period)
            i += i == first
    return sorted((start, length, period) for (start, length), period in found.items())


def _looping(draw):
    words = [draw.choice("abcdefgh"[: draw.choice([1, 2, 3, 8])]) for _ in range(draw.choice([5, 12, 40, 150, 400]))]
    for _ in range(draw.randrange(4)):
        first, period = draw.randrange(len(words)), draw.randint(1, len(words) // 2)
        for i in range(first + period, draw.randint(first, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_and_kept_words_equal_a_full_search(spark):
    draw = random.Random(8)
    texts = ODD + ["one\ttwo\n" * 50] + [" ".join(_looping(draw)) for _ in range(400)]
    out = repetition.collapse_repetition(documents(spark, texts, extra=True)).collect()
    assert len(out) == len(texts)
    for row in out:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = _all_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_very_long_texts():
    draw = random.Random(1)
    page = [w.encode() for w in sentence(draw, 40_000).split()]
    texts = [[b"x"] * 300_000, page * 5 + page[:7], ([b"x"] * 500 + [b"y"]) * 400]
    found = [[tuple(map(int, run)) for run in zip(*runs)] for runs in repetition.runs_of_texts(texts)]
    assert found[0] == [(0, 300_000, 1)]
    assert found[1] == [(0, 200_007, 40_000)]
    assert found[2] == sorted([(501 * i, 500, 1) for i in range(400)] + [(0, 501 * 400, 501)])


def test_description_names_the_longest_run(spark):
    texts = [" ".join(["a"] * 12 + ["b"] + ["c", "d"] * 6), "no run here", None]
    rows = repetition.describe_runs(repetition.collapse_repetition(documents(spark, texts))).orderBy("doc_id").collect()
    assert rows[0][:6] == (0, 2, 0, 12, 1, 12000)
    assert rows[1][:6] == (1, 0, None, None, None, None)
    assert rows[2].collapsed_sha256 == rows[2].runs_sha256 == rows[1].runs_sha256


def test_repeated_and_no_rows(spark):
    docs = documents(spark, ["a " * 12, None])
    assert repetition.collapse_repetition(docs.unionAll(docs)).count() == 4
    assert repetition.collapse_repetition(documents(spark, [])).count() == 0
