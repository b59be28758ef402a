"""SimHash groups equal those of a plain all-pairs search."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from spendscope.llm import components, simhash
from tests.llm.rows import ODD, documents, sentence


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for white in "\t\n\x0b\x0c\r":
        lower = lower.replace(white, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(marks: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= distance and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_groups(spark):
    draw = random.Random(4)
    texts = list(ODD)
    for _ in range(12):
        words = sentence(draw, draw.choice([2, 40, 400])).split()
        for _ in range(6):
            edited = list(words)
            edited[draw.randrange(len(edited))] = "changed" + str(draw.randrange(3))
            texts.append(" ".join(edited).upper() if draw.random() < 0.2 else "\t".join(edited))
    texts += [texts[20]] * 30
    rows = simhash.near_duplicate_groups(documents(spark, texts, extra=True)).collect()
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.bits % (1 << 64) for r in rows} == marks
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(marks, 2)


@pytest.mark.parametrize("distance", [1, 2])
def test_crowded_values_lose_no_link(spark, distance):
    draw = random.Random(distance)
    centre = draw.getrandbits(64)
    found = {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(20)) for _ in range(250)}
    marks = dict(enumerate(sorted(found) + [draw.getrandbits(64) for _ in range(100)]))
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in marks.items()]
    table = spark.createDataFrame(signed, "bits long, id long")
    links = simhash.linked_fingerprints(table, distance)
    roots = {r.node: r.root for r in components.component_roots(links).collect()}
    assert {i: roots.get(i, i) for i in marks} == plain_groups(marks, distance)


@pytest.mark.parametrize("total", [10.0, 1e6, 1e10])
def test_thresholds_cover_every_pair(total):
    draw = np.random.default_rng(0)
    ones = (draw.random((500, 64)) < 0.5).astype(float)
    plan = simhash.plan_probes(ones.T @ ones * total / 500, total, 2)
    # Any two bits that differ leave some searched group within its threshold.
    for a in range(64):
        for b in range(64):
            assert any(len({a, b} & set(group)) <= threshold for group, threshold in plan)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901)], "a long, b long")
    roots = {r.node: r.root for r in components.component_roots(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 301)}, 901: 900}


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
