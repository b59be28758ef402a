"""Find benchmark passages in documents, tolerating replaced words.

A spaced seed hashes some word positions of a window and ignores the others,
so a window still meets its source when an ignored word was replaced. The
hashes of all benchmark windows are looked up for each window of each
document; around a hit the two texts are laid side by side and the longest
stretch with enough equal words is measured.

The benchmark is handled in blocks of bounded size, each sent to all tasks,
so documents are read once per block and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import tables, words

#: Word positions that count, of windows of 12: each seed ignores another third.
#: Together they meet any passage of 12 words with one word replaced, and of 14
#: with two; of 13 words with two replaced they miss 6 of the 78 placings.
SEEDS = ("001110011111", "101011101110", "111110100101", "110010111011", "101101111001")
SPAN = 12
SHORTEST = 5
#: Characters of benchmark text in one block.
BLOCK_CHARS = 4_000_000

OVERLAP_SCHEMA = "doc_id long, item_id long, first_word long, words long, equal_words long"


def seed_hashes(numbers: np.ndarray, seed: str) -> np.ndarray:
    """The hash of every window of the words under one seed."""
    count = len(numbers) - len(seed) + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.full(count, len(seed), np.uint64)
    for place in (i for i, used in enumerate(seed) if used == "1"):
        total = total * np.uint64(0x9E3779B97F4A7C15) + numbers[place : place + count]
    return words.mixed(total)


class SeedIndex:
    """The windows of a block of benchmark items by their seed hashes. Items
    shorter than a seed are looked up whole, if they have five words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item_id, words.word_hashes(text)) for item_id, text in items]
        short = {len(n) for _, n in self.items if SHORTEST <= len(n) < SPAN}
        self.seeds = [*SEEDS, *("1" * length for length in sorted(short))]
        found = [
            (seed_hashes(numbers, seed), item)
            for item, (_, numbers) in enumerate(self.items)
            for seed in self.seeds
            if len(seed) == min(SPAN, len(numbers))
        ]
        hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
        item = np.repeat([i for _, i in found], [len(h) for h, _ in found]).astype(np.int64)
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(h)) for h, _ in found)])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        # Most windows of a document stop at this table of the hashes' top bits.
        self.shift = np.uint64(64 - 22)
        self.present = np.zeros(1 << 22, bool)
        self.present[self.hashes >> self.shift] = True

    def alignments(self, numbers: np.ndarray) -> set[tuple[int, int]]:
        """(item, distance between the places in document and item) of all hits."""
        found = set()
        for seed in self.seeds:
            hashes = seed_hashes(numbers, seed)
            for at in np.flatnonzero(self.present[hashes >> self.shift]):
                low, high = np.searchsorted(self.hashes, hashes[at], "left"), np.searchsorted(self.hashes, hashes[at], "right")
                found.update((int(self.item[i]), int(at - self.place[i])) for i in range(low, high))
        return found


def longest_overlap(left: np.ndarray, right: np.ndarray, distance: int, similarity: float) -> tuple[int, int, int]:
    """First word in ``left``, length and equal words of the longest stretch,
    at the given distance between the texts, whose share of equal words
    reaches the similarity."""
    start = max(0, distance)
    size = min(len(left), len(right) + distance) - start
    equal = left[start : start + size] == right[start - distance : start - distance + size]
    same = np.concatenate([[0], np.cumsum(equal)])
    # A stretch reaches the similarity if the score is no lower at its end than
    # at its start; rounding makes equal scores equal.
    score = np.round(same - similarity * np.arange(size + 1), 6)
    firsts = np.searchsorted(-np.minimum.accumulate(score), -score)
    end = int(np.argmax(np.arange(size + 1) - firsts))
    first = int(firsts[end])
    return start + first, end - first, int(same[end] - same[first])


def find_overlaps(
    docs: DataFrame, items: DataFrame, least_words: int = 13, similarity: float = 0.8
) -> DataFrame:
    """One row per benchmark item found in a document: the stretch's first
    word in the document, its length and how many of its words are equal.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``. A stretch counts from ``least_words`` words on, or as the whole
    item if that is shorter. NULL and empty texts overlap nothing, nor do
    items under five words. Repeated rows give repeated results; an empty
    table gives none.
    """
    items = items.select("item_id", "text").filter("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))

    def block(number: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        plain = [(r["item_id"], r["text"]) for r in rows]

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = SeedIndex(plain)
            for batch in batches:
                out = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    numbers, best = words.word_hashes(text), {}
                    for item, distance in sorted(index.alignments(numbers)):
                        item_id, own = index.items[item]
                        first, length, equal = longest_overlap(numbers, own, distance, similarity)
                        if length >= min(least_words, len(own)) and equal > best.get(item, (0, 0, 0, 0, 0))[4]:
                            best[item] = (doc_id, item_id, first, length, equal)
                    out.extend(best.values())
                found = pd.DataFrame(out, columns=["doc_id", "item_id", "first_word", "words", "equal_words"])
                yield found.astype({"item_id": "Int64"})

        return docs.select("doc_id", "text").mapInPandas(search, OVERLAP_SCHEMA)

    return reduce(DataFrame.unionAll, map(block, range(blocks)))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, over all documents."""
    return find_overlaps(tables.documents(spark, sf_dir), tables.benchmark(spark, sf_dir))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = find_overlaps(docs, tables.benchmark(spark, sf_dir)).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
