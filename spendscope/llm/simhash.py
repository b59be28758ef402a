"""Near-duplicate documents by SimHash, searched by generalised pigeonholes.

Texts whose fingerprints differ in few bits are linked. The bits are grouped
into partitions, correlated bits together, and each partition gets its own
threshold: if the thresholds add up to the distance less the number of
partitions plus one, two linked fingerprints are within the threshold in at
least one partition. Dynamic programming picks the thresholds (and the number
of partitions) with the least estimated work for the fingerprints at hand.
Fingerprints that meet in a partition are then compared in full.

A value shared by very many fingerprints is not compared pair by pair: two
fingerprints are within two bits exactly if some number is within one bit of
both, so its fingerprints meet at those numbers, at most 65 in each place.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import components, tables

#: Fingerprints under one value that are compared with each other directly.
PAIRWISE_LIMIT = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's SimHash as a signed 64-bit integer; 0 if it has no words."""
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    size = min(shingle, len(found))
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]])[: len(found) - size + 1].tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": [fingerprint(t, shingle) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, bits long")


def bit_counts(marks: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j, for all i and j."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((64, 64))
        for batch in batches:
            raw = batch["bits"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
            ones = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += ones.T @ ones
        yield pd.DataFrame({"place": np.arange(64 * 64), "n": total.ravel().astype(np.int64)})

    rows = marks.select("bits").mapInPandas(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(64 * 64)
    out[rows["place"].to_numpy(int)] = rows["n"]
    return out.reshape(64, 64)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of almost equal size: each starts with
    a free bit and takes the free bits most correlated with it."""
    free, groups = list(range(64)), []
    for part in range(parts):
        size = 64 // parts + (part < 64 % parts)
        near = sorted(free, key=lambda bit: (-correlation[free[0], bit], bit))
        groups.append(sorted(near[:size]))
        free = [bit for bit in free if bit not in groups[-1]]
    return groups


def agreement(both: np.ndarray, total: float, group: list[int]) -> np.ndarray:
    """For each bit of a group, the chance that two fingerprints that agree
    on the bit before it agree on this one too."""
    chances = []
    for place, bit in enumerate(group):
        one = both[bit, bit] / total
        alone = one**2 + (1 - one) ** 2
        if place:
            last = group[place - 1]
            p11, q = both[last, bit] / total, both[last, last] / total
            table = np.array([p11, q - p11, one - p11, 1 - q - one + p11])
            alone = (table**2).sum() / (q**2 + (1 - q) ** 2)
        chances.append(min(max(alone, 0.05), 1.0))
    return np.array(chances)


def plan_probes(both: np.ndarray, total: float, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, at the least estimated work.

    The work of a group at a threshold is the rows it sends out, one for each
    value within the threshold, and the pairs expected to meet there. A group
    with threshold -1 is not searched.
    """
    total = max(total, 1.0)
    spread = np.sqrt(np.clip(np.diag(both) / total * (1 - np.diag(both) / total), 1e-9, None))
    ones = np.diag(both) / total
    correlation = np.abs((both / total - np.outer(ones, ones)) / np.outer(spread, spread))
    best: tuple[float, list] = (math.inf, [])
    for parts in range(1, distance + 2):
        states = {0: (0.0, [])}
        groups = group_bits(correlation, parts)
        for group in groups:
            chance = agreement(both, total, group)
            differing = np.poly1d([1.0])
            for ratio in (1 - chance) / chance:
                differing = differing * np.poly1d([ratio, 1.0])
            ways = differing.coeffs[::-1]
            after = {}
            for spent, (work, chosen) in states.items():
                for threshold in range(-1, distance + 1):
                    sent = sum(math.comb(len(group), k) for k in range(threshold + 1))
                    meet = np.prod(chance) * sum(ways[: threshold + 1])
                    value = work + total * sent + total * total / 2 * meet
                    if value < after.get(spent + threshold, (math.inf,))[0]:
                        after[spent + threshold] = (value, [*chosen, threshold])
            states = after
        work, chosen = states.get(distance - parts + 1, (math.inf, []))
        if work < best[0]:
            best = (work, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def _signed(bits: Iterable[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << 64) if value >> 63 else value


def _within(value: Column, bits: list[int], threshold: int) -> Column:
    """All values that differ from the given one in up to ``threshold`` of the bits."""
    flips = {frozenset()}
    for _ in range(threshold):
        flips |= {flip ^ {bit} for flip in flips for bit in bits}
    masks = F.array(*[F.lit(_signed(flip)).cast("long") for flip in sorted(flips, key=sorted)])
    return F.transform(masks, value.bitwiseXOR)


def linked_fingerprints(marks: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the ids of fingerprints within ``distance``
    bits (2 at most). ``marks`` has one row (``bits``, ``id``) per distinct
    fingerprint. In a value shared by more than ``PAIRWISE_LIMIT`` of them,
    some linked pairs are only connected through others."""
    if distance not in (1, 2):
        raise ValueError("the distance must be 1 or 2")
    both = bit_counts(marks)
    plan = plan_probes(both, float(marks.count()), distance)
    probes = F.array(
        *[
            F.struct(F.lit(part).alias("part"), _within(F.col("bits").bitwiseAND(F.lit(_signed(group))), group, threshold).alias("values"))
            for part, (group, threshold) in enumerate(plan)
        ]
    )
    sent = (
        marks.select("id", "bits", F.explode(probes).alias("probe"))
        .select("id", "bits", "probe.part", F.explode("probe.values").alias("value"))
    )
    crowded = sent.groupBy("part", "value").count().filter(F.col("count") > PAIRWISE_LIMIT).select("part", "value")
    small = (
        sent.join(crowded, ["part", "value"], "left_anti")
        .groupBy("part", "value")
        .agg(F.collect_list(F.struct("id", "bits")).alias("near"))
        .filter(F.size("near") > 1)
        .select(F.explode("near").alias("one"), "near")
        .select(
            F.col("one.id").alias("a"),
            F.explode(
                F.filter(
                    "near",
                    lambda other: (other["id"] < F.col("one.id"))
                    & (F.bit_count(other["bits"].bitwiseXOR(F.col("one.bits"))) <= distance),
                )
            ).alias("two"),
        )
        .select("a", F.col("two.id").alias("b"))
    )
    return small.unionAll(_links_by_midpoint(sent.join(crowded, ["part", "value"], "left_semi").select("id", "bits").distinct(), distance))


def _links_by_midpoint(marks: DataFrame, distance: int) -> DataFrame:
    """Links of fingerprints through the numbers within one bit of them. At
    distance 1, a link must join a fingerprint and the number itself."""
    met = (
        marks.select("id", "bits", F.explode(_within(F.col("bits"), list(range(64)), 1)).alias("middle"))
        .groupBy("middle")
        .agg(F.min("id").alias("b"), F.min(F.when(F.col("bits") == F.col("middle"), F.col("id"))).alias("own"), F.collect_list("id").alias("ids"))
        .filter(F.size("ids") > 1)
    )
    centre = F.col("b") if distance == 2 else F.col("own")
    return met.select(F.explode("ids").alias("a"), centre.alias("b")).filter("a <> b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``bits`` (the fingerprint) and ``component_id``, the
    smallest document id that links lead to, for every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts
    without words, NULL included, share fingerprint 0 and are linked like any
    others. Repeated rows come back as often as given; an empty table gives
    no rows.
    """
    marked = tables.settled(fingerprints(docs, shingle))
    marks = tables.settled(marked.groupBy("bits").agg(F.min("doc_id").alias("id")))
    roots = components.component_roots(linked_fingerprints(marks, distance))
    grouped = marks.join(roots, marks["id"] == roots["node"], "left").select(
        F.col("bits").alias("same_bits"), F.coalesce("root", "id").alias("component_id")
    )
    return marked.join(grouped, F.col("bits") == F.col("same_bits")).select("doc_id", "bits", "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(tables.documents(spark, sf_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    first = near_duplicate_groups(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)
