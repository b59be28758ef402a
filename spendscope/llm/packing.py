"""Pack documents into fixed-length token sequences along a Hilbert curve.

Each text becomes a vector of hashed character 4-grams, projected to a few
dimensions and mapped to its place on a space-filling curve. A range sort by
that place puts similar documents next to each other, and each sorted part is
cut into sequences of equal length, so a sequence mostly holds related text.

The place is followed by a hash of the document id in the sort key: any
number of equal texts, which share one place, still spreads over many parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spendscope.llm import tables, tokens

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)

_HASH_BITS = 12
#: The curve fills a cube of 2**16 cells a side.
DIMENSIONS = 3
GRID_BITS = 16


def hashed_projection(texts: pd.Series, dimensions: int) -> np.ndarray:
    """Coordinates of each text: its normalised counts of hashed 4-grams
    times a fixed Gaussian matrix. Texts under four bytes lie at the origin."""
    matrix = np.random.default_rng(0).standard_normal((1 << _HASH_BITS, dimensions))
    points = np.zeros((len(texts), dimensions))
    for row, text in enumerate(texts):
        raw = np.frombuffer((text or "").lower().encode("utf-8"), np.uint8).astype(np.uint32)
        if len(raw) < 4:
            continue
        grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
        counts = np.bincount((grams * np.uint32(2654435761)) >> (32 - _HASH_BITS), minlength=1 << _HASH_BITS)
        points[row] = counts @ matrix / np.linalg.norm(counts)
    return points


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points on a grid of ``2**bits``
    cells a side (Skilling's transform, for all points at once)."""
    x = cells.astype(np.int64).copy()
    sides = x.shape[1]
    level = 1 << (bits - 1)
    while level > 1:
        mask = level - 1
        for i in range(sides):
            high = (x[:, i] & level) != 0
            swapped = np.where(high, 0, (x[:, 0] ^ x[:, i]) & mask)
            x[:, 0] ^= np.where(high, mask, swapped)
            x[:, i] ^= swapped
        level >>= 1
    for i in range(1, sides):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), np.int64)
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[:, -1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flip[:, None]
    place = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(sides):
            place = place << 1 | (x[:, i] >> bit & 1)
    return place


@F.pandas_udf(LongType())
def curve_place(texts: pd.Series) -> pd.Series:
    """Place of each text on the curve; coordinates beyond +-8 are clamped."""
    scaled = (hashed_projection(texts, DIMENSIONS) + 8) / 16 * (1 << GRID_BITS)
    return pd.Series(hilbert_place(np.clip(scaled, 0, (1 << GRID_BITS) - 1), GRID_BITS))


def _cut(pieces: list, lengths: list[int]) -> Iterator[list]:
    """The run of (doc_id, start, ids, doc_tokens) cut into sequences of the
    given lengths, which add up to the run's."""
    pieces = pieces[::-1]
    for room in lengths:
        taken = []
        while room:
            doc_id, start, ids, total = pieces.pop()
            have = len(ids) // 4
            if have > room:
                pieces.append((doc_id, start + room, ids[4 * room :], total))
                ids, have = ids[: 4 * room], room
            taken.append((doc_id, start, ids, total))
            room -= have
        yield taken


def pack_along_curve(docs: DataFrame, rank_path: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its ids followed by ``end_id``, so a NULL or empty text is
    that one id. Every id lies in exactly one piece. The last ids of a sorted
    part, fewer than ``length``, form sequences whose lengths are powers of
    two and need no padding. An empty table gives no rows; repeated rows are
    packed once each.
    """
    ordered = (
        docs.select("doc_id", "text")
        .withColumn("place", curve_place("text"))
        .withColumn("spread", F.xxhash64("doc_id"))
        .repartitionByRange("place", "spread")
        .sortWithinPartitions("place", "spread", "doc_id")
        .select("doc_id", "text")
    )
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tokens.CachedEncoder(rank_path)
        sequence = TaskContext.get().partitionId() << 33
        waiting, held = [], 0

        def rows(sequences):
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    yield doc_id, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset
                    offset += len(ids) // 4
                sequence += 1

        names = [column.split()[0] for column in PIECE_SCHEMA.split(", ")]
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = memoryview(encoder.ids(text or "") + end)
                waiting.append((doc_id, 0, ids, len(ids) // 4))
                held += len(ids) // 4
                full = held // length
                if full:
                    cut = list(_cut(waiting, [length] * full + [held % length]))
                    waiting = cut.pop()
                    held %= length
                    out.extend(rows(cut))
            yield pd.DataFrame(out, columns=names)
        powers = [1 << bit for bit in range(held.bit_length() - 1, -1, -1) if held >> bit & 1]
        yield pd.DataFrame(list(rows(_cut(waiting, powers))), columns=names)

    return ordered.mapInPandas(pack, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids."""
    return pack_along_curve(tables.documents(spark, sf_dir), tokens.rank_file())
