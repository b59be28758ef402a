"""Assign documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring, and a document belongs to the
next node clockwise from the hash of its id. A shard takes no more than its
capacity; documents that find it full continue clockwise to the next node
with room. With no slack the shards' row counts differ by at most one; with
slack, fewer documents leave their first shard and fewer move when the
number of shards changes.

The ring has a fixed number of cells. Only the row count of each cell reaches
the driver, which works out how many rows of a cell go to which shard; the
rows themselves are numbered within their cell and pick their share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.llm import tables

#: 2**16 cells of the ring: the driver holds one count for each.
RING_BITS = 16


def virtual_nodes(shards: int, per_shard: int) -> tuple[np.ndarray, np.ndarray]:
    """Ring cells of the virtual nodes in clockwise order, and their shards.
    A node's cell depends on its shard's number alone."""
    cells = np.concatenate(
        [np.random.default_rng([7, s]).integers(0, 1 << RING_BITS, per_shard) for s in range(shards)]
    )
    owner = np.repeat(np.arange(shards), per_shard)
    order = np.lexsort((owner, cells))
    return cells[order], owner[order]


def place_cells(counts: dict[int, int], shards: int, per_shard: int, slack: float) -> pd.DataFrame:
    """Rows ``first <= rank < last`` of each cell and the shard they go to,
    with the slot of the first of them in that shard."""
    total = sum(counts.values())
    if slack:
        free = [int(np.ceil((1 + slack) * total / shards))] * shards
    else:
        free = [total // shards + (s < total % shards) for s in range(shards)]
    node_cells, owner = virtual_nodes(shards, per_shard)
    used, out = [0] * shards, []
    for cell in sorted(counts):
        first, node = 0, int(np.searchsorted(node_cells, cell))
        while first < counts[cell]:
            shard = int(owner[node % len(owner)])
            take = min(counts[cell] - first, free[shard] - used[shard])
            if take:
                out.append((cell, first, first + take, shard, used[shard]))
                used[shard] += take
                first += take
            node += 1
    return pd.DataFrame(out, columns=["cell", "first", "last", "shard", "base"]).astype(
        {"cell": "int64", "first": "int64", "last": "int64", "shard": "int32", "base": "int64"}
    )


def shard_on_ring(docs: DataFrame, shards: int, per_shard: int = 100, slack: float = 0.0) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` per row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A size
    is the text's UTF-8 bytes plus 16; a NULL text has none, and the checksum
    of no bytes. Slots number a shard's rows from 0 without gaps. Rows that
    repeat a document id lie side by side on the ring. An empty table gives
    no rows.
    """
    spark = docs.sparkSession
    # Folding the hash's top bits keeps the cell non-negative.
    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - RING_BITS)
    counted = docs.groupBy(cell.alias("cell")).count().collect()
    placed = place_cells({r["cell"]: r["count"] for r in counted}, shards, per_shard, slack)
    shares = spark.createDataFrame(placed, "cell long, first long, last long, shard int, base long")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), cell.alias("cell")
    )
    in_cell = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id"), "doc_id", "text_crc32")
    rank = F.row_number().over(in_cell) - 1
    ranked = rows.withColumn("rank", rank.cast("long"))
    # A row per ring cell and overflow: bounded by the ring, not by the table.
    return ranked.join(
        F.broadcast(shares), (ranked["cell"] == shares["cell"]) & F.col("rank").between(F.col("first"), F.col("last") - 1)
    ).select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by at most one."""
    placed = shard_on_ring(tables.documents(spark, sf_dir), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
