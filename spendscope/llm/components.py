"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm import tables


def _nearest(links: DataFrame) -> DataFrame:
    """Each link with ``low``, the smallest of its ``a`` and all that ``a`` is linked to."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(lowest, "a").withColumn("low", F.least("a", "low"))


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that
    is linked to a smaller one. ``links`` has two columns ``a`` and ``b``.

    In turn, each node hands its larger neighbours, then its smaller ones, to
    the smallest of them, until every component is a star; that takes a number
    of turns that grows with the logarithm of the longest path. Only a count
    and a checksum of the links reach the driver.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    seen = None
    while True:
        edges = tables.settled(edges)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _nearest(larger)
        edges = (
            smaller.select("b", "low").unionAll(smaller.select("a", "low")).toDF("a", "b").filter("a <> b").distinct()
        )
