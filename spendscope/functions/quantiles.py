"""Exact quantiles of many columns without gathering a column in one task.

Spark's exact ``percentile`` merges every distinct value of a column into
one task. Here ``percentile_approx`` finds a narrow value band around each
wanted rank (its rank error is bounded by n / accuracy); a second pass counts
the values below each band and histograms the values inside it; the exact
order statistics are then read from the band, which holds about
2 * margin * n values. A band that misses its rank is widened and read again.

Quantiles use linear interpolation between the order statistics at
0-based positions floor(p * (n - 1)) and the one after it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# percentile_approx accuracy; its rank error is at most n / ACCURACY.
ACCURACY = 100_000
# Half-width of the value band, as a fraction of n; well above the error.
MARGIN = 0.0005


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, v) rows of the non-NULL values of ``columns``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def list_quantile(values: Column, p: float) -> Column:
    """The interpolated quantile of a sorted array, NULL if it is empty. For
    lists whose length has a bound, such as one value per day."""
    at = p * (F.size(values) - 1)
    below = F.floor(at).cast("int")
    a, b = F.get(values, below), F.get(values, below + 1)
    return F.when(F.size(values) > 0, F.coalesce(a + (b - a) * (at - below), a))


def _between(a: float, b: float | None, part: float) -> float:
    return a if b is None or not part else a + (b - a) * part


def _ranks(df: DataFrame, columns: list[str], probs: list[float]) -> dict[tuple[str, float], tuple[int, int, float]]:
    """Per column with values and probability: the count, the 0-based position
    below the quantile and how far the quantile lies beyond it."""
    counts = df.agg(*[F.count(c).alias(c) for c in columns]).first()
    places = {(c, p): p * (counts[c] - 1) for c in columns if counts[c] for p in probs}
    return {key: (counts[key[0]], math.floor(at), at - math.floor(at)) for key, at in places.items()}


def _approximate(df: DataFrame, wanted: dict[tuple[str, float], list[float]], accuracy: int) -> dict:
    """``percentile_approx`` of each column at its own list of fractions."""
    if not wanted:
        return {}
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), [min(max(f, 0.0), 1.0) for f in at], accuracy) for (c, _), at in wanted.items()]
    ).first()
    return dict(zip(wanted, row))


def approximate_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int) -> dict[str, dict]:
    """Interpolated quantiles whose order statistics are off by at most
    n / ``accuracy`` ranks; the result is as that of ``exact_quantiles``."""
    ranks = _ranks(df, columns, probs)
    # The middle of a value's share of the ranks names that value.
    found = _approximate(df, {key: [(k + 0.5) / n, (k + 1.5) / n] for key, (n, k, _) in ranks.items()}, accuracy)
    return _collected(columns, probs, ranks, found)


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, dict]:
    """Exact interpolated quantiles of each column.

    Returns ``{column: {"count": n, p: value, ...}}``; a column without
    values gets count 0 and None for every p. The result is small (one
    value per column and probability) and is returned to the caller.
    """
    long = long_values(df, columns)
    ranks = _ranks(df, columns, probs)
    found, margin, missing = {}, MARGIN, ranks
    while missing:
        bands = _approximate(
            df, {key: [(k + 0.5) / n - margin, (k + 1.5) / n + margin] for key, (n, k, _) in missing.items()}, ACCURACY
        )
        picked = _order_statistics(long, [(c, p, missing[c, p][1], *band) for (c, p), band in bands.items()])
        for key, (below, a, b) in picked.items():
            n, k, _ = missing[key]
            if below <= k and a is not None and (b is not None or k + 1 == n):
                found[key] = (a, b)
        missing = {key: rank for key, rank in missing.items() if key not in found}
        margin *= 4
    return _collected(columns, probs, ranks, found)


def _collected(columns: list[str], probs: list[float], ranks: dict, found: dict) -> dict[str, dict]:
    stats = {c: {"count": 0, **{p: None for p in probs}} for c in columns}
    for (column, p), (n, _, part) in ranks.items():
        stats[column] |= {"count": n, p: _between(*found[column, p], part)}
    return stats


def _order_statistics(long: DataFrame, brackets) -> dict:
    """How many values lie below each (feature, p) bracket, and the values at
    0-based ranks k and k + 1 if the bracket reaches them."""
    spark = long.sparkSession
    spec = spark.createDataFrame(
        brackets, "feature string, p double, k long, lo double, hi double"
    )
    inside = F.col("v").between(F.col("lo"), F.col("hi"))
    # The bracket table has one row per column and probability.
    joined = long.join(F.broadcast(spec), "feature")
    below = joined.groupBy("feature", "p").agg(F.count_if(F.col("v") < F.col("lo")).alias("below"))
    band = joined.where(inside).groupBy("feature", "p", "k", "v").agg(F.count(F.lit(1)).alias("c"))
    order = Window.partitionBy("feature", "p").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = band.join(below, ["feature", "p"]).withColumn("cum", F.sum("c").over(order) + F.col("below"))
    rows = (
        ranked.groupBy("feature", "p")
        .agg(
            F.min("below").alias("below"),
            F.min(F.when(F.col("cum") >= F.col("k") + 1, F.col("v"))).alias("a"),
            F.min(F.when(F.col("cum") >= F.col("k") + 2, F.col("v"))).alias("b"),
        )
        .collect()
    )
    return {(r["feature"], r["p"]): (r["below"], r["a"], r["b"]) for r in rows}
