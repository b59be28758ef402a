"""Resource vectors, robust scaling and anomaly score post-processing.

Scaler statistics are ten rows (one per model feature); they are computed
by distributed aggregations and then applied as literal constants in a
projection, so scaling costs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions import exact_mean, exact_sum, flag, half_even, scaled
from spendscope.functions.quantiles import approximate_quantiles, exact_quantiles
from spendscope.operators.features import BROADCAST_ROWS, LONGEST_WINDOW
from spendscope.schemas import MODEL_FEATURES
from spendscope.sources import store

# Days before the latest day that still count as recent (31 dates in all).
RECENT_DAYS = 30
# Whole months before the recent ones in which most resources have the lines of
# a full trailing window.
MONTHS_BEFORE = 2

ATTRIBUTES = ["company", "cloud_provider", "service", "environment", "team", "waste_label"]

# Source column and decimal places of each vector mean; the rolling CPU and
# memory features are re-based on the daily values.
VECTOR_SOURCES = {
    "cpu_7d_avg": ("cpu_utilisation", 2),
    "mem_7d_avg": ("memory_utilisation", 2),
    "cost_vs_30d_avg": ("cost_vs_30d_avg", 4),
    "idle_ratio": ("idle_ratio", 4),
    "zombie_signal": ("zombie_signal", 0),
    "zero_req_7d_sum": ("zero_req_7d_sum", 0),
    "overprov_signal": ("overprov_signal", 0),
    "util_efficiency": ("util_efficiency", 2),
    "reservation_gap": ("reservation_gap", 0),
    "waste_score": ("waste_score", 4),
}

SCALER_COLUMNS = ["feature", "position", "count", "q1", "median", "q3", "scale"]


def recent_window(features: DataFrame, as_of=None, days: int = RECENT_DAYS) -> DataFrame:
    """Feature rows of the last ``days + 1`` dates up to ``as_of``.

    Without ``as_of`` the anchor is the latest date in the table, read first.
    The date and its month are then literal filters, so a table laid out by
    year and month is read from the first month on.
    """
    as_of = as_of or features.agg(F.max("date")).first()[0]
    first = F.date_sub(F.lit(as_of), days)
    months = F.col("year") * 12 + F.col("month") >= F.year(first) * 12 + F.month(first)
    return features.where((F.col("date") >= first) & months)


def lines_of_recent_window(lines: DataFrame, as_of, days: int = RECENT_DAYS, date: str = "date") -> DataFrame:
    """The lines from which ``recent_window`` of the features up to ``as_of``
    can be built: whole months, and for every recent row the lines that its
    trailing windows look back on.

    Resources with few lines in the months just before keep all their lines.
    Lines that are not cleaned yet name their parsed ``date`` column.
    """
    store.ensure_checkpoint_dir(lines.sparkSession)
    at, day = F.year(date) * 12 + F.month(date), F.date_sub(F.lit(as_of), days)
    first = F.year(day) * 12 + F.month(day)
    begin = first - MONTHS_BEFORE
    counts = lines.groupBy("resource_id").agg(
        F.count_if(at >= first).alias("recent"),
        F.count_if((at >= begin) & (at < first)).alias("before"),
        F.count_if(at < begin).alias("older"),
    )
    slow = counts.where("recent > 0 AND older > 0").where(F.col("before") < LONGEST_WINDOW - 1)
    slow = slow.select("resource_id", F.lit(True).alias("_slow")).checkpoint(eager=True)
    count = slow.count()
    if not count:
        return lines.where(at >= begin)
    rows = lines.join(F.broadcast(slow) if count <= BROADCAST_ROWS else slow, "resource_id", "left")
    return rows.where((at >= begin) | F.col("_slow")).select(*lines.columns)


def _first_known(c: str) -> Column:
    """The value of ``c`` on the earliest row (by date, then line id) where it
    is not NULL; rows with NULL ordering are skipped by min_by."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("date", "line_id")))


def resource_vectors(recent: DataFrame) -> DataFrame:
    """One row per resource: exact means of the ten model features, average
    and total recent cost, and first known attributes."""
    aggs = []
    for name, (src, places) in VECTOR_SOURCES.items():
        aggs += [F.sum(scaled(F.col(src), places)).alias(f"_s_{name}"), F.count(src).alias(f"_n_{name}")]
    aggs += [F.sum(scaled(F.col("cost_usd"), 4)).alias("_s_cost"), F.count("cost_usd").alias("_n_cost")]
    aggs += [_first_known(c).alias(c) for c in ATTRIBUTES]
    agg = recent.groupBy("resource_id").agg(*aggs)
    cols = [F.col("resource_id")]
    for name, (_src, places) in VECTOR_SOURCES.items():
        cols.append(exact_mean(F.col(f"_s_{name}"), F.col(f"_n_{name}"), places).alias(name))
    cols.append(exact_mean(F.col("_s_cost"), F.col("_n_cost"), 4).alias("avg_daily_cost"))
    cols.append(F.coalesce(exact_sum(F.col("_s_cost"), 4), F.lit(0.0)).alias("total_30d_cost"))
    cols += [F.col(c) for c in ATTRIBUTES]
    return agg.select(*cols)


def scaler_stats(vectors: DataFrame, features: list[str] = MODEL_FEATURES, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Per feature: count, quartiles (linear interpolation) and the scale,
    the interquartile range or 1 when that is 0 or undefined.

    ``exact`` uses distributed exact order statistics; otherwise
    ``percentile_approx`` with rank error at most n / ``accuracy``.
    """
    spark = vectors.sparkSession
    probs = [0.25, 0.5, 0.75]
    if exact:
        q = exact_quantiles(vectors, features, probs)
    else:
        q = approximate_quantiles(vectors, features, probs, accuracy)
    rows = []
    for i, f in enumerate(features, start=1):
        q1, med, q3 = q[f][0.25], q[f][0.5], q[f][0.75]
        iqr = None if q1 is None or q3 is None else q3 - q1
        rows.append((f, i, int(q[f]["count"] or 0), q1, med, q3, 1.0 if not iqr else iqr))
    return spark.createDataFrame(
        rows, "feature string, position int, count bigint, q1 double, median double, q3 double, scale double"
    )


def apply_scaler(vectors: DataFrame, stats: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Scale each feature as (x - median) / scale; NULL becomes 0.

    The statistics table is tiny (one row per feature), so it is read once
    and folded into the projection as constants.
    """
    spec = {r["feature"]: (r["median"], r["scale"]) for r in stats.collect()}
    cols = [F.col(c) for c in (keep or ["resource_id"])]
    for f in MODEL_FEATURES:
        median, scale = spec[f]
        if median is None:
            cols.append(F.lit(0.0).alias(f))
        else:
            cols.append(F.coalesce((F.col(f) - F.lit(median)) / F.lit(scale), F.lit(0.0)).alias(f))
    return vectors.select(*cols)


def normalise_scores(raw: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Turn raw scores (lower is stranger) into 0-to-1 scores and a flag.

    anomaly_score = (raw - max) / (min - max + 1e-9), rounded half-even to
    four places, with -0 cleared; is_anomaly is 1 from ``threshold`` up.
    The extremes come from a one-row aggregation broadcast to every task.
    """
    bounds = raw.agg(F.min("raw_score").alias("_lo"), F.max("raw_score").alias("_hi"))
    score = half_even(
        (F.col("raw_score") - F.col("_hi")) / (F.col("_lo") - F.col("_hi") + F.lit(1e-9)), 4
    ) + F.lit(0.0)
    return (
        raw.join(F.broadcast(bounds), how="cross")
        .withColumn("anomaly_score", score)
        .withColumn("is_anomaly", flag(F.col("anomaly_score") >= F.lit(threshold)))
        .drop("_lo", "_hi")
    )


def anomaly_rate(scores: DataFrame) -> DataFrame:
    """Flagged resources, all resources and the flagged percentage."""
    agg = scores.agg(
        F.count_if(F.col("is_anomaly") == 1).alias("flagged"), F.count(F.lit(1)).alias("resources")
    )
    return agg.select(
        F.col("flagged").cast("long"),
        F.col("resources").cast("long"),
        F.when(
            F.col("resources") > 0, half_even(F.lit(100.0) * F.col("flagged") / F.col("resources"), 1)
        ).alias("pct"),
    )


def anomaly_by_label(scores: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """Mean anomaly score per waste label, to see whether the scores
    separate the kinds of waste from normal resources."""
    rows = scores
    if "waste_label" not in scores.columns:
        rows = scores.join(vectors.select("resource_id", "waste_label"), "resource_id")
    return (
        rows.where(F.col("waste_label").isNotNull())
        .groupBy("waste_label")
        .agg(
            F.count(F.lit(1)).alias("resources"),
            F.sum(scaled(F.col("anomaly_score"), 4)).alias("_s"),
            F.count("anomaly_score").alias("_n"),
        )
        .select(
            "waste_label",
            F.col("resources").cast("long"),
            exact_mean(F.col("_s"), F.col("_n"), 4, 3).alias("mean_score"),
        )
    )


def lines_of_flagged(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """All lines of the resources that ``scores`` flags.

    They are counted for query listeners. Spark moves no later filter before a
    count, so filters on cleaned text work on these lines only.
    """
    flagged = scores.where(F.col("is_anomaly") == 1).select("resource_id")
    few = flagged.count() <= BROADCAST_ROWS
    found = lines.join(F.broadcast(flagged) if few else flagged, "resource_id", "left_semi").select(*lines.columns)
    return found.observe("flagged", F.count(F.lit(1)).alias("lines"))


def anomaly_watchlist(scores: DataFrame, waste: DataFrame) -> DataFrame:
    """Flagged resources with their summed estimated monthly savings,
    strangest first."""
    savings = waste.groupBy("resource_id").agg(
        F.sum(scaled(F.col("est_monthly_savings"), 2)).alias("_save")
    )
    return (
        scores.where(F.col("is_anomaly") == 1)
        .join(savings, "resource_id", "left")
        .select(
            "resource_id",
            "company",
            "waste_label",
            "anomaly_score",
            F.coalesce(exact_sum(F.col("_save"), 2), F.lit(0.0)).alias("est_monthly_savings"),
        )
        .orderBy(F.desc("anomaly_score"), "resource_id")
    )
