"""Anomaly jobs: recent resource vectors, robust scaling, the isolation
forest and the scores built on it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import anomalies, cleanse, features, iforest, reports
from spendscope.plans.cleaning import BILLING_FEATURES_SQL
from spendscope.plans.sqltext import fixed
from spendscope.schemas import MODEL_FEATURES
from spendscope.sources import store, tables

log = logging.getLogger(__name__)

SCALER_TABLE = "anomaly_scaler"
FOREST_TABLE = "anomaly_forest"
# Names the folder of the current model; written after its two tables.
MODEL_TABLE = "anomaly_model"
SCORES_TABLE = "anomaly_scores"


def recent_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature rows of the last dates. Only the lines they depend on are cleaned;
    the latest date is read first."""
    parsed = cleanse.parse_days(tables.billing_raw(spark, sf_dir))
    billed = parsed.where(F.col("resource_id").isNotNull() & F.col("_day").isNotNull())
    latest = billed.agg(F.max("_day")).first()[0]
    lines = cleanse.clean_parsed(anomalies.lines_of_recent_window(billed, latest, date="_day"))
    return anomalies.recent_window(features.build_features(lines), latest)


def vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return anomalies.resource_vectors(recent_rows(spark, sf_dir))


def recent_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature rows of the last 31 dates of the table."""
    return recent_rows(spark, sf_dir)


def resource_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One feature vector per recently active resource."""
    return vectors(spark, sf_dir)


def scaler_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fitted robust scaler, published as a model table."""
    root = store.dataset_root(spark, sf_dir)
    vec = store.publish(vectors(spark, sf_dir), root, "resource_vectors")
    return store.publish(anomalies.scaler_stats(vec), root, SCALER_TABLE)


def robust_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectors centred on the median and divided by the interquartile range."""
    vec = store.publish(vectors(spark, sf_dir), store.dataset_root(spark, sf_dir), "resource_vectors")
    return anomalies.apply_scaler(vec, anomalies.scaler_stats(vec))


def robust_scale_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Robust scaling with approximate quartiles (rank error under 1%)."""
    vec = store.publish(vectors(spark, sf_dir), store.dataset_root(spark, sf_dir), "resource_vectors")
    return anomalies.apply_scaler(vec, anomalies.scaler_stats(vec, exact=False))


def fit_model(vec: DataFrame, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit scaler and forest on vectors, publish them as one model and return
    (stats, nodes, scaled)."""
    model = f"model-{store.new_version()}"
    stats = store.publish(anomalies.scaler_stats(vec), f"{root}/{model}", SCALER_TABLE)
    scaled = anomalies.apply_scaler(vec, stats)
    nodes = store.publish(iforest.fit_forest(scaled), f"{root}/{model}", FOREST_TABLE)
    store.publish(vec.sparkSession.createDataFrame([(model,)], "model string"), root, MODEL_TABLE)
    return stats, nodes, scaled


def detect(vec: DataFrame, root: str) -> DataFrame:
    """Score every resource vector with a newly fitted forest and publish
    anomaly_scores together with the model tables."""
    _stats, nodes, scaled = fit_model(vec, root)
    # Stored once: the extremes and the scores both come from these rows.
    raw = store.publish(iforest.score_forest(scaled, nodes), root, "anomaly_raw_scores")
    scored = anomalies.normalise_scores(raw).drop("raw_score")
    out = vec.join(scored, "resource_id").select(*vec.columns, "anomaly_score", "is_anomaly")
    written = store.publish(out, root, SCORES_TABLE)
    rate = anomalies.anomaly_rate(written).first()
    log.info("anomalies: %s of %s resources flagged (%s%%)", rate["flagged"], rate["resources"], rate["pct"])
    for row in anomalies.anomaly_by_label(written).collect():
        log.info("mean anomaly score %s: %s over %s resources", row["waste_label"], row["mean_score"], row["resources"])
    return written


def detect_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the robust scaler and the 200-tree isolation forest on recent
    resource vectors, score and flag every resource, and publish the scaler,
    the forest and anomaly_scores."""
    root = store.dataset_root(spark, sf_dir)
    vec = store.publish(vectors(spark, sf_dir), root, "resource_vectors")
    return detect(vec, root)


def isolation_forest_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The node table of a forest grown on the scaled vectors."""
    root = store.dataset_root(spark, sf_dir)
    vec = store.publish(vectors(spark, sf_dir), root, "resource_vectors")
    _stats, nodes, _scaled = fit_model(vec, root)
    return nodes


def isolation_forest_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw isolation scores of the scaled vectors under a fitted forest."""
    root = store.dataset_root(spark, sf_dir)
    vec = store.publish(vectors(spark, sf_dir), root, "resource_vectors")
    _stats, nodes, scaled = fit_model(vec, root)
    return iforest.score_forest(scaled, nodes)


def score_with_saved_model(vec: DataFrame, root: str) -> DataFrame:
    """Score vectors with the model last published under ``root``; nothing is
    refitted."""
    spark = vec.sparkSession
    model = store.read_published(spark, root, MODEL_TABLE).first()["model"]
    stats = store.read_published(spark, f"{root}/{model}", SCALER_TABLE)
    nodes = store.read_published(spark, f"{root}/{model}", FOREST_TABLE)
    scaled = anomalies.apply_scaler(vec, stats)
    return anomalies.normalise_scores(iforest.score_forest(scaled, nodes))


def score_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the resource vectors with the saved model of this data folder,
    fitting and saving one first only if none has been published."""
    root = store.dataset_root(spark, sf_dir)
    # Stored once, so a first model is fitted on the rows that are then scored.
    vec = store.publish(vectors(spark, sf_dir), root, "resource_vectors")
    if store.current_version(spark, root, MODEL_TABLE) is None:
        detect(vec, root)
    return score_with_saved_model(vec, root)


def anomaly_watchlist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagged resources with their estimated monthly savings. Only their lines
    are cleaned for the savings; most resources are not flagged."""
    scores = detect_anomalies(spark, sf_dir)
    lines = anomalies.lines_of_flagged(tables.billing_raw(spark, sf_dir), scores)
    waste = reports.waste_summary(features.build_features(cleanse.clean_billing(lines)))
    return anomalies.anomaly_watchlist(scores, waste)


# ---------------------------------------------------------------- SQL ----

RECENT_WINDOW_SQL = f"""
WITH f AS ({BILLING_FEATURES_SQL})
SELECT * FROM f WHERE date >= (SELECT max(date) FROM f) - INTERVAL 30 DAY
"""

_VEC = {
    "cpu_7d_avg": ("cpu_utilisation", 2), "mem_7d_avg": ("memory_utilisation", 2),
    "cost_vs_30d_avg": ("cost_vs_30d_avg", 4), "idle_ratio": ("idle_ratio", 4),
    "zombie_signal": ("zombie_signal", 0), "zero_req_7d_sum": ("zero_req_7d_sum", 0),
    "overprov_signal": ("overprov_signal", 0), "util_efficiency": ("util_efficiency", 2),
    "reservation_gap": ("reservation_gap", 0), "waste_score": ("waste_score", 4),
}
_VEC_COLS = ",\n       ".join(
    f"CASE WHEN count({src}) > 0 THEN sum({fixed(src, k)}) / (count({src}) * 1e{k}) END AS {name}"
    for name, (src, k) in _VEC.items()
)
_FIRST = ",\n       ".join(
    f"arg_min({c}, (date, line_id)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
    for c in ["company", "cloud_provider", "service", "environment", "team", "waste_label"]
)

RESOURCE_VECTORS_SQL = f"""
SELECT resource_id,
       {_VEC_COLS},
       CASE WHEN count(cost_usd) > 0 THEN sum({fixed('cost_usd', 4)}) / (count(cost_usd) * 1e4) END AS avg_daily_cost,
       coalesce(sum({fixed('cost_usd', 4)}), 0) / 1e4 AS total_30d_cost,
       {_FIRST}
FROM ({RECENT_WINDOW_SQL})
GROUP BY resource_id
"""

SCALER_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, {i} AS position, count({f}) AS count,
       quantile_cont({f}, 0.25) AS q1, quantile_cont({f}, 0.5) AS median, quantile_cont({f}, 0.75) AS q3,
       CASE WHEN coalesce(quantile_cont({f}, 0.75) - quantile_cont({f}, 0.25), 0) = 0 THEN 1.0
            ELSE quantile_cont({f}, 0.75) - quantile_cont({f}, 0.25) END AS scale
FROM ({RESOURCE_VECTORS_SQL})"""
    for i, f in enumerate(MODEL_FEATURES, start=1)
)

_SCALED = ",\n       ".join(
    f"coalesce(({f} - (SELECT median FROM s WHERE feature = '{f}')) / (SELECT scale FROM s WHERE feature = '{f}'), 0.0) AS {f}"
    for f in MODEL_FEATURES
)

ROBUST_SCALE_SQL = f"""
WITH v AS ({RESOURCE_VECTORS_SQL}), s AS ({SCALER_STATS_SQL})
SELECT resource_id,
       {_SCALED}
FROM v
"""
