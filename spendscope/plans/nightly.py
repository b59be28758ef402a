"""The nightly chain: raw feed to clean rows, features, reports, anomaly
scores, forecasts and budget alerts, each stage reading the table the
stage before it published.

Every table is written as a new version and made current only once fully
written (see ``spendscope.sources.store``), so a stage that fails leaves
the tables published before it as they were, and a rerun simply redoes the
whole chain with fresh versions.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import anomalies, forecasting, spend
from spendscope.plans import anomaly, cleaning, forecast, reporting
from spendscope.sources import store, tables

log = logging.getLogger(__name__)


def run_chain(raw: DataFrame, root: str) -> DataFrame:
    """Run every stage over ``raw`` and publish its tables under ``root``.

    Returns one row per table (budget_alerts aside, whose size depends on
    the fitted model) with the row count read from the written table.
    """
    spark = raw.sparkSession
    counts: list[tuple[str, int]] = []

    clean = cleaning.publish_clean(raw, root)
    counts.append(("billing_clean", clean.count()))
    feats = cleaning.publish_features(clean, root)
    counts.append(("billing_features", feats.count()))
    for row in reporting.publish_reports(feats, root).collect():
        counts.append((row["table_name"], row["row_count"]))

    vec = store.publish(anomalies.resource_vectors(anomalies.recent_window(feats)), root, "resource_vectors")
    scores = anomaly.detect(vec, root)
    counts.append(("anomaly_scores", scores.count()))

    series = store.publish(spend.spend_series(spend.daily_spend_company(clean), spend.daily_spend_service(clean)),
                           root, "spend_series")
    fitted = store.publish(forecasting.fit_series(series), root, "forecast_fits")
    forecasts = forecast.publish_forecasts(fitted, root)
    counts.append(("forecasts", forecasts.count()))
    log.info("nightly chain published %s", ", ".join(f"{n}={c}" for n, c in counts))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def nightly_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole chain over the folder's raw feed; one row per table."""
    return run_chain(tables.billing_raw(spark, sf_dir), store.dataset_root(spark, sf_dir))
