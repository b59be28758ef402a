"""Spend series and forecast jobs: daily series, the per-series model fit,
forecasts with intervals, and budget alerts from the forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import forecasting, spend
from spendscope.plans.cleaning import CLEAN_BILLING_SQL, clean_rows
from spendscope.plans.sqltext import fixed
from spendscope.sources import store

log = logging.getLogger(__name__)


def series_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean = clean_rows(spark, sf_dir)
    return spend.spend_series(spend.daily_spend_company(clean), spend.daily_spend_service(clean))


def daily_spend_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily spend series per company."""
    return spend.daily_spend_company(clean_rows(spark, sf_dir))


def daily_spend_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily spend per company and service, for series of 30 dates or more."""
    return spend.daily_spend_service(clean_rows(spark, sf_dir))


def spend_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every series to forecast, company and company-service level."""
    return series_rows(spark, sf_dir)


def fitted_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit all series once and publish the combined fit output."""
    root = store.dataset_root(spark, sf_dir)
    series = store.publish(series_rows(spark, sf_dir), root, "spend_series")
    return store.publish(forecasting.fit_series(series), root, "forecast_fits")


def publish_alerts(forecasts: DataFrame, root: str) -> DataFrame:
    """Publish the budget alerts that forecasts raise, also when there are none."""
    alerts = spend.budget_alerts(spend.monthly_forecast(forecasts), spend.budget_baseline(forecasts))
    return store.publish(alerts, root, "budget_alerts")


def publish_forecasts(fitted: DataFrame, root: str) -> DataFrame:
    """Publish forecasts and the budget alerts computed from them; log the
    horizon total per company and any failed series."""
    forecasts = store.publish(forecasting.forecast_rows(fitted), root, "forecasts")
    alerts = publish_alerts(forecasts, root)
    for row in spend.forecast_totals(forecasts).collect():
        log.info("90-day forecast %s: %.2f", row["company"], row["total_forecast"])
    for row in forecasting.fit_status(fitted).where("status = 'failed'").collect():
        log.warning("forecast failed for %s/%s/%s: %s", row["level"], row["company"], row["service"], row["reason"])
    log.info("budget alerts: %d", alerts.count())
    return forecasts


def forecast_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast every series 90 days ahead with a 90% interval; publishes
    forecasts and budget_alerts and returns the forecasts."""
    return publish_forecasts(fitted_series(spark, sf_dir), store.dataset_root(spark, sf_dir))


def forecast_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-series fit summary: status, points, noise level, changepoints."""
    return forecasting.fit_summary(fitted_series(spark, sf_dir))


def forecast_batch_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each series was fitted, skipped or failed, and why."""
    return forecasting.fit_status(fitted_series(spark, sf_dir))


def forecast_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interval checks per fitted series: coverage, width, ordering."""
    root = store.dataset_root(spark, sf_dir)
    forecasts = publish_forecasts(fitted_series(spark, sf_dir), root)
    return spend.forecast_intervals(forecasts, store.read_published(spark, root, "spend_series"))


def forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out accuracy of the forecaster on the last 30 days of every
    series: error, percentage error and interval coverage."""
    return forecasting.backtest(series_rows(spark, sf_dir))


def forecast_budget_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Budget alerts from the fitted company forecasts."""
    forecasts = forecast_spend(spark, sf_dir)
    return spend.budget_alerts(spend.monthly_forecast(forecasts), spend.budget_baseline(forecasts))


# ---------------------------------------------------------------- SQL ----

DAILY_SPEND_COMPANY_SQL = f"""
SELECT company, date AS ds, coalesce(sum({fixed('cost_usd', 4)}), 0) / 1e4 AS y
FROM ({CLEAN_BILLING_SQL}) WHERE company IS NOT NULL GROUP BY company, date
"""

DAILY_SPEND_SERVICE_SQL = f"""
SELECT company, service, company || '__' || service AS key, ds, y
FROM (
  SELECT company, service, date AS ds, coalesce(sum({fixed('cost_usd', 4)}), 0) / 1e4 AS y,
         count(*) OVER (PARTITION BY company, service) AS points
  FROM ({CLEAN_BILLING_SQL}) WHERE company IS NOT NULL AND service IS NOT NULL
  GROUP BY company, service, date
) WHERE points >= 30
"""

SPEND_SERIES_SQL = f"""
SELECT 'company' AS level, company, 'ALL' AS service, company AS key, ds, y FROM ({DAILY_SPEND_COMPANY_SQL})
UNION ALL
SELECT 'service', company, service, key, ds, y FROM ({DAILY_SPEND_SERVICE_SQL})
"""
