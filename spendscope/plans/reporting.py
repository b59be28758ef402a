"""Reporting jobs: the four dashboard tables and the spend and waste
roll-ups built on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import features as feature_ops
from spendscope.operators import reports
from spendscope.plans.cleaning import BILLING_FEATURES_SQL, CLEAN_BILLING_SQL, clean_rows, feature_rows
from spendscope.plans.sqltext import fixed, mean_half_even, norm, r
from spendscope.sources import store, tables

log = logging.getLogger(__name__)

REPORT_TABLES = ["resources", "daily_costs", "monthly_summary", "waste_summary"]


def report_frames(features: DataFrame) -> dict[str, DataFrame]:
    """The four reporting tables as plans over feature rows."""
    features = feature_ops.add_zero_request_flag(features)
    return {
        "resources": reports.resources_table(features),
        "daily_costs": reports.daily_costs(features),
        "monthly_summary": reports.monthly_summary(features),
        "waste_summary": reports.waste_summary(features),
    }


def publish_reports(features: DataFrame, root: str) -> DataFrame:
    """Publish the four reporting tables; returns table_name and row_count.

    Each table is a new version made visible at once, so readers never see
    a half-written report. Counts come from the written tables.
    """
    spark = features.sparkSession
    counts = []
    for name, frame in report_frames(features).items():
        written = store.publish(frame, root, name)
        counts.append((name, written.count()))
        log.info("%s: %d rows", name, counts[-1][1])
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh resources, daily_costs, monthly_summary and waste_summary from
    the feature rows in one run; one row per table with its row count."""
    root = store.dataset_root(spark, sf_dir)
    feats = store.publish(feature_rows(spark, sf_dir), root, "billing_features")
    return publish_reports(feats, root)


def resources_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One descriptive row per resource from its earliest feature row, published as ``resources``."""
    return store.publish(reports.resources_table(feature_rows(spark, sf_dir)), store.dataset_root(spark, sf_dir), "resources")


def daily_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 33-column daily cost report, published as a table."""
    return store.publish(reports.daily_costs(feature_rows(spark, sf_dir)), store.dataset_root(spark, sf_dir), "daily_costs")


def monthly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly spend, waste and utilisation per company, provider and service,
    published as a table."""
    return store.publish(reports.monthly_summary(clean_rows(spark, sf_dir)), store.dataset_root(spark, sf_dir), "monthly_summary")


def monthly_summary_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The monthly summary with sketched active-resource counts."""
    return reports.monthly_summary_approx(clean_rows(spark, sf_dir))


def company_monthly_waste(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Total and waste spend per company and month, with the waste share."""
    return reports.company_monthly_waste(clean_rows(spark, sf_dir))


def waste_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-resource waste report with estimated monthly savings, published as a table."""
    return store.publish(reports.waste_summary(feature_rows(spark, sf_dir)), store.dataset_root(spark, sf_dir), "waste_summary")


def savings_by_company_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Savings and spend per company and waste type."""
    return reports.savings_by_company_label(reports.waste_summary(feature_rows(spark, sf_dir)))


def top_savings_resources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten largest savings per company, ranked."""
    return reports.top_savings_resources(reports.waste_summary(feature_rows(spark, sf_dir)))


def label_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resources per waste label in each company's inventory."""
    return reports.label_mix(tables.resource_catalogue(spark, sf_dir))


def spend_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed overview overall, per company and per provider."""
    return reports.spend_overview(clean_rows(spark, sf_dir))


def resource_monthly_cost(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cost, days and rows per resource and month."""
    return reports.resource_monthly_cost(feature_rows(spark, sf_dir))


# ---------------------------------------------------------------- SQL ----

_COST = fixed("cost_usd", 4)
_WASTE = "(waste_label IS DISTINCT FROM 'normal')"

RESOURCES_SQL = f"""
SELECT resource_id, company, account_id, cloud_provider, service, instance_type, region, environment,
       team, is_reserved, storage_gb, waste_label
FROM (SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY date, line_id) AS rn
      FROM ({BILLING_FEATURES_SQL}))
WHERE rn = 1
"""

DAILY_COSTS_SQL = f"""
SELECT date, resource_id, company, cloud_provider, service, region, environment, team, usage_hours,
       cpu_utilisation, memory_utilisation, get_requests, cost_usd, waste_score, waste_label, cost_per_hour,
       rolling_7d_cost, rolling_30d_cost, cost_vs_30d_avg, idle_ratio, cpu_7d_avg, mem_7d_avg,
       overprov_signal, util_efficiency, weekend_cost, reservation_gap, zombie_signal, zero_req_7d_sum,
       year, month, day_of_week, is_weekend, quarter
FROM ({BILLING_FEATURES_SQL})
"""


def _monthly_sql(distinct: str) -> str:
    return f"""
SELECT company, cloud_provider, service, year, month, total_cost, total_waste_cost, avg_cpu, avg_memory,
       active_resources,
       {r('total_waste_cost / greatest(total_cost, 0.01) * 100.0', 2)} AS waste_pct
FROM (
  SELECT company, cloud_provider, service, year, month,
         coalesce(sum({_COST}), 0) / 1e4 AS total_cost,
         coalesce(sum({_COST}) FILTER (WHERE {_WASTE}), 0) / 1e4 AS total_waste_cost,
         {mean_half_even(f"sum({fixed('cpu_utilisation', 2)})", 'count(cpu_utilisation)', 2, 4)} AS avg_cpu,
         {mean_half_even(f"sum({fixed('memory_utilisation', 2)})", 'count(memory_utilisation)', 2, 4)} AS avg_memory,
         CAST({distinct} AS BIGINT) AS active_resources
  FROM ({CLEAN_BILLING_SQL})
  WHERE company IS NOT NULL AND cloud_provider IS NOT NULL AND service IS NOT NULL
  GROUP BY company, cloud_provider, service, year, month
)
"""


MONTHLY_SUMMARY_SQL = _monthly_sql("count(DISTINCT resource_id)")

COMPANY_MONTHLY_WASTE_SQL = f"""
SELECT company, year, month, total_cost, waste_cost,
       CASE WHEN total_cost <> 0 THEN 100.0 * waste_cost / total_cost END AS waste_pct
FROM (
  SELECT company, year, month, coalesce(sum({_COST}), 0) / 1e4 AS total_cost,
         coalesce(sum({_COST}) FILTER (WHERE {_WASTE}), 0) / 1e4 AS waste_cost
  FROM ({CLEAN_BILLING_SQL})
  WHERE company IS NOT NULL
  GROUP BY company, year, month
)
"""

WASTE_SUMMARY_SQL = f"""
SELECT resource_id, company, cloud_provider, service, environment, team, waste_label,
       total_cost, avg_daily_cost, avg_cpu, avg_memory, avg_waste_score, days_active, zombie_days,
       overprov_days, zero_req_days, weekend_cost, last_seen,
       {r('''CASE waste_label
               WHEN 'zombie_instance' THEN avg_daily_cost * 30 * 0.95e0
               WHEN 'overprovisioned' THEN avg_daily_cost * 30 * 0.40e0
               WHEN 'idle_storage' THEN avg_daily_cost * 30 * 0.90e0
               WHEN 'reservation_waste' THEN avg_daily_cost * 30 * 0.30e0
               WHEN 'dev_env_leak' THEN weekend_cost * (52.0e0 / 12.0e0)
               ELSE 0.0 END''', 2)} AS est_monthly_savings
FROM (
  SELECT resource_id, company, cloud_provider, service, environment, team, waste_label,
         coalesce(sum({_COST}), 0) / 1e4 AS total_cost,
         {mean_half_even(f'sum({_COST})', 'count(cost_usd)', 4, 4)} AS avg_daily_cost,
         {mean_half_even(f"sum({fixed('cpu_utilisation', 2)})", 'count(cpu_utilisation)', 2, 4)} AS avg_cpu,
         {mean_half_even(f"sum({fixed('memory_utilisation', 2)})", 'count(memory_utilisation)', 2, 4)} AS avg_memory,
         {mean_half_even(f"sum({fixed('waste_score', 4)})", 'count(waste_score)', 4, 4)} AS avg_waste_score,
         count(*) AS days_active, CAST(sum(zombie_signal) AS BIGINT) AS zombie_days,
         CAST(sum(overprov_signal) AS BIGINT) AS overprov_days,
         CAST(sum(zero_request_flag) AS BIGINT) AS zero_req_days,
         coalesce(sum({fixed('weekend_cost', 4)}), 0) / 1e4 AS weekend_cost, max(date) AS last_seen
  FROM ({BILLING_FEATURES_SQL})
  WHERE resource_id IS NOT NULL AND company IS NOT NULL AND cloud_provider IS NOT NULL
    AND service IS NOT NULL AND environment IS NOT NULL AND team IS NOT NULL AND waste_label IS NOT NULL
  GROUP BY resource_id, company, cloud_provider, service, environment, team, waste_label
)
"""

SAVINGS_BY_COMPANY_LABEL_SQL = f"""
SELECT company, waste_label, count(DISTINCT resource_id) AS resources, count(*) AS entries,
       coalesce(sum({fixed('total_cost', 4)}), 0) / 1e4 AS total_cost,
       sum({fixed('est_monthly_savings', 2)}) / 1e2 AS est_monthly_savings
FROM ({WASTE_SUMMARY_SQL})
GROUP BY company, waste_label
"""

TOP_SAVINGS_RESOURCES_SQL = f"""
SELECT company, CAST(rank AS INTEGER) AS rank, resource_id, cloud_provider, service, environment, team,
       waste_label, est_monthly_savings, total_cost
FROM (
  SELECT *, row_number() OVER (PARTITION BY company ORDER BY est_monthly_savings DESC, resource_id,
         cloud_provider, service, environment, team, waste_label) AS rank
  FROM ({WASTE_SUMMARY_SQL}) WHERE est_monthly_savings > 0
) WHERE rank <= 10
"""

LABEL_MIX_SQL = f"""
WITH c AS (SELECT {norm('company')} AS company, {norm('waste_label')} AS waste_label FROM resource_catalogue),
g AS (SELECT company, waste_label, count(*) AS resources FROM c GROUP BY company, waste_label),
t AS (SELECT company, count(*) AS n FROM c GROUP BY company)
SELECT g.company, g.waste_label, g.resources, 100.0 * g.resources / t.n AS share_pct
FROM g JOIN t USING (company)
WHERE g.waste_label IS NOT NULL
ORDER BY g.company, g.resources DESC, g.waste_label
"""

SPEND_OVERVIEW_SQL = f"""
WITH c AS ({CLEAN_BILLING_SQL}),
parts AS (
  SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS name, count(*) AS rows,
         count(DISTINCT resource_id) AS resources, min(date) AS first_date, max(date) AS last_date,
         coalesce(sum({_COST}), 0) AS s, coalesce(sum({_COST}) FILTER (WHERE {_WASTE}), 0) AS w
  FROM c
  UNION ALL
  SELECT 'company', company, count(*), count(DISTINCT resource_id), min(date), max(date),
         coalesce(sum({_COST}), 0), coalesce(sum({_COST}) FILTER (WHERE {_WASTE}), 0)
  FROM c WHERE company IS NOT NULL GROUP BY company
  UNION ALL
  SELECT 'provider', cloud_provider, count(*), count(DISTINCT resource_id), min(date), max(date),
         coalesce(sum({_COST}), 0), coalesce(sum({_COST}) FILTER (WHERE {_WASTE}), 0)
  FROM c WHERE cloud_provider IS NOT NULL GROUP BY cloud_provider
)
SELECT scope, name, rows, resources, first_date, last_date, s / 1e4 AS total_cost, w / 1e4 AS waste_cost,
       CASE WHEN s <> 0 THEN 100.0 * (w / 1e4) / (s / 1e4) END AS waste_pct
FROM parts
"""

RESOURCE_MONTHLY_COST_SQL = f"""
SELECT resource_id, year, month, coalesce(sum({_COST}), 0) / 1e4 AS monthly_cost,
       count(DISTINCT date) AS days, count(*) AS rows
FROM ({BILLING_FEATURES_SQL})
GROUP BY resource_id, year, month
"""
