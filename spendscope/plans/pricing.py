"""Pricing and inventory jobs: rate-card cost, the billing calendar, gaps,
reconciliation, catalogue coverage, surrogate keys and waste scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import pricing
from spendscope.plans.cleaning import CLEAN_BILLING_SQL, clean_rows
from spendscope.plans.sqltext import fixed, norm, r
from spendscope.sources import tables

PRICE_COLUMNS = ["line_id", "resource_id", "date", "price", "multiplier", "type_fallback", "region_fallback", "priced_cost"]


def priced_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pricing.price_usage(
        clean_rows(spark, sf_dir), tables.instance_rates(spark, sf_dir), tables.region_rates(spark, sf_dir)
    )


def price_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each clean row priced from the rate cards."""
    return priced_rows(spark, sf_dir).select(*PRICE_COLUMNS)


def resource_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resource-days that should be billed over the billing period."""
    return pricing.resource_calendar(tables.resource_catalogue(spark, sf_dir))


def billing_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days a catalogued resource should have been billed but was not."""
    calendar = pricing.resource_calendar(tables.resource_catalogue(spark, sf_dir))
    return pricing.billing_gaps(calendar, clean_rows(spark, sf_dir))


def cost_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Billed against rate-card cost per resource and month."""
    return pricing.cost_reconciliation(priced_rows(spark, sf_dir))


def catalogue_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resources billed but not catalogued, and catalogued but never billed."""
    return pricing.catalogue_coverage(clean_rows(spark, sf_dir), tables.resource_catalogue(spark, sf_dir))


def resource_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stable surrogate resource keys with a collision flag."""
    return pricing.resource_keys(tables.resource_catalogue(spark, sf_dir))


def waste_score_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A recomputed waste score beside the feed's own."""
    return pricing.waste_score_estimate(clean_rows(spark, sf_dir))


# ---------------------------------------------------------------- SQL ----

PRICED_ROWS_SQL = f"""
WITH c AS ({CLEAN_BILLING_SQL}),
t AS (SELECT {norm('cloud_provider')} AS prov, {norm('instance_type')} AS itype, price, is_default FROM instance_rates),
g AS (SELECT {norm('cloud_provider')} AS prov, {norm('region')} AS reg, cost_multiplier, is_default FROM region_rates),
j AS (
  SELECT c.*, t.price AS card_price, td.price AS default_price,
         g.cost_multiplier AS card_mult, gd.cost_multiplier AS default_mult
  FROM c
  LEFT JOIN t ON c.cloud_provider = t.prov AND lower(c.instance_type) = t.itype
  LEFT JOIN (SELECT * FROM t WHERE is_default) td ON c.cloud_provider = td.prov
  LEFT JOIN g ON c.cloud_provider = g.prov AND c.region = g.reg
  LEFT JOIN (SELECT * FROM g WHERE is_default) gd ON c.cloud_provider = gd.prov
),
p AS (
  SELECT *, coalesce(card_price, default_price) AS cp, coalesce(card_mult, default_mult) AS cm,
         usage_hours IS NOT NULL AND coalesce(card_price, default_price) IS NOT NULL
           AND coalesce(card_mult, default_mult) IS NOT NULL AS priced
  FROM j
)
SELECT *,
  CASE WHEN priced THEN cp END AS price,
  CASE WHEN priced THEN cm END AS multiplier,
  CASE WHEN cp IS NOT NULL THEN card_price IS NULL END AS type_fallback,
  CASE WHEN cm IS NOT NULL THEN card_mult IS NULL END AS region_fallback,
  CASE WHEN priced THEN {r('''greatest(cp * cm * (CASE WHEN is_reserved THEN 0.60e0 ELSE 1.0e0 END) * usage_hours, 0.0)
        + CASE WHEN service IN ('s3', 'blobstorage', 'ebs', 'manageddisks') AND storage_gb <> 0
               THEN storage_gb * 0.023e0 / 30.0 ELSE 0.0 END''', 4)} END AS priced_cost
FROM p
"""

PRICE_USAGE_SQL = f"SELECT {', '.join(PRICE_COLUMNS)} FROM ({PRICED_ROWS_SQL})"

RESOURCE_CALENDAR_SQL = """
SELECT resource_id, CAST(d AS DATE) AS date
FROM resource_catalogue,
     LATERAL (SELECT unnest(generate_series(CAST(greatest(created_at, DATE '2024-01-01') AS TIMESTAMP),
                                            TIMESTAMP '2025-09-30', INTERVAL 1 DAY)) AS d)
WHERE created_at IS NOT NULL AND created_at <= DATE '2025-09-30'
"""

BILLING_GAPS_SQL = f"""
WITH cal AS ({RESOURCE_CALENDAR_SQL}),
b AS (SELECT DISTINCT resource_id, date FROM ({CLEAN_BILLING_SQL}) WHERE resource_id IS NOT NULL),
last AS (SELECT resource_id, max(date) AS last_date FROM b GROUP BY resource_id),
gaps AS (
  SELECT cal.resource_id, cal.date FROM cal JOIN last USING (resource_id)
  WHERE cal.date <= last.last_date
    AND NOT EXISTS (SELECT 1 FROM b WHERE b.resource_id = cal.resource_id AND b.date = cal.date)
)
SELECT g.resource_id, g.date,
       CAST((SELECT g.date - max(b.date) FROM b WHERE b.resource_id = g.resource_id AND b.date < g.date) AS INTEGER)
         AS days_since_previous
FROM gaps g
"""

COST_RECONCILIATION_SQL = f"""
SELECT resource_id, year, month, rows, billed / 1e4 AS billed_cost, priced / 1e4 AS priced_cost,
       unpriced_rows, (billed - priced) / 1e4 AS difference
FROM (
  SELECT resource_id, year, month, count(*) AS rows,
         coalesce(sum({fixed('cost_usd', 4)}), 0) AS billed,
         coalesce(sum({fixed('priced_cost', 4)}), 0) AS priced,
         count(*) FILTER (WHERE priced_cost IS NULL) AS unpriced_rows
  FROM ({PRICED_ROWS_SQL})
  WHERE resource_id IS NOT NULL
  GROUP BY resource_id, year, month
)
"""

CATALOGUE_COVERAGE_SQL = f"""
WITH b AS (SELECT resource_id, count(*) AS n, max(date) AS last_date
           FROM ({CLEAN_BILLING_SQL}) WHERE resource_id IS NOT NULL GROUP BY resource_id)
SELECT resource_id, 'untracked' AS status, n AS billed_rows, last_date AS last_billed
FROM b WHERE resource_id NOT IN (SELECT resource_id FROM resource_catalogue WHERE resource_id IS NOT NULL)
UNION ALL
SELECT resource_id, 'unbilled', CAST(0 AS BIGINT), CAST(NULL AS DATE)
FROM resource_catalogue WHERE resource_id IS NOT NULL AND resource_id NOT IN (SELECT resource_id FROM b)
"""

RESOURCE_KEYS_SQL = f"""
WITH k AS (
  SELECT company, {norm('company')} AS company_key, resource_id,
         CAST(row_number() OVER (PARTITION BY {norm('company')} ORDER BY resource_id) - 1 AS BIGINT) AS idx
  FROM resource_catalogue
), s AS (
  SELECT *, 'res-' || substr(md5('res-' || company_key || '-' || CAST(idx AS VARCHAR) || '-42'), 1, 10) AS surrogate_key
  FROM k
)
SELECT company, resource_id, idx, surrogate_key,
       count(*) OVER (PARTITION BY surrogate_key) > 1 AS collides
FROM s
"""

WASTE_SCORE_ESTIMATE_SQL = f"""
WITH c AS ({CLEAN_BILLING_SQL}),
i AS (SELECT *, CASE WHEN 1.0 - cpu_utilisation / 100.0 < 0 THEN 0.0 ELSE 1.0 - cpu_utilisation / 100.0 END AS ii,
              CASE WHEN 1.0 - memory_utilisation / 100.0 < 0 THEN 0.0 ELSE 1.0 - memory_utilisation / 100.0 END AS mm
      FROM c)
SELECT line_id, resource_id, date, waste_score,
       {r('''CASE WHEN 0.4e0 * ii + 0.35e0 * (ii * mm) + 0.25e0 * (CASE WHEN cpu_utilisation < 5 AND usage_hours >= 20 THEN 1 ELSE 0 END) > 1
               THEN 1.0
               ELSE 0.4e0 * ii + 0.35e0 * (ii * mm) + 0.25e0 * (CASE WHEN cpu_utilisation < 5 AND usage_hours >= 20 THEN 1 ELSE 0 END) END''', 4)}
         AS waste_score_est
FROM i
"""
