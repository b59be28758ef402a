"""Savings plans from the last 31 dates: machines to reserve and machines that
could be of a cheaper type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import planning
from spendscope.plans.cleaning import RECENT_DAYS_SQL, recent_days
from spendscope.plans.sqltext import fixed, norm, r
from spendscope.sources import tables


def commitment_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many machines of each type a company should reserve."""
    recent = recent_days(spark, sf_dir, [*planning.MACHINE_GROUP, "service", "is_reserved", "usage_hours"])
    return planning.commitment_plan(
        recent, tables.instance_rates(spark, sf_dir), tables.region_rates(spark, sf_dir)
    )


def rightsizing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each machine, the cheapest type that covers its recent load."""
    used = ["company", "cloud_provider", "service", "instance_type", "cpu_utilisation", "memory_utilisation", "cost_usd"]
    return planning.rightsizing_plan(recent_days(spark, sf_dir, used), tables.instance_rates(spark, sf_dir))


# ---------------------------------------------------------------- SQL ----

_MACHINES_SQL = f"SELECT * FROM ({RECENT_DAYS_SQL}) WHERE service NOT IN ('s3', 'blobstorage', 'ebs', 'manageddisks')"

# Tries every number of machines up to the busiest day's demand.
COMMITMENT_PLAN_SQL = f"""
WITH h AS (
  SELECT company, cloud_provider, instance_type, region, date, coalesce(sum({fixed('usage_hours', 2)}), 0) AS hours
  FROM ({_MACHINES_SQL})
  WHERE coalesce(is_reserved, false) = false AND company IS NOT NULL AND cloud_provider IS NOT NULL
    AND instance_type IS NOT NULL AND region IS NOT NULL
  GROUP BY ALL
),
g AS (SELECT company, cloud_provider, instance_type, region, max(hours) // 2400 + 1 AS most FROM h GROUP BY ALL),
o AS (SELECT *, unnest(generate_series(0, CAST(most AS BIGINT))) AS n FROM g),
c AS (
  SELECT company, cloud_provider, instance_type, region, n,
         sum(greatest(hours - 2400 * n, 0)) + 44640 * any_value(n) AS total
  FROM o JOIN h USING (company, cloud_provider, instance_type, region) GROUP BY ALL
),
b AS (
  SELECT company, cloud_provider, instance_type, region, arg_min(n, {{'total': total, 'n': n}}) AS machines, min(total) AS planned,
         max(total) FILTER (WHERE n = 0) AS on_demand
  FROM c GROUP BY ALL
),
t AS (SELECT {norm('cloud_provider')} AS prov, {norm('instance_type')} AS itype, price, is_default FROM instance_rates),
m AS (SELECT {norm('cloud_provider')} AS prov, {norm('region')} AS reg, cost_multiplier, is_default FROM region_rates),
p AS (
  SELECT b.*, coalesce(t.price, td.price) * coalesce(m.cost_multiplier, md.cost_multiplier) AS rate
  FROM b
  LEFT JOIN t ON b.cloud_provider = t.prov AND lower(b.instance_type) = t.itype
  LEFT JOIN (SELECT * FROM t WHERE is_default) td ON b.cloud_provider = td.prov
  LEFT JOIN m ON b.cloud_provider = m.prov AND b.region = m.reg
  LEFT JOIN (SELECT * FROM m WHERE is_default) md ON b.cloud_provider = md.prov
)
SELECT company, cloud_provider, instance_type, region, CAST(machines AS BIGINT) AS machines,
       on_demand / 1e2 * rate AS on_demand_cost, planned / 1e2 * rate AS planned_cost
FROM p WHERE machines >= 1
"""

RIGHTSIZING_PLAN_SQL = f"""
WITH w AS ({_MACHINES_SQL}),
l AS (
  SELECT resource_id, arg_max({{'company': company, 'prov': cloud_provider, 'type': instance_type}}, date) AS latest
  FROM w WHERE cloud_provider IS NOT NULL AND instance_type IS NOT NULL GROUP BY resource_id
),
q AS (
  SELECT resource_id, quantile_cont(cpu_utilisation, 0.95) AS cpu_p95, quantile_cont(memory_utilisation, 0.95) AS memory_p95,
         sum({fixed('cost_usd', 4)}) / (count(cost_usd) * 1e4) AS daily_cost
  FROM w GROUP BY resource_id
),
t AS (SELECT {norm('cloud_provider')} AS prov, instance_type, vcpu, ram, price FROM instance_rates),
f AS (
  SELECT q.*, l.latest.company AS company, l.latest.type AS current_type, t.instance_type AS new_type, t.price AS new_price, now.price
  FROM q JOIN l USING (resource_id)
  JOIN t now ON now.prov = l.latest.prov AND {norm('now.instance_type')} = lower(l.latest.type)
  JOIN t ON t.prov = now.prov AND t.price < now.price
    AND 0.8e0 * t.vcpu >= now.vcpu * cpu_p95 / 100 AND 0.8e0 * t.ram >= now.ram * memory_p95 / 100
),
b AS (SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY new_price, new_type) AS rn FROM f)
SELECT resource_id, company, current_type, new_type AS recommended_type, cpu_p95, memory_p95,
       {r('daily_cost * 30 * (1 - new_price / price)', 2)} AS est_monthly_savings
FROM b WHERE rn = 1 AND {r('daily_cost * 30 * (1 - new_price / price)', 2)} > 0
"""
