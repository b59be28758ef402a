"""Jobs on how spend moves: after the books close, from month to month and over
the same weekday of recent weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import movements
from spendscope.plans.cleaning import CLEAN_BILLING_SQL, CURRENT_DAYS_SQL, clean_rows, current_days
from spendscope.plans.sqltext import fixed, r


def month_close_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each company's monthly bill moved after the books closed."""
    return movements.month_close_drift(clean_rows(spark, sf_dir))


def spend_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each company's month-to-month change in spend, explained."""
    return movements.spend_change(current_days(spark, sf_dir, ["company", "cost_usd", "usage_hours"]))


def spend_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days on which a company's spend on a service jumps."""
    return movements.spend_spikes(current_days(spark, sf_dir, ["company", "service", "cost_usd"]))


# ---------------------------------------------------------------- SQL ----

_BILL_SQL = "SELECT * FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY resource_id, date ORDER BY ingested_at DESC, line_id DESC) = 1"

MONTH_CLOSE_DRIFT_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_BILLING_SQL}) WHERE resource_id IS NOT NULL),
f AS ({_BILL_SQL.format(rows="SELECT * FROM c")}),
e AS ({_BILL_SQL.format(rows="SELECT * FROM c WHERE ingested_at < CAST(last_day(date) + 4 AS TIMESTAMP)")}),
u AS (
  SELECT f.company, f.year, f.month, 0 AS closed, coalesce({fixed('f.cost_usd', 4)}, 0) AS final,
         CASE WHEN e.line_id IS NULL THEN 1 ELSE 0 END AS late, CASE WHEN e.line_id <> f.line_id THEN 1 ELSE 0 END AS restated
  FROM f LEFT JOIN e USING (resource_id, date)
  UNION ALL SELECT company, year, month, coalesce({fixed('cost_usd', 4)}, 0), 0, 0, 0 FROM e
)
SELECT company, year, month, sum(closed) / 1e4 AS closed_cost, sum(final) / 1e4 AS final_cost,
       (sum(final) - sum(closed)) / 1e4 AS drift, CAST(sum(late) AS BIGINT) AS late_days, CAST(sum(restated) AS BIGINT) AS restated_days
FROM u WHERE company IS NOT NULL GROUP BY company, year, month
"""

SPEND_CHANGE_SQL = f"""
WITH m AS (
  SELECT company, resource_id, year * 12 + month - 1 AS mon, coalesce(sum({fixed('cost_usd', 4)}), 0) AS cost,
         coalesce(sum({fixed('usage_hours', 2)}), 0) AS hours
  FROM ({CURRENT_DAYS_SQL}) WHERE company IS NOT NULL GROUP BY ALL
),
b AS (SELECT company, min(mon) AS first, max(mon) AS last FROM m GROUP BY company),
s AS (SELECT company, unnest(generate_series(first + 1, last)) AS mon FROM b),
p AS (
  SELECT coalesce(n.company, o.company) AS company, coalesce(n.mon, o.mon + 1) AS mon, n.cost AS cost, o.cost AS old,
         CASE WHEN n.cost IS NOT NULL AND o.cost IS NOT NULL
              THEN CASE WHEN o.hours > 0 THEN (n.hours - o.hours) * o.cost / CAST(o.hours AS DOUBLE) ELSE 0 END END AS usage
  FROM m n FULL JOIN m o ON n.company = o.company AND n.resource_id = o.resource_id AND n.mon = o.mon + 1
),
t AS (
  SELECT s.company, s.mon, coalesce(sum(old), 0) AS old, coalesce(sum(cost), 0) AS cost,
         coalesce(sum(cost) FILTER (WHERE old IS NULL), 0) AS started, -coalesce(sum(old) FILTER (WHERE cost IS NULL), 0) AS stopped,
         coalesce(sum(cost - old), 0) AS changed, coalesce(sum(usage), 0) AS usage
  FROM s LEFT JOIN p ON s.company = p.company AND s.mon = p.mon GROUP BY ALL
)
SELECT company, CAST(mon // 12 AS INTEGER) AS year, CAST(mon % 12 + 1 AS INTEGER) AS month, old / 1e4 AS previous_cost,
       cost / 1e4 AS cost, started / 1e4 AS started, stopped / 1e4 AS stopped, {r('usage / 1e4', 4)} AS usage_effect,
       {r('(changed - usage) / 1e4', 4)} AS rate_effect
FROM t
"""

SPEND_SPIKES_SQL = f"""
WITH c AS (SELECT company, service, resource_id, date, coalesce({fixed('cost_usd', 4)}, 0) AS cost
           FROM ({CURRENT_DAYS_SQL}) WHERE company IS NOT NULL AND service IS NOT NULL),
d AS (SELECT company, service, date, sum(cost) AS spend FROM c GROUP BY ALL),
f AS (SELECT company, service, min(date) AS first FROM d GROUP BY ALL),
weeks AS (SELECT unnest([7, 14, 21, 28]) AS back),
h AS (
  SELECT d.company, d.service, d.date, d.spend, max(coalesce(o.spend, 0)) AS high
  FROM d JOIN f USING (company, service) CROSS JOIN weeks LEFT JOIN d o ON o.company = d.company AND o.service = d.service AND o.date = d.date - CAST(back AS INTEGER)
  WHERE d.date >= f.first + 28 GROUP BY ALL
),
s AS (SELECT * FROM h WHERE 5 * spend > 6 * high),
i AS (
  SELECT s.company, s.service, s.date, c.resource_id, 4 * max(c.cost) - coalesce(sum(o.cost), 0) AS rise
  FROM s JOIN c USING (company, service, date) CROSS JOIN weeks
  LEFT JOIN c o ON o.company = c.company AND o.service = c.service AND o.resource_id = c.resource_id AND o.date = c.date - CAST(back AS INTEGER)
  GROUP BY ALL
),
t AS (SELECT * FROM i QUALIFY row_number() OVER (PARTITION BY company, service, date ORDER BY rise DESC, resource_id) = 1)
SELECT company, service, date, spend / 1e4 AS spend, high / 1e4 AS usual_high, resource_id AS top_resource, rise / 4e4 AS top_increase
FROM s JOIN t USING (company, service, date)
"""
