"""Jobs on what resources were and who owned them: dated attribute versions and
costs per team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import ownership
from spendscope.plans.cleaning import CURRENT_DAYS_SQL, current_days
from spendscope.plans.sqltext import fixed, norm
from spendscope.sources import tables


def resource_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each resource's attributes as dated versions, to read past spend with
    the tags valid then."""
    return ownership.resource_history(current_days(spark, sf_dir, ownership.TRACKED))


def team_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly spend per company and owning team, missing team tags filled."""
    current = current_days(spark, sf_dir, ["company", "team", "cost_usd"])
    return ownership.team_costs(current, tables.resource_catalogue(spark, sf_dir))


# ---------------------------------------------------------------- SQL ----

_KNOWN_SQL = ", ".join(
    f"last_value({c} IGNORE NULLS) OVER known AS {c}" for c in ownership.TRACKED
)

RESOURCE_HISTORY_SQL = f"""
WITH k AS (
  SELECT resource_id, date, {_KNOWN_SQL} FROM ({CURRENT_DAYS_SQL})
  WINDOW known AS (PARTITION BY resource_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
s AS (
  SELECT *, CASE WHEN row_number() OVER days = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER days" for c in ownership.TRACKED)}
            THEN 1 ELSE 0 END AS starts
  FROM k WINDOW days AS (PARTITION BY resource_id ORDER BY date)
),
v AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY resource_id ORDER BY date) AS INTEGER) AS version FROM s)
SELECT resource_id, version, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY resource_id ORDER BY version) - 1 AS valid_to, count(*) AS days,
       {", ".join(f"any_value({c}) AS {c}" for c in ownership.TRACKED)}
FROM v GROUP BY resource_id, version
"""

TEAM_COSTS_SQL = f"""
WITH k AS (
  SELECT *, last_value(team IGNORE NULLS) OVER (PARTITION BY resource_id ORDER BY date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS known
  FROM ({CURRENT_DAYS_SQL})
),
t AS (
  SELECT k.company, k.year, k.month, k.resource_id, {fixed('k.cost_usd', 4)} AS cost, k.team IS NULL AS filled,
         coalesce(k.known, {norm('c.team')}) AS team
  FROM k LEFT JOIN resource_catalogue c ON c.resource_id = k.resource_id
)
SELECT company, year, month, team, coalesce(sum(cost), 0) / 1e4 AS cost,
       coalesce(sum(cost) FILTER (WHERE filled), 0) / 1e4 AS filled_cost, count(DISTINCT resource_id) AS resources
FROM t WHERE company IS NOT NULL GROUP BY company, year, month, team
"""
