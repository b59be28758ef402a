"""Cleaning jobs: clean rows, the cleaning audit, quarantine, feed dedupe,
duplicate resource-days and the feature table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import anomalies, cleanse, features, incremental
from spendscope.plans.sqltext import fixed, mean_half_even, norm, r
from spendscope.sources import store, tables

log = logging.getLogger(__name__)

# Clean tables are laid out by month and sorted by company, resource and day
# inside each file, without a global sort.
CLEAN_PARTITIONS = ["year", "month"]
CLEAN_FILE_ORDER = ["company", "resource_id", "date"]


def clean_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean rows of the folder's raw feed (not written)."""
    return cleanse.clean_billing(tables.billing_raw(spark, sf_dir))


def feature_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature rows of the folder's raw feed (not written)."""
    return features.build_features(clean_rows(spark, sf_dir))


def current_days(spark: SparkSession, sf_dir: str, columns: list[str]) -> DataFrame:
    """The current clean row of each resource and day, cut to its date,
    resource and ``columns`` before rows are shuffled."""
    return incremental.current_rows_by_resource(_billed(spark, sf_dir, columns))


def recent_days(spark: SparkSession, sf_dir: str, columns: list[str]) -> DataFrame:
    """As ``current_days``, for the last 31 dates of the feed."""
    return incremental.current_rows(anomalies.recent_window(_billed(spark, sf_dir, columns)))


def _billed(spark: SparkSession, sf_dir: str, columns: list[str]) -> DataFrame:
    keys = ["date", "year", "month", "resource_id", "line_id", "ingested_at"]
    return clean_rows(spark, sf_dir).where(F.col("resource_id").isNotNull()).select(*keys, *columns)


def feature_windows_skewed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature rows of the pooled feed, where one shared cluster holds a third
    of all lines and has many lines a day."""
    return features.build_features(cleanse.clean_billing(tables.pooled_billing(spark, sf_dir)))


def publish_clean(raw: DataFrame, root: str) -> DataFrame:
    """Clean ``raw`` and publish it as ``billing_clean``, counting during the
    write what cleaning saw: rows in, bad dates, credits, rows kept."""
    audit = Observation("cleaning")
    parsed = cleanse.parse_days(raw)
    ok = F.col("_day").isNotNull()
    observed = parsed.observe(
        audit,
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~ok).alias("bad_dates"),
        F.count_if(ok & (F.col("cost_usd") < 0)).alias("negative_costs"),
    )
    out = store.publish(
        cleanse.clean_parsed(observed), root, "billing_clean",
        partition_by=CLEAN_PARTITIONS, sort_within=CLEAN_PARTITIONS + CLEAN_FILE_ORDER,
    )
    m = audit.get
    log.info(
        "billing_clean: %s rows in, %s bad dates dropped, %s credits set to 0, %s kept",
        m.get("rows_in"), m.get("bad_dates"), m.get("negative_costs"),
        (m.get("rows_in") or 0) - (m.get("bad_dates") or 0),
    )
    return out


def publish_features(clean: DataFrame, root: str) -> DataFrame:
    """Build features from clean rows and publish ``billing_features``,
    counting the rows left out for a missing resource id."""
    audit = Observation("features")
    observed = clean.observe(audit, F.count_if(F.col("resource_id").isNull()).alias("null_resource_ids"))
    out = store.publish(
        features.build_features(observed), root, "billing_features",
        partition_by=CLEAN_PARTITIONS, sort_within=CLEAN_PARTITIONS + ["resource_id", "date", "line_id"],
    )
    log.info("billing_features: left out %s rows without resource_id", audit.get.get("null_resource_ids"))
    return out


def clean_billing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the raw feed and publish it as billing_clean; returns the table."""
    return publish_clean(tables.billing_raw(spark, sf_dir), store.dataset_root(spark, sf_dir))


def build_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add rolling per-resource signals to the clean rows and publish
    billing_features; returns the table."""
    return publish_features(clean_rows(spark, sf_dir), store.dataset_root(spark, sf_dir))


def cleaning_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row of cleaning counts over the raw feed."""
    return cleanse.cleaning_audit(tables.billing_raw(spark, sf_dir))


def quarantine_bad_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw rows cleaning or features cannot use, with the reason; published
    as billing_quarantine beside billing_clean."""
    rows = cleanse.quarantine_bad_rows(tables.billing_raw(spark, sf_dir))
    return store.publish(rows, store.dataset_root(spark, sf_dir), "billing_quarantine")


def dedupe_billing_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw feed with exact re-deliveries removed; published as
    billing_deduped."""
    rows = cleanse.dedupe_billing_feed(tables.billing_raw(spark, sf_dir))
    return store.publish(rows, store.dataset_root(spark, sf_dir), "billing_deduped")


def duplicate_resource_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resource-days billed more than once after cleaning."""
    return cleanse.duplicate_resource_days(clean_rows(spark, sf_dir))


# ---------------------------------------------------------------- SQL ----

_VALID_DATE_SQL = "regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL"


def _clip(col: str, lo, hi=None) -> str:
    if hi is None:
        return f"CASE WHEN {col} < {lo} THEN {lo} ELSE {col} END"
    return f"CASE WHEN {col} < {lo} THEN {lo} WHEN {col} > {hi} THEN {hi} ELSE {col} END"


CLEAN_BILLING_SQL = f"""
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, isodow(date) >= 6 AS is_weekend,
       CAST(weekofyear(date) AS INTEGER) AS week_num, CAST(quarter(date) AS INTEGER) AS quarter
FROM (
  SELECT line_id, CAST(strptime(date, '%Y-%m-%d') AS DATE) AS date, resource_id,
         {norm('company')} AS company, account_id, {norm('cloud_provider')} AS cloud_provider,
         {norm('service')} AS service, instance_type, {norm('region')} AS region,
         {norm('environment')} AS environment, {norm('team')} AS team, is_reserved,
         coalesce(CASE WHEN service IN ('S3', 'BlobStorage', 'EBS', 'ManagedDisks') THEN storage_gb END, 0.0) AS storage_gb,
         {_clip('usage_hours', '0.0', '24.0')} AS usage_hours,
         {_clip('cpu_utilisation', '0.0', '100.0')} AS cpu_utilisation,
         {_clip('memory_utilisation', '0.0', '100.0')} AS memory_utilisation,
         get_requests, {_clip('cost_usd', '0.0')} AS cost_usd, waste_score,
         {norm('waste_label')} AS waste_label, ingested_at
  FROM billing_raw
  WHERE {_VALID_DATE_SQL}
)
"""

CLEANING_AUDIT_SQL = f"""
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE NOT coalesce({_VALID_DATE_SQL}, false)) AS bad_dates,
       count(*) FILTER (WHERE coalesce({_VALID_DATE_SQL}, false) AND cost_usd < 0) AS negative_costs,
       count(*) - count(*) FILTER (WHERE NOT coalesce({_VALID_DATE_SQL}, false)) AS rows_kept,
       count(*) FILTER (WHERE NOT coalesce({_VALID_DATE_SQL}, false)) AS rows_dropped,
       count(*) FILTER (WHERE coalesce({_VALID_DATE_SQL}, false) AND resource_id IS NULL) AS null_resource_ids
FROM billing_raw
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT *, CASE WHEN NOT coalesce({_VALID_DATE_SQL}, false) THEN 'bad_date' ELSE 'null_resource_id' END AS reason
FROM billing_raw
WHERE NOT coalesce({_VALID_DATE_SQL}, false) OR resource_id IS NULL
"""

DEDUPED_BILLING_FEED_SQL = "SELECT DISTINCT ON (line_id) * FROM billing_raw"

DUPLICATE_RESOURCE_DAYS_SQL = f"""
SELECT resource_id, date, count(*) AS rows, count(DISTINCT line_id) AS lines,
       min(cost_usd) AS min_cost, max(cost_usd) AS max_cost,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ({CLEAN_BILLING_SQL}) c
WHERE resource_id IS NOT NULL
GROUP BY resource_id, date
HAVING count(*) > 1
"""

CURRENT_DAYS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_id, date ORDER BY ingested_at DESC, line_id DESC) AS rn
  FROM ({CLEAN_BILLING_SQL}) WHERE resource_id IS NOT NULL
) WHERE rn = 1
"""

RECENT_DAYS_SQL = f"""
WITH d AS ({CURRENT_DAYS_SQL})
SELECT * FROM d WHERE date >= (SELECT max(date) FROM d) - 30
"""

_W7 = "OVER (PARTITION BY resource_id ORDER BY date, line_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
_W30 = "OVER (PARTITION BY resource_id ORDER BY date, line_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"

BILLING_FEATURES_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_BILLING_SQL}) WHERE resource_id IS NOT NULL),
w AS (
  SELECT *,
    sum({fixed('cost_usd', 4)}) {_W7} AS s7, count(cost_usd) {_W7} AS n7,
    sum({fixed('cost_usd', 4)}) {_W30} AS s30, count(cost_usd) {_W30} AS n30,
    sum({fixed('cpu_utilisation', 2)}) {_W7} AS sc7, count(cpu_utilisation) {_W7} AS nc7,
    sum({fixed('memory_utilisation', 2)}) {_W7} AS sm7, count(memory_utilisation) {_W7} AS nm7,
    CAST(sum(CASE WHEN get_requests = 0 THEN 1 ELSE 0 END) {_W7} AS INTEGER) AS zero_req_7d_sum,
    coalesce(sum({fixed('cost_usd', 4)}) OVER (PARTITION BY resource_id, year, month) / 1e4, 0.0) AS monthly_cost
  FROM c
),
m AS (
  SELECT *, {mean_half_even('s7', 'n7', 4, 4)} AS rolling_7d_cost,
            {mean_half_even('s30', 'n30', 4, 4)} AS rolling_30d_cost,
            {mean_half_even('sc7', 'nc7', 2, 2)} AS cpu_7d_avg,
            {mean_half_even('sm7', 'nm7', 2, 2)} AS mem_7d_avg,
            CASE WHEN cpu_utilisation < 0.1 THEN 0.1 ELSE cpu_utilisation END AS a,
            CASE WHEN memory_utilisation < 0.1 THEN 0.1 ELSE memory_utilisation END AS b
  FROM w
)
SELECT line_id, date, resource_id, company, account_id, cloud_provider, service, instance_type, region,
       environment, team, is_reserved, storage_gb, usage_hours, cpu_utilisation, memory_utilisation,
       get_requests, cost_usd, waste_score, waste_label, ingested_at, year, month, day_of_week, is_weekend,
       week_num, quarter,
       CASE WHEN usage_hours > 0 THEN {r('cost_usd / usage_hours', 6)} ELSE 0.0 END AS cost_per_hour,
       rolling_7d_cost, rolling_30d_cost,
       CASE WHEN rolling_30d_cost > 0 THEN {r('cost_usd / rolling_30d_cost', 4)} ELSE 1.0 END AS cost_vs_30d_avg,
       CASE WHEN usage_hours > 0 THEN {r(_clip('(1.0 - cpu_utilisation / 100.0)', '0.0', '1.0'), 4)} ELSE 0.0 END AS idle_ratio,
       cpu_7d_avg, mem_7d_avg,
       CASE WHEN cpu_7d_avg < 30 AND mem_7d_avg < 40 AND usage_hours > 0 THEN 1 ELSE 0 END AS overprov_signal,
       {r('2.0 * a * b / (a + b)', 2)} AS util_efficiency,
       CASE WHEN is_weekend THEN {r('cost_usd', 4)} ELSE 0.0 END AS weekend_cost,
       CASE WHEN is_reserved AND usage_hours < 10 THEN 1 ELSE 0 END AS reservation_gap,
       CASE WHEN usage_hours >= 22 AND cpu_utilisation < 5 THEN 1 ELSE 0 END AS zombie_signal,
       CASE WHEN get_requests = 0 THEN 1 ELSE 0 END AS zero_request_flag,
       zero_req_7d_sum, monthly_cost
FROM m
"""

FEATURE_WINDOWS_SKEWED_SQL = BILLING_FEATURES_SQL.replace("FROM billing_raw", "FROM pooled_billing")
