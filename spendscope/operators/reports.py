"""Reporting tables over clean and feature rows.

Every aggregate sums fixed-point integers (costs at four decimals,
utilisation at two), so totals are exact and partial aggregation on the map
side never changes a result. Distinct counts are planned by Spark as a
two-level aggregation keyed by the resource first, which spreads a hot
company over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import exact_mean, exact_sum, half_even, normalise_text, scaled
from spendscope.operators.features import add_zero_request_flag

RESOURCE_COLUMNS = [
    "resource_id", "company", "account_id", "cloud_provider", "service", "instance_type",
    "region", "environment", "team", "is_reserved", "storage_gb", "waste_label",
]

DAILY_COST_COLUMNS = [
    "date", "resource_id", "company", "cloud_provider", "service", "region", "environment", "team",
    "usage_hours", "cpu_utilisation", "memory_utilisation", "get_requests", "cost_usd", "waste_score",
    "waste_label", "cost_per_hour", "rolling_7d_cost", "rolling_30d_cost", "cost_vs_30d_avg", "idle_ratio",
    "cpu_7d_avg", "mem_7d_avg", "overprov_signal", "util_efficiency", "weekend_cost", "reservation_gap",
    "zombie_signal", "zero_req_7d_sum", "year", "month", "day_of_week", "is_weekend", "quarter",
]

MONTHLY_KEYS = ["company", "cloud_provider", "service", "year", "month"]

WASTE_KEYS = ["resource_id", "company", "cloud_provider", "service", "environment", "team", "waste_label"]

# Share of a month's average daily cost that each kind of waste could save,
# over 30 days; dev environments left running save their weekend cost over
# 52/12 weeks a month.
SAVINGS_RATES = {
    "zombie_instance": 0.95,
    "overprovisioned": 0.40,
    "idle_storage": 0.90,
    "reservation_waste": 0.30,
}
WEEKS_PER_MONTH = 52 / 12


def is_waste() -> Column:
    """Any label but 'normal' is waste; a missing label counts as waste."""
    return ~F.col("waste_label").eqNullSafe("normal")


def _cost_s() -> Column:
    return scaled(F.col("cost_usd"), 4)


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def resources_table(features: DataFrame) -> DataFrame:
    """One row per resource: its 12 descriptive columns from its earliest row
    (by day, then line id), NULLs included.

    An aggregation picks the earliest row, so each task reduces its rows to
    one per resource before the shuffle.
    """
    first = F.min_by(F.struct(*RESOURCE_COLUMNS[1:]), F.struct("date", "line_id"))
    return (
        features.groupBy("resource_id")
        .agg(first.alias("r"))
        .select("resource_id", *[F.col(f"r.{c}").alias(c) for c in RESOURCE_COLUMNS[1:]])
    )


def daily_costs(features: DataFrame) -> DataFrame:
    """The 33 columns of the daily cost report, row for row."""
    return features.select(*DAILY_COST_COLUMNS)


def _monthly_aggs(distinct_resources: Column) -> list[Column]:
    cpu, mem = F.col("cpu_utilisation"), F.col("memory_utilisation")
    return [
        F.coalesce(F.sum(_cost_s()), F.lit(0)).alias("_cost"),
        F.coalesce(F.sum(F.when(is_waste(), _cost_s())), F.lit(0)).alias("_waste"),
        F.sum(scaled(cpu, 2)).alias("_cpu"),
        F.count(cpu).alias("_ncpu"),
        F.sum(scaled(mem, 2)).alias("_mem"),
        F.count(mem).alias("_nmem"),
        distinct_resources.alias("active_resources"),
    ]


def monthly_finish(agg: DataFrame) -> DataFrame:
    """Monthly summary columns from exact partial sums and the distinct
    resource count."""
    total = exact_sum(F.col("_cost"), 4)
    waste = exact_sum(F.col("_waste"), 4)
    return agg.select(
        *MONTHLY_KEYS,
        total.alias("total_cost"),
        waste.alias("total_waste_cost"),
        exact_mean(F.col("_cpu"), F.col("_ncpu"), 2, 4).alias("avg_cpu"),
        exact_mean(F.col("_mem"), F.col("_nmem"), 2, 4).alias("avg_memory"),
        F.col("active_resources").cast("long").alias("active_resources"),
        half_even(waste / F.greatest(total, F.lit(0.01)) * F.lit(100.0), 2).alias("waste_pct"),
    )


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Monthly spend, waste spend, mean utilisation and active resources per
    company, provider and service, with the waste share."""
    rows = clean.where(_not_null(*MONTHLY_KEYS))
    agg = rows.groupBy(*MONTHLY_KEYS).agg(*_monthly_aggs(F.count_distinct("resource_id")))
    return monthly_finish(agg)


def monthly_summary_approx(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """The monthly summary with a mergeable HLL sketch for active resources.

    The sketch keeps an exact list of hashed ids while a group is small, so
    small groups count exactly; large ones have about 0.8% relative error
    at the default ``lg_config_k`` of 14. Sketches merge on the map side,
    so no task ever holds a group's resource ids.
    """
    rows = clean.where(_not_null(*MONTHLY_KEYS))
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("resource_id"), lg_config_k))
    agg = rows.groupBy(*MONTHLY_KEYS).agg(*_monthly_aggs(sketch))
    return monthly_finish(agg)


def company_monthly_waste(clean: DataFrame) -> DataFrame:
    """Total and waste spend per company and month, unrounded, with the share."""
    agg = (
        clean.where(F.col("company").isNotNull())
        .groupBy("company", "year", "month")
        .agg(
            F.coalesce(F.sum(_cost_s()), F.lit(0)).alias("_cost"),
            F.coalesce(F.sum(F.when(is_waste(), _cost_s())), F.lit(0)).alias("_waste"),
        )
    )
    total, waste = exact_sum(F.col("_cost"), 4), exact_sum(F.col("_waste"), 4)
    return agg.select(
        "company",
        "year",
        "month",
        total.alias("total_cost"),
        waste.alias("waste_cost"),
        F.when(F.col("_cost") != 0, F.lit(100.0) * waste / total).alias("waste_pct"),
    )


def estimate_savings(avg_daily_cost: Column, weekend_cost: Column, label: Column) -> Column:
    """Estimated monthly saving by waste type, rounded half-even to cents."""
    s = F.lit(0.0)
    chain = None
    for name, rate in SAVINGS_RATES.items():
        value = avg_daily_cost * F.lit(30) * F.lit(rate)
        chain = F.when(label == name, value) if chain is None else chain.when(label == name, value)
    chain = chain.when(label == "dev_env_leak", weekend_cost * F.lit(WEEKS_PER_MONTH)).otherwise(s)
    return half_even(chain, 2)


def waste_summary(features: DataFrame) -> DataFrame:
    """Per-resource waste report over the whole history.

    One row per resource and attribute combination, so a resource that moved
    team or environment gets one row per combination.
    """
    rows = add_zero_request_flag(features).where(_not_null(*WASTE_KEYS))
    cost = F.col("cost_usd")
    agg = rows.groupBy(*WASTE_KEYS).agg(
        F.sum(_cost_s()).alias("_cost"),
        F.count(cost).alias("_ncost"),
        F.sum(scaled(F.col("cpu_utilisation"), 2)).alias("_cpu"),
        F.count("cpu_utilisation").alias("_ncpu"),
        F.sum(scaled(F.col("memory_utilisation"), 2)).alias("_mem"),
        F.count("memory_utilisation").alias("_nmem"),
        F.sum(scaled(F.col("waste_score"), 4)).alias("_ws"),
        F.count("waste_score").alias("_nws"),
        F.count(F.lit(1)).alias("days_active"),
        F.sum(F.col("zombie_signal").cast("long")).alias("zombie_days"),
        F.sum(F.col("overprov_signal").cast("long")).alias("overprov_days"),
        F.sum(F.col("zero_request_flag").cast("long")).alias("zero_req_days"),
        F.sum(scaled(F.col("weekend_cost"), 4)).alias("_weekend"),
        F.max("date").alias("last_seen"),
    )
    a = exact_mean(F.col("_cost"), F.col("_ncost"), 4, 4)
    w = F.coalesce(exact_sum(F.col("_weekend"), 4), F.lit(0.0))
    return agg.select(
        *WASTE_KEYS,
        F.coalesce(exact_sum(F.col("_cost"), 4), F.lit(0.0)).alias("total_cost"),
        a.alias("avg_daily_cost"),
        exact_mean(F.col("_cpu"), F.col("_ncpu"), 2, 4).alias("avg_cpu"),
        exact_mean(F.col("_mem"), F.col("_nmem"), 2, 4).alias("avg_memory"),
        exact_mean(F.col("_ws"), F.col("_nws"), 4, 4).alias("avg_waste_score"),
        F.col("days_active").cast("long"),
        F.coalesce(F.col("zombie_days"), F.lit(0)).cast("long").alias("zombie_days"),
        F.coalesce(F.col("overprov_days"), F.lit(0)).cast("long").alias("overprov_days"),
        F.coalesce(F.col("zero_req_days"), F.lit(0)).cast("long").alias("zero_req_days"),
        w.alias("weekend_cost"),
        "last_seen",
        estimate_savings(a, w, F.col("waste_label")).alias("est_monthly_savings"),
    )


def savings_by_company_label(waste: DataFrame) -> DataFrame:
    """The waste report rolled up to company and waste type."""
    agg = waste.groupBy("company", "waste_label").agg(
        F.count_distinct("resource_id").alias("resources"),
        F.count(F.lit(1)).alias("entries"),
        F.sum(scaled(F.col("total_cost"), 4)).alias("_cost"),
        F.sum(scaled(F.col("est_monthly_savings"), 2)).alias("_save"),
    )
    return agg.select(
        "company",
        "waste_label",
        F.col("resources").cast("long"),
        F.col("entries").cast("long"),
        F.coalesce(exact_sum(F.col("_cost"), 4), F.lit(0.0)).alias("total_cost"),
        exact_sum(F.col("_save"), 2).alias("est_monthly_savings"),
    )


def top_savings_resources(waste: DataFrame, k: int = 10) -> DataFrame:
    """Per company, the ``k`` waste entries with the largest saving, ranked.

    Spark limits each company to ``k`` rows inside every task before the
    shuffle, so a company with millions of entries moves only ``k`` rows per
    task.
    """
    w = Window.partitionBy("company").orderBy(
        F.desc("est_monthly_savings"), "resource_id", "cloud_provider", "service",
        "environment", "team", "waste_label",
    )
    return (
        waste.where(F.col("est_monthly_savings") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "company", "rank", "resource_id", "cloud_provider", "service", "environment",
            "team", "waste_label", "est_monthly_savings", "total_cost",
        )
    )


def label_mix(catalogue: DataFrame) -> DataFrame:
    """Resources per waste label in each company's inventory, and their share."""
    counts = (
        catalogue.select(normalise_text("company").alias("company"), normalise_text("waste_label").alias("waste_label"))
        .groupBy("company", "waste_label")
        .agg(F.count(F.lit(1)).alias("resources"))
    )
    company_total = F.sum("resources").over(Window.partitionBy("company"))
    return (
        counts.withColumn("_all", company_total)
        .where(F.col("waste_label").isNotNull())
        .select(
            "company",
            "waste_label",
            F.col("resources").cast("long"),
            (F.lit(100.0) * F.col("resources") / F.col("_all")).alias("share_pct"),
        )
        .orderBy("company", F.desc("resources"), "waste_label")
    )


def spend_overview(clean: DataFrame) -> DataFrame:
    """Rows, resources, date range, spend and waste spend: overall, per
    company and per provider, from one scan with grouping sets."""
    agg = clean.groupingSets(
        [[], ["company"], ["cloud_provider"]], "company", "cloud_provider"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("resource_id").alias("resources"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.sum(_cost_s()), F.lit(0)).alias("_cost"),
        F.coalesce(F.sum(F.when(is_waste(), _cost_s())), F.lit(0)).alias("_waste"),
    )
    # grouping_id bits: company is bit 1, cloud_provider bit 0 (1 = aggregated away)
    scope = (
        F.when(F.col("_gid") == 3, F.lit("all"))
        .when(F.col("_gid") == 1, F.lit("company"))
        .otherwise(F.lit("provider"))
    )
    name = F.when(F.col("_gid") == 1, F.col("company")).when(F.col("_gid") == 2, F.col("cloud_provider"))
    total, waste = exact_sum(F.col("_cost"), 4), exact_sum(F.col("_waste"), 4)
    return (
        agg.select(
            scope.alias("scope"),
            name.alias("name"),
            F.col("rows").cast("long"),
            F.col("resources").cast("long"),
            "first_date",
            "last_date",
            total.alias("total_cost"),
            waste.alias("waste_cost"),
            F.when(F.col("_cost") != 0, F.lit(100.0) * waste / total).alias("waste_pct"),
        )
        .where((F.col("scope") == "all") | F.col("name").isNotNull())
    )


def resource_monthly_cost(features: DataFrame) -> DataFrame:
    """Cost, days and rows per resource and calendar month."""
    agg = features.groupBy("resource_id", "year", "month").agg(
        F.coalesce(F.sum(_cost_s()), F.lit(0)).alias("_cost"),
        F.count_distinct("date").alias("days"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "resource_id",
        "year",
        "month",
        exact_sum(F.col("_cost"), 4).alias("monthly_cost"),
        F.col("days").cast("long"),
        F.col("rows").cast("long"),
    )
