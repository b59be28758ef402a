"""Daily spend series, forecast shaping and budget alerts.

Series are aggregated on the map side before any shuffle, so a company
holding a large share of the billing lines contributes one partial sum per
day and task, not its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import clip, exact_sum, half_even, scaled

# Series shorter than this many dates are not forecast at service level.
MIN_SERVICE_POINTS = 30
# A month alerts when its forecast exceeds the baseline by this factor.
ALERT_FACTOR = 1.20
# History days whose fitted spend makes up the baseline, spread over 3 months.
BASELINE_DAYS = 90
BASELINE_MONTHS = 3

FORECAST_COLUMNS = [
    "date", "forecast_cost", "forecast_lower", "forecast_upper", "trend", "weekly_seasonality",
    "yearly_seasonality", "key", "is_forecast", "level", "company", "service",
]
FORECAST_SCHEMA = (
    "date date, forecast_cost double, forecast_lower double, forecast_upper double, trend double, "
    "weekly_seasonality double, yearly_seasonality double, key string, is_forecast boolean, "
    "level string, company string, service string"
)
ALERT_SCHEMA = "company string, alert_month string, forecast_cost double, baseline_monthly double, overage_pct double"


def _daily(clean: DataFrame, keys: list[str]) -> DataFrame:
    rows = clean
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys, "date").agg(
        F.coalesce(exact_sum(F.sum(scaled(F.col("cost_usd"), 4)), 4), F.lit(0.0)).alias("y")
    )


def daily_spend_company(clean: DataFrame) -> DataFrame:
    """Daily spend per company (company, ds, y); gaps are not filled."""
    return _daily(clean, ["company"]).select("company", F.col("date").alias("ds"), "y")


def daily_spend_service(clean: DataFrame, min_points: int = MIN_SERVICE_POINTS) -> DataFrame:
    """Daily spend per company and service, for series with at least
    ``min_points`` dates; key is company__service."""
    daily = _daily(clean, ["company", "service"])
    points = F.count(F.lit(1)).over(Window.partitionBy("company", "service"))
    return (
        daily.withColumn("_points", points)
        .where(F.col("_points") >= min_points)
        .select(
            "company",
            "service",
            F.concat(F.col("company"), F.lit("__"), F.col("service")).alias("key"),
            F.col("date").alias("ds"),
            "y",
        )
    )


def spend_series(company: DataFrame, service: DataFrame) -> DataFrame:
    """Both levels in one long table, tagged level, company, service, key.
    Upper-case 'ALL' cannot clash with a cleaned (lower-case) service."""
    top = company.select(
        F.lit("company").alias("level"), "company", F.lit("ALL").alias("service"),
        F.col("company").alias("key"), "ds", "y",
    )
    detail = service.select(F.lit("service").alias("level"), "company", "service", "key", "ds", "y")
    return top.unionByName(detail)


def shape_forecasts(pred: DataFrame) -> DataFrame:
    """Turn raw predictions into forecast rows: floor cost and bounds at 0
    and round them half-even to 4 places; components stay unrounded.

    ``pred`` has level, company, service, key, date, is_forecast, yhat,
    yhat_lower, yhat_upper, trend, weekly, yearly.
    """
    def floor_round(c):
        return half_even(clip(F.col(c), lo=0.0), 4)

    return pred.select(
        "date",
        floor_round("yhat").alias("forecast_cost"),
        floor_round("yhat_lower").alias("forecast_lower"),
        floor_round("yhat_upper").alias("forecast_upper"),
        F.col("trend").cast("double"),
        F.col("weekly").cast("double").alias("weekly_seasonality"),
        F.col("yearly").cast("double").alias("yearly_seasonality"),
        "key",
        "is_forecast",
        "level",
        "company",
        "service",
    )


def _future_company(forecasts: DataFrame) -> DataFrame:
    return forecasts.where((F.col("level") == "company") & F.col("is_forecast"))


def monthly_forecast(forecasts: DataFrame) -> DataFrame:
    """Future company-level forecast summed per calendar month (yyyy-MM)."""
    agg = (
        _future_company(forecasts)
        .groupBy("company", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.sum(scaled(F.col("forecast_cost"), 4)).alias("_cost"), F.count(F.lit(1)).alias("days"))
    )
    return agg.select("company", "month", exact_sum(F.col("_cost"), 4).alias("cost"), F.col("days").cast("long"))


def forecast_totals(forecasts: DataFrame) -> DataFrame:
    """Total forecast spend per company over the horizon."""
    agg = _future_company(forecasts).groupBy("company").agg(
        F.sum(scaled(F.col("forecast_cost"), 4)).alias("_cost"),
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return agg.select(
        "company", exact_sum(F.col("_cost"), 4).alias("total_forecast"), F.col("days").cast("long"),
        "first_date", "last_date",
    )


def budget_baseline(forecasts: DataFrame, days: int = BASELINE_DAYS, months: int = BASELINE_MONTHS) -> DataFrame:
    """Fitted spend of each company's last ``days`` history days over
    ``months``; divided by ``months`` even when fewer days exist."""
    history = forecasts.where((F.col("level") == "company") & ~F.col("is_forecast"))
    latest = Window.partitionBy("company").orderBy(F.desc("date"))
    agg = (
        history.withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") <= days)
        .groupBy("company")
        .agg(F.sum(scaled(F.col("forecast_cost"), 4)).alias("_cost"), F.count(F.lit(1)).alias("history_days"))
    )
    return agg.select(
        "company",
        (exact_sum(F.col("_cost"), 4) / F.lit(float(months))).alias("baseline_monthly"),
        F.col("history_days").cast("long"),
    )


def budget_alerts(monthly: DataFrame, baseline: DataFrame, factor: float = ALERT_FACTOR) -> DataFrame:
    """The first forecast month per company whose cost exceeds ``factor``
    times the monthly baseline; no row for companies that stay within."""
    over = monthly.join(baseline, "company").where(
        F.col("cost") > F.lit(factor) * F.col("baseline_monthly")
    )
    first = over.groupBy("company").agg(
        F.min_by(F.struct("month", "cost", "baseline_monthly"), F.col("month")).alias("a")
    )
    cost, base = F.col("a.cost"), F.col("a.baseline_monthly")
    return first.select(
        "company",
        F.col("a.month").alias("alert_month"),
        half_even(cost, 2).alias("forecast_cost"),
        half_even(base, 2).alias("baseline_monthly"),
        F.when(base != 0, half_even((cost / base - F.lit(1.0)) * F.lit(100.0), 1)).alias("overage_pct"),
    )


def forecast_intervals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Per fitted series: history points, share of history inside the
    interval, mean future width, and whether every row is ordered."""
    actual = series.select("level", "company", "service", F.col("ds").alias("date"), "y")
    rows = forecasts.join(actual, ["level", "company", "service", "date"], "left")
    inside = (F.col("y") >= F.col("forecast_lower")) & (F.col("y") <= F.col("forecast_upper"))
    ordered = (F.col("forecast_lower") <= F.col("forecast_cost")) & (F.col("forecast_cost") <= F.col("forecast_upper"))
    agg = rows.groupBy("level", "company", "service").agg(
        F.count_if(~F.col("is_forecast")).alias("points"),
        F.count_if(~F.col("is_forecast") & inside).alias("_inside"),
        F.avg(F.when(F.col("is_forecast"), F.col("forecast_upper") - F.col("forecast_lower"))).alias("mean_width"),
        F.bool_and(ordered).alias("ordered"),
    )
    return agg.select(
        "level", "company", "service", F.col("points").cast("long"),
        F.when(F.col("points") > 0, F.col("_inside") / F.col("points")).alias("coverage"),
        "mean_width", "ordered",
    )
