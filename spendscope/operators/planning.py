"""Plans that lower the bill: how many machines to reserve, and which machines
could be of a cheaper type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions import exact_mean, half_even, normalise_text, scaled
from spendscope.functions.quantiles import list_quantile
from spendscope.operators.anomalies import RECENT_DAYS
from spendscope.operators.pricing import PRICED_STORAGE_SERVICES, RESERVED_DISCOUNT, with_card_rates

MACHINE_GROUP = ["company", "cloud_provider", "instance_type", "region"]

# A day of one machine in hundredths of an hour, the precision of usage_hours.
_DAY = 2400

# Share of its capacity that a machine may be loaded to.
MOST_LOAD = 0.8


def machine_rows(recent: DataFrame) -> DataFrame:
    """Rows of services that run on machines, not of those billed by size."""
    return recent.filter(~F.col("service").isin(*PRICED_STORAGE_SERVICES))


def _cost_in_hours(hours: Column, machines: Column, days: int) -> Column:
    """List-price hours that all ``days`` cost with ``machines`` reserved, in
    hundredths: reserved ones cost their share used or not, the rest of each
    day's hours the full price."""
    beyond = F.aggregate(
        hours, F.lit(0).cast("long"), lambda total, h: total + F.greatest(h - machines * _DAY, F.lit(0).cast("long"))
    )
    return beyond + machines * round(RESERVED_DISCOUNT * _DAY * days)


def commitment_plan(
    recent: DataFrame, instance_rates: DataFrame, region_rates: DataFrame, days: int = RECENT_DAYS + 1
) -> DataFrame:
    """Machines to reserve per company, type and region, where any pay off.

    ``recent`` holds current billing rows of ``days`` dates. The cost falls with
    every machine that is needed on more days than the reserved price is worth
    and rises from there on, so the best number is next to the demand of the
    day at that rank; both neighbours are tried and the smaller wins a tie.
    """
    rows = machine_rows(recent).filter(~F.coalesce("is_reserved", F.lit(False))).dropna(subset=MACHINE_GROUP)
    daily = rows.groupBy(*MACHINE_GROUP, "date").agg(F.coalesce(F.sum(scaled("usage_hours", 2)), F.lit(0)).alias("hours"))
    # A group has at most one entry for each date.
    demand = daily.groupBy(*MACHINE_GROUP).agg(F.sort_array(F.collect_list("hours"), asc=False).alias("hours"))
    rank = int(RESERVED_DISCOUNT * days)
    fewer = F.floor(F.coalesce(F.get("hours", F.lit(rank)), F.lit(0)) / _DAY)
    options = F.array(*[
        F.struct(_cost_in_hours(F.col("hours"), n, days).alias("cost"), n.alias("machines")) for n in (F.col("fewer"), F.col("fewer") + 1)
    ])
    planned = (
        demand.withColumn("fewer", fewer)
        .select(*MACHINE_GROUP, "hours", F.array_min(options).alias("best"))
        .filter("best.machines >= 1")
    )
    priced = with_card_rates(planned, instance_rates, region_rates)
    rate = F.col("card_price") * F.col("card_multiplier")
    return priced.select(
        *MACHINE_GROUP,
        "best.machines",
        (F.aggregate("hours", F.lit(0).cast("long"), lambda total, h: total + h) / 100.0 * rate).alias("on_demand_cost"),
        (F.col("best.cost") / 100.0 * rate).alias("planned_cost"),
    )


def rightsizing_plan(recent: DataFrame, instance_rates: DataFrame) -> DataFrame:
    """The cheapest type that still fits, for each machine that has a cheaper one.

    ``recent`` holds current billing rows of the last dates. A type fits if the
    machine's 95% quantiles of used processors and memory stay within
    ``MOST_LOAD`` of what the type has.
    """
    typed = F.when(F.col("cloud_provider").isNotNull() & F.col("instance_type").isNotNull(), F.col("date"))
    machines = machine_rows(recent).groupBy("resource_id").agg(
        F.max_by(F.struct("company", "cloud_provider", "instance_type"), typed).alias("latest"),
        # One value for each date at most.
        F.sort_array(F.collect_list("cpu_utilisation")).alias("cpu"),
        F.sort_array(F.collect_list("memory_utilisation")).alias("memory"),
        exact_mean(F.sum(scaled("cost_usd", 4)), F.count("cost_usd"), 4).alias("daily_cost"),
    )
    card = instance_rates.select(
        normalise_text("cloud_provider").alias("provider"), "instance_type", "vcpu", "ram", "price"
    )
    current = card.select("provider", normalise_text("instance_type").alias("type"), "vcpu", "ram", "price")
    offers = card.groupBy("provider").agg(F.collect_list(F.struct("price", "instance_type", "vcpu", "ram")).alias("offers"))
    loaded = machines.select(
        "resource_id",
        "latest.*",
        "daily_cost",
        list_quantile(F.col("cpu"), 0.95).alias("cpu_p95"),
        list_quantile(F.col("memory"), 0.95).alias("memory_p95"),
    )
    matched = loaded.join(
        current, (loaded["cloud_provider"] == current["provider"]) & (F.lower("instance_type") == current["type"])
    ).drop("provider").join(offers, loaded["cloud_provider"] == offers["provider"])
    fitting = F.filter(
        "offers",
        lambda o: (o["price"] < F.col("price"))
        & (MOST_LOAD * o["vcpu"] >= F.col("vcpu") * F.col("cpu_p95") / 100)
        & (MOST_LOAD * o["ram"] >= F.col("ram") * F.col("memory_p95") / 100),
    )
    saving = half_even(F.col("daily_cost") * 30 * (1 - F.col("new.price") / F.col("price")), 2)
    return (
        matched.withColumn("new", F.array_min(fitting))
        .select(
            "resource_id",
            "company",
            F.col("instance_type").alias("current_type"),
            F.col("new.instance_type").alias("recommended_type"),
            "cpu_p95",
            "memory_p95",
            saving.alias("est_monthly_savings"),
        )
        .filter("est_monthly_savings > 0")
    )
