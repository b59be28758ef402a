"""Rate-card pricing, the expected billing calendar and inventory checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import clip, exact_sum, flag, half_even, normalise_text, scaled
from spendscope.operators.positions import positions_within

# Discount on the hourly list price for reserved capacity.
RESERVED_DISCOUNT = 0.60
# Storage price per GB-month, charged per day over a 30-day month.
STORAGE_PRICE_GB_MONTH = 0.023
# Clean service names charged for stored size.
PRICED_STORAGE_SERVICES = ["s3", "blobstorage", "ebs", "manageddisks"]

PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2025, 9, 30)


def _cards(instance_rates: DataFrame, region_rates: DataFrame):
    types = instance_rates.select(
        normalise_text("cloud_provider").alias("_prov"),
        normalise_text("instance_type").alias("_type"),
        F.col("price").alias("_price"),
        F.col("is_default").alias("_type_default"),
    )
    regions = region_rates.select(
        normalise_text("cloud_provider").alias("_prov"),
        normalise_text("region").alias("_region"),
        F.col("cost_multiplier").alias("_mult"),
        F.col("is_default").alias("_region_default"),
    )
    return types, regions


def with_card_rates(rows: DataFrame, instance_rates: DataFrame, region_rates: DataFrame) -> DataFrame:
    """``rows`` plus the hourly ``card_price`` of their provider and instance
    type and the ``card_multiplier`` of their region.

    Types and regions that are not on the cards take the provider's default;
    ``type_listed`` and ``region_listed`` tell which are. Spark broadcasts the
    cards while they are small.
    """
    types, regions = _cards(instance_rates, region_rates)
    type_default = types.where("_type_default").select(
        F.col("_prov").alias("_dprov"), F.col("_price").alias("_dprice")
    )
    region_default = regions.where("_region_default").select(
        F.col("_prov").alias("_rprov"), F.col("_mult").alias("_dmult")
    )
    row_type = F.lower(F.col("instance_type"))
    return (
        rows.join(
            types.select("_prov", "_type", "_price"),
            (F.col("cloud_provider") == F.col("_prov")) & (row_type == F.col("_type")),
            "left",
        )
        .drop("_prov", "_type")
        .join(type_default, F.col("cloud_provider") == F.col("_dprov"), "left")
        .join(
            regions.select(F.col("_prov").alias("_gprov"), "_region", "_mult"),
            (F.col("cloud_provider") == F.col("_gprov")) & (F.col("region") == F.col("_region")),
            "left",
        )
        .join(region_default, F.col("cloud_provider") == F.col("_rprov"), "left")
        .select(
            *rows.columns,
            F.coalesce("_price", "_dprice").alias("card_price"),
            F.coalesce("_mult", "_dmult").alias("card_multiplier"),
            F.col("_price").isNotNull().alias("type_listed"),
            F.col("_mult").isNotNull().alias("region_listed"),
        )
    )


def price_usage(clean: DataFrame, instance_rates: DataFrame, region_rates: DataFrame) -> DataFrame:
    """Price each clean row from the rate cards.

    The hourly price times the region multiplier, a reservation discount and
    the hours run, plus stored size for storage services. Keeps all clean
    columns and adds price, multiplier, type_fallback, region_fallback and
    priced_cost.
    """
    df = with_card_rates(clean, instance_rates, region_rates)
    hours, card_price, card_mult = F.col("usage_hours"), F.col("card_price"), F.col("card_multiplier")
    priced = hours.isNotNull() & card_price.isNotNull() & card_mult.isNotNull()
    discount = F.when(F.col("is_reserved") == F.lit(True), F.lit(RESERVED_DISCOUNT)).otherwise(F.lit(1.0))
    base = clip(card_price * card_mult * discount * hours, lo=0.0)
    storage = F.when(
        F.col("service").isin(*PRICED_STORAGE_SERVICES) & (F.col("storage_gb") != 0),
        F.col("storage_gb") * F.lit(STORAGE_PRICE_GB_MONTH) / F.lit(30.0),
    ).otherwise(F.lit(0.0))
    return df.select(
        *clean.columns,
        F.when(priced, card_price).alias("price"),
        F.when(priced, card_mult).alias("multiplier"),
        F.when(card_price.isNotNull(), ~F.col("type_listed")).alias("type_fallback"),
        F.when(card_mult.isNotNull(), ~F.col("region_listed")).alias("region_fallback"),
        F.when(priced, half_even(base + storage, 4)).alias("priced_cost"),
    )


def resource_calendar(
    catalogue: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """One row per resource and day it should be billed: from the later of
    its creation and ``start`` through ``end``, both inclusive."""
    created = F.col("created_at")
    first = F.greatest(created, F.lit(start))
    return catalogue.where(created.isNotNull() & (created <= F.lit(end))).select(
        "resource_id",
        F.explode(F.sequence(first, F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"),
    )


def billing_gaps(calendar: DataFrame, clean: DataFrame) -> DataFrame:
    """Days a catalogued resource should have been billed but was not.

    A resource's billed days are one number a month, with a bit for each day, so
    they take little memory. The many calendar days are looked up there one by
    one and need no sorting.
    """
    month = F.trunc("date", "month")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("date") - 1)

    def latest(month: Column, days: Column) -> Column:
        return F.date_add(month, F.length(F.bin(days)) - 1)

    months = (
        clean.where(F.col("resource_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("resource_id", month.alias("month"))
        .agg(F.bit_or(bit).alias("days"))
    )
    billed = months.groupBy("resource_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "days"))).alias("billed"),
        F.max(latest(F.col("month"), F.col("days"))).alias("last"),
    )
    days = F.coalesce(F.try_element_at("billed", month), F.lit(0).cast("long"))
    gaps = calendar.join(billed.hint("shuffle_hash"), "resource_id").where(
        (F.col("date") <= F.col("last")) & (days.bitwiseAND(bit) == 0)
    )
    this_month = days.bitwiseAND(bit - 1)
    before = F.array_max(F.filter(F.map_keys("billed"), lambda m: m < month))
    previous = F.when(this_month > 0, latest(month, this_month)).otherwise(latest(before, F.try_element_at("billed", before)))
    return gaps.select("resource_id", "date", F.datediff("date", previous).cast("int").alias("days_since_previous"))


def cost_reconciliation(priced: DataFrame) -> DataFrame:
    """Billed against rate-card cost per resource and month, from price_usage
    rows."""
    agg = (
        priced.where(F.col("resource_id").isNotNull())
        .groupBy("resource_id", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(scaled(F.col("cost_usd"), 4)), F.lit(0)).alias("_billed"),
            F.coalesce(F.sum(scaled(F.col("priced_cost"), 4)), F.lit(0)).alias("_priced"),
            F.count_if(F.col("priced_cost").isNull()).alias("unpriced_rows"),
        )
    )
    return agg.select(
        "resource_id",
        "year",
        "month",
        F.col("rows").cast("long"),
        exact_sum(F.col("_billed"), 4).alias("billed_cost"),
        exact_sum(F.col("_priced"), 4).alias("priced_cost"),
        F.col("unpriced_rows").cast("long"),
        exact_sum(F.col("_billed") - F.col("_priced"), 4).alias("difference"),
    )


def catalogue_coverage(clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Resources billed but not catalogued ('untracked') and catalogued but
    never billed ('unbilled'); ids match as exact text."""
    billed = (
        clean.where(F.col("resource_id").isNotNull())
        .groupBy("resource_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("date").alias("_last"))
    )
    listed = catalogue.select("resource_id", F.lit(True).alias("_listed")).where(
        F.col("resource_id").isNotNull()
    )
    both = billed.join(listed, "resource_id", "full")
    return both.where(F.col("_rows").isNull() | F.col("_listed").isNull()).select(
        "resource_id",
        F.when(F.col("_listed").isNull(), F.lit("untracked")).otherwise(F.lit("unbilled")).alias("status"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("billed_rows"),
        F.col("_last").alias("last_billed"),
    )


def resource_keys(catalogue: DataFrame, hex_length: int = 10, salt: int = 42) -> DataFrame:
    """Surrogate keys 'res-' + the first ``hex_length`` hex digits of
    MD5('res-{company}-{idx}-{salt}'), where idx is the 0-based position of
    the resource id within its company, and a flag for keys that collide."""
    key = normalise_text("company").alias("company_key")
    # Positions come from a range sort, so a company holding most of the
    # catalogue is numbered by many tasks, not one.
    ranked = positions_within(
        catalogue.select("company", key, "resource_id"), ["company_key"], ["resource_id"], "idx"
    )
    text = F.concat_ws("-", F.lit("res"), F.col("company_key"), F.col("idx").cast("string"), F.lit(str(salt)))
    keyed = ranked.withColumn(
        "surrogate_key", F.concat(F.lit("res-"), F.substring(F.md5(text), 1, hex_length))
    )
    return keyed.withColumn(
        "collides", F.count(F.lit(1)).over(Window.partitionBy("surrogate_key")) > 1
    ).select("company", "resource_id", "idx", "surrogate_key", "collides")


def waste_score_estimate(clean: DataFrame) -> DataFrame:
    """A waste score from utilisation and hours, for feeds without one.

    With i the idle share of CPU, o the idle share of both CPU and memory
    and z a zombie flag (CPU under 5% for 20 hours or more), the score is
    0.4 i + 0.35 o + 0.25 z, capped at 1 and rounded to four decimals.
    """
    cpu, mem, hours = F.col("cpu_utilisation"), F.col("memory_utilisation"), F.col("usage_hours")
    i = clip(F.lit(1.0) - cpu / F.lit(100.0), lo=0.0)
    o = i * clip(F.lit(1.0) - mem / F.lit(100.0), lo=0.0)
    z = flag((cpu < 5) & (hours >= 20))
    score: Column = clip(F.lit(0.4) * i + F.lit(0.35) * o + F.lit(0.25) * z, hi=1.0)
    return clean.select(
        "line_id", "resource_id", "date", "waste_score", half_even(score, 4).alias("waste_score_est")
    )
