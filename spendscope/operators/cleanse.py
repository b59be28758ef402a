"""Cleaning of the raw billing feed and the checks around it.

Cleaning is row-local: it needs no shuffle, so it fuses with the scan into
one code-generated stage and runs at the speed of the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.functions import clip, normalise_text, parse_billing_date

# Services billed for their stored size; storage_gb is kept only for these,
# matched on the raw text (case-sensitive, before normalisation).
STORAGE_SERVICES = ["S3", "BlobStorage", "EBS", "ManagedDisks"]

# Descriptive text columns that are trimmed and lower-cased.
TEXT_COLUMNS = ["company", "cloud_provider", "service", "region", "environment", "team", "waste_label"]

# Copies of one feed line from which on they are combined before a shuffle.
MANY_COPIES = 10_000

MEASURE_COLUMNS = ["storage_gb", "usage_hours", "cpu_utilisation", "memory_utilisation", "cost_usd", "waste_score"]


def _no_nan(c: str) -> Column:
    """NaN is not a measurement: treat it as missing."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def valid_date() -> Column:
    return parse_billing_date("date")


def clean_billing(raw: DataFrame, storage_services: list[str] = STORAGE_SERVICES) -> DataFrame:
    """Clean the raw feed.

    Drops rows whose billing day is missing or not a real yyyy-M-d day; that
    is the only filter, so repeated and restated lines stay. Clamps CPU and
    memory to [0, 100], hours to [0, 24] and credits (negative cost) to 0,
    keeps storage size only for storage services, trims and lower-cases the
    descriptive text and adds calendar columns. NULL stays NULL throughout.
    """
    return clean_parsed(parse_days(raw), storage_services)


def parse_days(raw: DataFrame) -> DataFrame:
    """The raw feed plus ``_day``, its billing day parsed once (NULL when
    not a real yyyy-M-d day), so counts and the filter share one parse."""
    raw = schemas.require_columns(raw, schemas.RAW_BILLING, "billing_raw")
    return raw.withColumn("_day", valid_date())


def clean_parsed(parsed: DataFrame, storage_services: list[str] = STORAGE_SERVICES) -> DataFrame:
    """Clean rows from the output of :func:`parse_days`."""
    day = F.col("_day")
    cpu = clip(_no_nan("cpu_utilisation"), 0.0, 100.0)
    mem = clip(_no_nan("memory_utilisation"), 0.0, 100.0)
    hours = clip(_no_nan("usage_hours"), 0.0, 24.0)
    cost = clip(_no_nan("cost_usd"), lo=0.0)
    storage = F.coalesce(
        F.when(F.col("service").isin(*storage_services), _no_nan("storage_gb")), F.lit(0.0)
    )
    replaced = {
        "date": day,
        "storage_gb": storage,
        "usage_hours": hours,
        "cpu_utilisation": cpu,
        "memory_utilisation": mem,
        "cost_usd": cost,
        "waste_score": _no_nan("waste_score"),
    }
    for c in TEXT_COLUMNS:
        replaced[c] = normalise_text(c)
    cols = [replaced.get(f.name, F.col(f.name)).alias(f.name) for f in schemas.RAW_BILLING.fields]
    kept = parsed.where(day.isNotNull()).select(*cols)
    return add_calendar(kept)


def add_calendar(df: DataFrame) -> DataFrame:
    """year, month, day_of_week (Monday 0), is_weekend, ISO week_num, quarter."""
    dow = F.weekday("date")
    return df.select(
        "*",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        dow.alias("day_of_week"),
        (dow >= F.lit(5)).alias("is_weekend"),
        F.weekofyear("date").alias("week_num"),
        F.quarter("date").alias("quarter"),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row counting what cleaning sees and does."""
    ok = valid_date().isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~ok).alias("bad_dates"),
        F.count_if(ok & (F.col("cost_usd") < 0)).alias("negative_costs"),
        F.count_if(ok & F.col("resource_id").isNull()).alias("null_resource_ids"),
    ).select(
        "rows_in",
        "bad_dates",
        "negative_costs",
        (F.col("rows_in") - F.col("bad_dates")).alias("rows_kept"),
        F.col("bad_dates").alias("rows_dropped"),
        "null_resource_ids",
    )


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning or feature building cannot use, with the reason.

    Together with the feature rows they account for every raw row once.
    """
    raw = schemas.require_columns(raw, schemas.RAW_BILLING, "billing_raw")
    reason = F.when(valid_date().isNull(), F.lit("bad_date")).when(
        F.col("resource_id").isNull(), F.lit("null_resource_id")
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def dedupe_billing_feed(raw: DataFrame, many_copies: int = MANY_COPIES) -> DataFrame:
    """One row per feed line: drops exact re-deliveries, keeps restatements.

    Re-delivered copies of a line are identical, so keeping any copy is
    deterministic. Mostly lines have few copies, and rows are sorted only once,
    after their shuffle. If a line has very many, copies are combined before
    the shuffle too, so it costs no more than one row of shuffle per task.
    """
    raw = schemas.require_columns(raw, schemas.RAW_BILLING, "billing_raw")
    copies = raw.groupBy("line_id").agg(F.count(F.lit(1)).alias("n"))
    rows = raw if copies.agg(F.max("n") > many_copies).first()[0] else raw.repartition("line_id")
    return rows.dropDuplicates(["line_id"])


def duplicate_resource_days(clean: DataFrame) -> DataFrame:
    """Resource-days billed more than once, with line counts and cost spread."""
    return (
        clean.where(F.col("resource_id").isNotNull())
        .groupBy("resource_id", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("line_id").alias("lines"),
            F.min("cost_usd").alias("min_cost"),
            F.max("cost_usd").alias("max_cost"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("rows") > F.lit(1))
    )
