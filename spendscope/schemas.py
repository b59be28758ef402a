"""Declared schemas of the input and stage tables, and column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RAW_BILLING = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("resource_id", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("cloud_provider", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("instance_type", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("is_reserved", T.BooleanType()),
        T.StructField("storage_gb", T.DoubleType()),
        T.StructField("usage_hours", T.DoubleType()),
        T.StructField("cpu_utilisation", T.DoubleType()),
        T.StructField("memory_utilisation", T.DoubleType()),
        T.StructField("get_requests", T.LongType()),
        T.StructField("cost_usd", T.DoubleType()),
        T.StructField("waste_score", T.DoubleType()),
        T.StructField("waste_label", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

RESOURCE_CATALOGUE = T.StructType(
    [
        T.StructField("resource_id", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("cloud_provider", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("instance_type", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("is_reserved", T.BooleanType()),
        T.StructField("storage_gb", T.DoubleType()),
        T.StructField("waste_label", T.StringType()),
        T.StructField("created_at", T.DateType()),
    ]
)

INSTANCE_RATES = T.StructType(
    [
        T.StructField("cloud_provider", T.StringType()),
        T.StructField("instance_type", T.StringType()),
        T.StructField("vcpu", T.IntegerType()),
        T.StructField("ram", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("is_default", T.BooleanType()),
    ]
)

REGION_RATES = T.StructType(
    [
        T.StructField("cloud_provider", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("cost_multiplier", T.DoubleType()),
        T.StructField("is_default", T.BooleanType()),
    ]
)

CALENDAR_COLUMNS = [
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("week_num", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
]

CLEAN_BILLING = T.StructType(
    [
        T.StructField("date", T.DateType()) if f.name == "date" else f
        for f in RAW_BILLING.fields
    ]
    + CALENDAR_COLUMNS
)

FEATURE_COLUMNS = [
    T.StructField("cost_per_hour", T.DoubleType()),
    T.StructField("rolling_7d_cost", T.DoubleType()),
    T.StructField("rolling_30d_cost", T.DoubleType()),
    T.StructField("cost_vs_30d_avg", T.DoubleType()),
    T.StructField("idle_ratio", T.DoubleType()),
    T.StructField("cpu_7d_avg", T.DoubleType()),
    T.StructField("mem_7d_avg", T.DoubleType()),
    T.StructField("overprov_signal", T.IntegerType()),
    T.StructField("util_efficiency", T.DoubleType()),
    T.StructField("weekend_cost", T.DoubleType()),
    T.StructField("reservation_gap", T.IntegerType()),
    T.StructField("zombie_signal", T.IntegerType()),
    T.StructField("zero_request_flag", T.IntegerType()),
    T.StructField("zero_req_7d_sum", T.IntegerType()),
    T.StructField("monthly_cost", T.DoubleType()),
]

BILLING_FEATURES = T.StructType(CLEAN_BILLING.fields + FEATURE_COLUMNS)

# The ten anomaly model features, in model order.
MODEL_FEATURES = [
    "cpu_7d_avg",
    "mem_7d_avg",
    "cost_vs_30d_avg",
    "idle_ratio",
    "zombie_signal",
    "zero_req_7d_sum",
    "overprov_signal",
    "util_efficiency",
    "reservation_gap",
    "waste_score",
]


class SchemaError(ValueError):
    """Raised when an input table lacks required columns or types."""


def require_columns(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check that ``df`` has every column of ``schema`` with a castable type.

    Returns ``df`` projected onto the schema's columns, cast to the declared
    types, so that extra columns and type drift fail early instead of deep
    inside a job.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"{table} lacks required columns: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if present[f.name] == f.dataType:
            cols.append(df[f.name])
        else:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
    return df.select(*cols)


def empty_frame(spark, schema: T.StructType) -> DataFrame:
    """A typed empty DataFrame."""
    return spark.createDataFrame([], schema)
