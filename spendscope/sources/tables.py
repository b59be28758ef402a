"""Typed readers for the input tables of a billing data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Reads
declare the expected columns and fail early when one is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    if schema is not None:
        df = schemas.require_columns(df, schema, name)
    return df


def billing_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "billing_raw", schemas.RAW_BILLING)


def pooled_billing(spark: SparkSession, folder: str) -> DataFrame:
    """The feed of a shared platform, with the columns of ``billing_raw``."""
    return read_table(spark, folder, "pooled_billing", schemas.RAW_BILLING)


def resource_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "resource_catalogue", schemas.RESOURCE_CATALOGUE)


def instance_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "instance_rates", schemas.INSTANCE_RATES)


def region_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "region_rates", schemas.REGION_RATES)
