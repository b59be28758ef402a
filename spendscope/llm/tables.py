"""Readers of the text tables and the cut of long lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.sources import store


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so later
    steps neither recompute it nor depend on the executors that made it."""
    store.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
