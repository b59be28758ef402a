"""Per-provider extracts and combining per-account extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.sources import store


def split_by_provider(clean: DataFrame, root: str, name: str = "provider_extracts") -> DataFrame:
    """Write the rows as one folder per cloud_provider value (NULL gets a
    folder of its own) in a single pass; returns the row count read back
    from each folder."""
    spark = clean.sparkSession
    version = store.new_version()
    path = store.version_path(root, name, version)
    clean.write.mode("errorifexists").partitionBy("cloud_provider").parquet(path)
    store.mark_published(spark, root, name, version)
    back = spark.read.option("basePath", path).parquet(path)
    return back.groupBy(F.col("cloud_provider").cast("string").alias("cloud_provider")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def combine_extracts(spark: SparkSession, paths: list[str], schema=schemas.RAW_BILLING) -> DataFrame:
    """Stack Parquet extracts by column name, whatever their column order,
    keeping repeats; each extract must carry every column of ``schema``."""
    frames = [schemas.require_columns(spark.read.parquet(p), schema, p) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), frames)
