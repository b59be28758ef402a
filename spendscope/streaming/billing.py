"""Streaming cleaning, daily company spend, zombie alerts and the monthly
summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope import schemas
from spendscope.functions import exact_sum, scaled
from spendscope.operators import cleanse, reports

ZOMBIE_COLUMNS = ["line_id", "resource_id", "date", "company", "usage_hours", "cpu_utilisation", "cost_usd", "ingested_at"]


def billing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw billing lines as they land, oldest files first."""
    reader = spark.readStream.schema(schemas.RAW_BILLING).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_clean_billing(
    spark: SparkSession, landing: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Clean lines as they land and append them to ``out/billing_clean``.

    Cleaning is row-local, so each micro-batch is cleaned on its own; the
    file sink commits each batch once, so a restart neither loses nor
    repeats rows.
    """
    clean = cleanse.clean_billing(billing_stream(spark, landing, max_files_per_trigger))
    writer = (
        clean.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoints/billing_clean")
        .outputMode("append")
        .option("path", f"{out}/billing_clean")
    )
    return _start(writer, available_now)


def read_stream_clean(spark: SparkSession, out: str) -> DataFrame:
    """The committed rows of the streamed clean table."""
    return spark.read.schema(schemas.CLEAN_BILLING).parquet(f"{out}/billing_clean")


def stream_company_daily_spend(
    spark: SparkSession, landing: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Running spend and row count per company and day.

    The totals live in the streaming state store (checkpointed), so late
    lines of any age update their day; each micro-batch emits the days it
    changed, tagged with the batch id, to ``out/company_daily_spend``.
    """
    clean = cleanse.clean_billing(billing_stream(spark, landing, max_files_per_trigger))
    totals = (
        clean.where(F.col("company").isNotNull())
        .groupBy("company", "date")
        .agg(F.sum(scaled(F.col("cost_usd"), 4)).alias("_spend"), F.count(F.lit(1)).alias("rows"))
    )
    sink = f"{out}/company_daily_spend"

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(sink)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/company_daily_spend")
        .foreachBatch(emit)
    )
    return _start(writer, available_now)


def read_company_daily_spend(spark: SparkSession, out: str) -> DataFrame:
    """Current spend per company and day: each day's row from the latest
    batch that updated it (a replayed batch writes identical rows)."""
    updates = spark.read.parquet(f"{out}/company_daily_spend")
    latest = updates.groupBy("company", "date").agg(
        F.max_by(F.struct("_spend", "rows"), F.col("batch_id")).alias("s")
    )
    return latest.select(
        "company",
        "date",
        F.coalesce(exact_sum(F.col("s._spend"), 4), F.lit(0.0)).alias("spend"),
        F.col("s.rows").cast("long").alias("rows"),
    )


def zombie_lines(clean: DataFrame) -> DataFrame:
    """Lines running 22 hours or more at under 5% CPU."""
    return clean.where((F.col("usage_hours") >= 22) & (F.col("cpu_utilisation") < 5)).select(*ZOMBIE_COLUMNS)


def stream_zombie_alerts(
    spark: SparkSession, landing: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """One alert per zombie line as it lands; re-delivered lines alert once.

    The de-duplication state holds only the ids of alerting lines.
    """
    clean = cleanse.clean_billing(billing_stream(spark, landing, max_files_per_trigger))
    alerts = zombie_lines(clean).dropDuplicates(["line_id"])
    writer = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/_checkpoints/zombie_alerts")
        .outputMode("append")
        .option("path", f"{out}/zombie_alerts")
    )
    return _start(writer, available_now)


def read_zombie_alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/zombie_alerts").select(*ZOMBIE_COLUMNS)


def stream_monthly_summary(
    spark: SparkSession, landing: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Maintain the monthly summary as lines land, late lines included.

    The exact distinct resource count needs each month's set of resources,
    which streaming aggregation cannot keep. Each micro-batch therefore
    appends its partial sums per month and resource, tagged with the batch
    id; the summary is the merge of all partials, so a replayed batch changes
    nothing. Each batch also emits the refreshed rows of the groups it touched.
    """
    clean = cleanse.clean_billing(billing_stream(spark, landing, max_files_per_trigger))
    keyed = clean.where(
        F.col("company").isNotNull() & F.col("cloud_provider").isNotNull() & F.col("service").isNotNull()
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        cpu, mem = F.col("cpu_utilisation"), F.col("memory_utilisation")
        partial = batch.groupBy(*reports.MONTHLY_KEYS, "resource_id").agg(
            F.sum(scaled(F.col("cost_usd"), 4)).alias("_cost"),
            F.sum(F.when(reports.is_waste(), scaled(F.col("cost_usd"), 4))).alias("_waste"),
            F.sum(scaled(cpu, 2)).alias("_cpu"),
            F.count(cpu).alias("_ncpu"),
            F.sum(scaled(mem, 2)).alias("_mem"),
            F.count(mem).alias("_nmem"),
        )
        # Month folders let the refresh below read only the touched months.
        partial.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("year", "month").parquet(
            f"{out}/monthly_partials"
        )
        written = spark.read.parquet(f"{out}/monthly_partials").where(F.col("batch_id") == batch_id)
        touched = written.select(*reports.MONTHLY_KEYS).distinct()
        at = F.col("year") * 12 + F.col("month")
        months = [r[0] for r in touched.select(at).distinct().collect()]
        if not months:
            return
        fresh = _merged(_partials(spark, out).where(at.isin(months)))
        fresh = fresh.join(touched, reports.MONTHLY_KEYS, "left_semi")
        fresh.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/monthly_updates")

    writer = keyed.writeStream.option("checkpointLocation", f"{out}/_checkpoints/monthly_summary").foreachBatch(emit)
    return _start(writer, available_now)


def read_monthly_summary(spark: SparkSession, out: str) -> DataFrame:
    """The monthly summary merged from all committed partials."""
    return _merged(_partials(spark, out))


def _partials(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/monthly_partials")


def _merged(partials: DataFrame) -> DataFrame:
    """Summary rows of partial sums, each batch's counted once."""
    once = partials.dropDuplicates([*reports.MONTHLY_KEYS, "resource_id", "batch_id"])
    sums = once.groupBy(*reports.MONTHLY_KEYS).agg(
        F.coalesce(F.sum("_cost"), F.lit(0)).alias("_cost"),
        F.coalesce(F.sum("_waste"), F.lit(0)).alias("_waste"),
        F.sum("_cpu").alias("_cpu"),
        F.sum("_ncpu").alias("_ncpu"),
        F.sum("_mem").alias("_mem"),
        F.sum("_nmem").alias("_nmem"),
        F.count_distinct("resource_id").alias("active_resources"),
    )
    return reports.monthly_finish(sums)
