"""Streaming jobs run over a landing folder the test fills in arrival
order, stopped part way and restarted: the final tables must equal the
batch jobs over all lines, with no line lost or counted twice."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendscope.operators import cleanse, reports, spend
from spendscope.sources import tables
from spendscope.streaming import billing
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return tables.billing_raw(spark, os.path.join(data_dir, "odd"))


def _land(raw, landing: str, first: int, last: int, chunks: int = 6) -> None:
    """Write chunks first..last-1 of the feed, in ingestion order, one file each."""
    ordered = raw.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy("ingested_at", "line_id")))
    for i in range(first, last):
        part = ordered.where(F.col("_chunk") == i + 1).drop("_chunk")
        part.coalesce(1).write.parquet(f"{landing}/part-{i:04d}")


def _undo_last_commit(out: str, name: str) -> None:
    """Remove the newest commit marker of a stream this test ran, as if the
    run stopped after writing its last batch but before committing it."""
    commits = sorted(glob.glob(f"{out}/_checkpoints/{name}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _run_twice(spark, raw, start, name):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(raw, landing, 0, 3)
    start(spark, f"{landing}/*", out, available_now=True, max_files_per_trigger=1).awaitTermination()
    _undo_last_commit(out, name)
    _land(raw, landing, 3, 6)
    start(spark, f"{landing}/*", out, available_now=True, max_files_per_trigger=2).awaitTermination()
    return out


def test_stream_clean_restarts_without_loss_or_repeats(spark, raw):
    out = _run_twice(spark, raw, billing.stream_clean_billing, "billing_clean")
    got = billing.read_stream_clean(spark, out)
    assert rows_of_spark(got) == rows_of_spark(cleanse.clean_billing(raw).select(*got.columns))


def test_stream_daily_spend_restarts(spark, raw):
    out = _run_twice(spark, raw, billing.stream_company_daily_spend, "company_daily_spend")
    got = billing.read_company_daily_spend(spark, out)
    clean = cleanse.clean_billing(raw).where(F.col("company").isNotNull())
    want = clean.groupBy("company", "date").agg(F.count(F.lit(1)).alias("rows"))
    want = spend.daily_spend_company(clean).select("company", F.col("ds").alias("date"), F.col("y").alias("spend")).join(
        want, ["company", "date"]
    )
    assert rows_of_spark(got, 6) == rows_of_spark(want.select(*got.columns), 6)


def test_stream_zombie_alerts_once_per_line(spark, raw):
    out = _run_twice(spark, raw, billing.stream_zombie_alerts, "zombie_alerts")
    got = billing.read_zombie_alerts(spark, out)
    want = billing.zombie_lines(cleanse.clean_billing(raw)).dropDuplicates(["line_id"])
    assert got.count() == got.select("line_id").distinct().count()
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_monthly_summary_restarts(spark, raw):
    out = _run_twice(spark, raw, billing.stream_monthly_summary, "monthly_summary")
    got = billing.read_monthly_summary(spark, out)
    assert rows_of_spark(got) == rows_of_spark(reports.monthly_summary(cleanse.clean_billing(raw)))


def test_stream_monthly_summary_reads_each_line_once(spark, raw, tmp_path):
    _land(raw, str(tmp_path / "landing"), 0, 2, chunks=2)
    query = billing.stream_monthly_summary(spark, str(tmp_path / "landing/*"), str(tmp_path / "out"))
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == raw.count()
