"""Multi-stage jobs: incremental refreshes against full recomputes,
upserts, CSV round trips, provider extracts and the nightly chain."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from spendscope.operators import anomalies, cleanse, features, forecasting, incremental, reports
from spendscope.plans import anomaly, cleaning, nightly, reporting
from spendscope.sources import extracts, store, tables
from tests.compare import rows_of_spark

CUT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return cleanse.clean_billing(tables.billing_raw(spark, os.path.join(data_dir, "odd"))).cache()


def test_monthly_refresh_equals_full_recompute(clean):
    old, new = clean.where(F.col("ingested_at") < F.lit(CUT)), clean.where(F.col("ingested_at") >= F.lit(CUT))
    got = incremental.refresh_monthly_summary(reports.monthly_summary(old), clean, new)
    assert rows_of_spark(got) == rows_of_spark(reports.monthly_summary(clean))


def test_feature_refresh_equals_full_recompute(clean):
    old, new = clean.where(F.col("ingested_at") < F.lit(CUT)), clean.where(F.col("ingested_at") >= F.lit(CUT))
    got = incremental.refresh_features(features.build_features(old), clean, new)
    assert rows_of_spark(got) == rows_of_spark(features.build_features(clean))


def test_merge_keeps_the_latest_line_and_is_idempotent(spark):
    cols = "line_id long, resource_id string, date date, cost_usd double, ingested_at timestamp"
    d, t = dt.date(2025, 1, 1), dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    first = spark.createDataFrame([(1, "a", d, 1.0, t), (2, "b", d, 2.0, t), (3, None, d, 9.0, t)], cols)
    later = spark.createDataFrame(
        [(4, "a", d, 5.0, t + dt.timedelta(hours=1)), (5, "b", d, 7.0, t), (2, "b", d, 2.0, t)], cols
    )
    current = incremental.current_rows(first)
    once = incremental.merge_current_rows(current, later)
    twice = incremental.merge_current_rows(once, later)
    want = {("a", 4, 5.0), ("b", 5, 7.0)}
    assert {(r["resource_id"], r["line_id"], r["cost_usd"]) for r in once.collect()} == want
    assert rows_of_spark(twice) == rows_of_spark(once)


def test_provider_extracts_hold_every_row(spark, clean):
    root = tempfile.mkdtemp(prefix="extracts-")
    counts = {r["cloud_provider"]: r["rows"] for r in extracts.split_by_provider(clean, root).collect()}
    want = {r["cloud_provider"]: r["count"] for r in clean.groupBy("cloud_provider").count().collect()}
    assert counts == want
    again = {r["cloud_provider"]: r["rows"] for r in extracts.split_by_provider(clean, root).collect()}
    assert again == want


def test_extracts_with_shuffled_columns_combine(spark, data_dir):
    raw = tables.billing_raw(spark, os.path.join(data_dir, "odd"))
    base = tempfile.mkdtemp(prefix="combine-")
    cols = raw.columns
    raw.where("cloud_provider = 'aws'").write.parquet(f"{base}/a")
    raw.where("cloud_provider IS DISTINCT FROM 'aws'").select(*reversed(cols)).write.parquet(f"{base}/b")
    got = extracts.combine_extracts(spark, [f"{base}/a", f"{base}/b"])
    assert rows_of_spark(got) == rows_of_spark(raw)


def test_nightly_chain_counts_match_the_jobs(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="nightly-")
    out = {r["table_name"]: r["row_count"] for r in nightly.run_chain(tables.billing_raw(spark, sf0001), scratch).collect()}
    assert set(out) == {"billing_clean", "billing_features", "resources", "daily_costs", "monthly_summary",
                        "waste_summary", "anomaly_scores", "forecasts"}
    assert out["billing_clean"] == cleaning.clean_rows(spark, sf0001).count()
    assert out["billing_features"] == cleaning.feature_rows(spark, sf0001).count()
    assert out["monthly_summary"] == reporting.monthly_summary(spark, sf0001).count()
    assert out["anomaly_scores"] == anomaly.vectors(spark, sf0001).count()
    assert store.current_version(spark, scratch, "budget_alerts") is not None
    first = store.current_version(spark, scratch, "forecasts")
    again = {r["table_name"]: r["row_count"] for r in nightly.run_chain(tables.billing_raw(spark, sf0001), scratch).collect()}
    assert again == out
    assert store.current_version(spark, scratch, "forecasts") > first
    fits = forecasting.fit_status(store.read_published(spark, scratch, "forecast_fits"))
    assert fits.where("status = 'failed'").count() == 0


def test_features_do_not_depend_on_blocks(spark, clean):
    # Make one resource hot: its lines delivered 40 times over.
    hot_id = clean.where(F.col("resource_id").isNotNull()).select("resource_id").first()[0]
    copies = clean.where(F.col("resource_id") == hot_id).crossJoin(spark.range(40).select()).select(*clean.columns)
    rows = clean.unionByName(copies)
    named = rows.where(F.col("resource_id").isNotNull())
    whole = rows_of_spark(features.build_features(rows, block_rows=10**9))
    for size in (1, 7, 45, 1000):
        assert features.block_days(named, size).where("_blocks[0].block > 0").count() > 0
        assert rows_of_spark(features.build_features(rows, block_rows=size)) == whole


def test_report_jobs_publish_their_tables(spark, sf0001):
    root = store.dataset_root(spark, sf0001)
    for job, name in ((reporting.resources_table, "resources"), (reporting.daily_costs, "daily_costs"),
                      (reporting.monthly_summary, "monthly_summary"), (reporting.waste_summary, "waste_summary")):
        for _ in range(2):
            assert rows_of_spark(job(spark, sf0001)) == rows_of_spark(store.read_published(spark, root, name))


def test_recent_window_reads_only_its_months(spark, sf0001):
    root = tempfile.mkdtemp(prefix="window-")
    rows = store.publish(cleaning.feature_rows(spark, sf0001), root, "billing_features", partition_by=["year", "month"])
    plan = anomalies.recent_window(rows)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "month" in plan.split("PartitionFilters: ")[1].split("]")[0]


def test_positions_follow_the_order_across_tasks(spark):
    from spendscope.operators import positions

    # Built rows: a hot group 'a', a NULL group, repeated keys, many tasks.
    rows = [("a", i % 50) for i in range(3000)] + [(None, 1), (None, 0), ("b", 7), ("b", 7)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6)
    got = positions.positions_within(df, ["g"], ["v"], "idx").collect()
    by_group: dict = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["idx"], r["v"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [i for i, _ in pairs] == list(range(len(pairs)))
        assert [v for _, v in pairs] == sorted(v for _, v in pairs)
    assert len(by_group["a"]) == 3000 and len(by_group[None]) == 2
    flat = positions.with_positions(df, ["g", "v"]).select("_gpos").collect()
    assert sorted(r[0] for r in flat) == list(range(len(rows)))


def test_feature_windows_sort_the_lines_once(clean):
    assert features.build_features(clean)._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_dedupe_sorts_rows_once_unless_a_line_has_very_many_copies(spark, sf0001):
    raw = tables.billing_raw(spark, sf0001)
    few, many = cleanse.dedupe_billing_feed(raw), cleanse.dedupe_billing_feed(raw, many_copies=1)
    sorts = [d._jdf.queryExecution().executedPlan().toString().count("Sort [") for d in (few, many)]
    assert sorts == [1, 2]
    assert rows_of_spark(few) == rows_of_spark(many)
