"""Updates of stored tables equal full recomputes, also when run twice, and
leave the files of untouched months alone."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spendscope.operators import cleanse, features, incremental, reports
from spendscope.plans import cleaning, updates
from spendscope.sources import store, tables
from tests.compare import rows_of_spark

CUT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
MONTH = (2025, 3)


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return cleanse.clean_billing(tables.billing_raw(spark, os.path.join(data_dir, "odd"))).cache()


def _publish(clean, root):
    by_month = {"partition_by": cleaning.CLEAN_PARTITIONS}
    store.publish(clean, root, "billing_clean", **by_month)
    store.publish(features.build_features(clean), root, "billing_features", **by_month)
    store.publish(reports.monthly_summary(clean), root, "monthly_summary", **by_month)


def _files(spark, root, name):
    files = store.read_published(spark, root, name).inputFiles()
    return {f for f in files if "/year=2024/" in f}


def test_updates_equal_full_recomputes(spark, clean, tmp_path):
    root = str(tmp_path)
    recent = F.col("ingested_at") >= F.lit(CUT)
    # Late lines for 2024 come with a later batch of their own.
    old, new = clean.where(~(recent & (F.col("year") == 2025))), clean.where(recent & (F.col("year") == 2025))
    _publish(old, root)
    before = {name: _files(spark, root, name) for name in ("billing_features", "monthly_summary")}
    assert all(before.values())
    for _ in range(2):
        summary = updates.update_monthly_summary(root, clean, new)
        rows = updates.update_features(root, clean, new)
        assert summary.columns == reports.monthly_summary(clean).columns
        assert rows_of_spark(summary) == rows_of_spark(reports.monthly_summary(clean))
        assert rows_of_spark(rows) == rows_of_spark(features.build_features(clean))
        assert {name: _files(spark, root, name) for name in before} == before
    assert rows_of_spark(updates.update_features(root, clean, new.limit(0))) == rows_of_spark(rows)


def test_reissued_month_replaces_its_lines(spark, clean, tmp_path):
    root = str(tmp_path)
    _publish(clean, root)
    before = _files(spark, root, "billing_features")
    in_month = (F.col("year") == MONTH[0]) & (F.col("month") == MONTH[1])
    # The made-up file lacks every third resource of the month.
    lines = incremental.current_rows(clean.where(in_month)).where(F.crc32(F.col("resource_id").cast("binary")) % 3 > 0)
    wanted = clean.where(~in_month).unionByName(lines)
    for _ in range(2):
        rows = updates.reissue_month(root, MONTH, lines)
        assert rows_of_spark(rows) == rows_of_spark(features.build_features(wanted))
        summary = store.read_published(spark, root, "monthly_summary")
        assert rows_of_spark(summary.select(*reports.monthly_summary(clean).columns)) == rows_of_spark(reports.monthly_summary(wanted))
    assert _files(spark, root, "billing_features") == before


def test_a_replaced_partition_may_become_empty(spark, tmp_path):
    root, schema = str(tmp_path), "v int, year int, month int"
    store.publish(spark.createDataFrame([(1, 2024, 1), (2, 2024, 2)], schema), root, "t", partition_by=["year", "month"])
    none = spark.createDataFrame([], schema)
    assert [tuple(r) for r in store.replace_partitions(none, root, "t", ["year", "month"], [(2024, 2)]).collect()] == [(1, 2024, 1)]
    assert store.replace_partitions(none, root, "t", ["year", "month"], [(2024, 1)]).count() == 0
    assert store.read_published(spark, root, "t").columns == ["v", "year", "month"]


def test_merged_days_equal_current_rows_and_keep_other_months(spark, clean, tmp_path):
    root = str(tmp_path)
    recent = (F.col("ingested_at") >= F.lit(CUT)) & (F.col("year") == 2025)
    first = incremental.current_rows(clean.where(~recent))
    store.publish(first, root, "current_billing_days", partition_by=cleaning.CLEAN_PARTITIONS)
    before = _files(spark, root, "current_billing_days")
    for _ in range(2):
        rows = updates.merge_billing_days(root, clean.where(recent))
        assert rows_of_spark(rows) == rows_of_spark(incremental.current_rows(clean))
        assert _files(spark, root, "current_billing_days") == before


def test_a_merge_writes_only_what_it_changes(spark, tmp_path):
    root, name = str(tmp_path), "current_billing_days"
    schema = "resource_id string, date date, ingested_at timestamp, line_id long, cost_usd double, year int, month int"

    def lines(*rows):
        made = [(r, dt.date(2025, m, 1), dt.datetime(2025, m, day), n, float(n), 2025, m) for r, m, day, n in rows]
        return spark.createDataFrame(made, schema)

    store.publish(lines(("a", 1, 2, 1), ("a", 2, 2, 2)), root, name, partition_by=cleaning.CLEAN_PARTITIONS)
    before = set(store.read_published(spark, root, name).inputFiles())
    # A new resource in January, a restated day in February.
    batch = lines(("b", 1, 3, 3), ("a", 2, 3, 4))
    merged = updates.merge_billing_days(root, batch)
    assert sorted(r["line_id"] for r in merged.collect()) == [1, 3, 4]
    after = set(merged.inputFiles())
    assert {f for f in before if "/month=1/" in f} <= after and not {f for f in before if "/month=2/" in f} & after
    again = updates.merge_billing_days(root, batch)
    assert set(again.inputFiles()) == after and rows_of_spark(again) == rows_of_spark(merged)


def test_recomputed_features_reach_back_no_further_than_their_windows(spark):
    # "daily" has a line a day, "rare" one in January and one in April.
    days = [("daily", 2025, m) for m in range(1, 7) for _ in range(30)] + [("rare", 2025, 1), ("rare", 2025, 4)]
    history = spark.createDataFrame(days, "resource_id string, year int, month int")
    begins = dict(incremental._window_begins(history, 2025 * 12 + 6).select("resource_id", "_begin").collect())
    assert begins == {"daily": 2025 * 12 + 5, "rare": 2025 * 12 + 1}
