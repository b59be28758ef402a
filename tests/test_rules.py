"""Hand-worked cases for the cleaning, feature and scoring rules:
thresholds, NULLs, rounding and the edge cases the rules decide."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.functions import clip, half_even
from spendscope.operators import anomalies, cleanse, features

AT = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)


def _raw(spark, rows):
    """Raw lines from dicts; unnamed columns are NULL."""
    names = [f.name for f in schemas.RAW_BILLING.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.RAW_BILLING)


def _line(i, **kw):
    base = {"line_id": i, "date": "2025-01-01", "resource_id": "r1", "company": "Acme", "cloud_provider": "AWS",
            "service": "EC2", "usage_hours": 10.0, "cpu_utilisation": 50.0, "memory_utilisation": 50.0,
            "cost_usd": 1.0, "get_requests": 5, "is_reserved": False, "waste_label": "normal", "ingested_at": AT}
    base.update(kw)
    return base


def test_half_even_differs_from_half_up(spark):
    row = spark.range(1).select(
        half_even(F.lit(0.125), 2).alias("a"), half_even(F.lit(2.5), 0).alias("b"),
        half_even(F.lit(-0.5), 0).alias("c"), F.round(F.lit(2.5), 0).alias("spark_round"),
    ).first()
    assert (row["a"], row["b"], row["c"], row["spark_round"]) == (0.12, 2.0, -0.0, 3.0)


def test_clip_keeps_null(spark):
    rows = spark.createDataFrame([(None,), (-1.0,), (150.0,), (42.0,)], "x double")
    got = [r[0] for r in rows.select(clip("x", 0.0, 100.0)).collect()]
    assert got == [None, 0.0, 100.0, 42.0]


@pytest.mark.parametrize("text,kept", [
    ("2025-01-01", True), ("2025-1-5", True), ("2024-02-29", True), ("2023-02-29", False),
    ("2025/01/01", False), ("01-01-2025", False), ("2025-13-01", False), ("", False), (None, False),
    (" 2025-01-01", False), ("2025-001-01", False),
])
def test_only_real_yyyy_m_d_days_are_kept(spark, text, kept):
    out = cleanse.clean_billing(_raw(spark, [_line(1, date=text)]))
    assert out.count() == (1 if kept else 0)


def test_cleaning_clamps_and_keeps_nulls(spark):
    raw = _raw(spark, [
        _line(1, cpu_utilisation=120.0, memory_utilisation=-3.0, usage_hours=30.0, cost_usd=-2.0),
        _line(2, cpu_utilisation=None, memory_utilisation=float("nan"), usage_hours=None, cost_usd=None),
    ])
    got = {r["line_id"]: r for r in cleanse.clean_billing(raw).collect()}
    one, two = got[1], got[2]
    assert (one["cpu_utilisation"], one["memory_utilisation"], one["usage_hours"], one["cost_usd"]) == (100.0, 0.0, 24.0, 0.0)
    assert (two["cpu_utilisation"], two["memory_utilisation"], two["usage_hours"], two["cost_usd"]) == (None, None, None, None)


def test_storage_size_kept_only_for_exact_storage_services(spark):
    raw = _raw(spark, [
        _line(1, service="S3", storage_gb=100.0), _line(2, service="s3", storage_gb=100.0),
        _line(3, service=" S3", storage_gb=100.0), _line(4, service="EC2", storage_gb=100.0),
        _line(5, service="EBS", storage_gb=None),
    ])
    got = {r["line_id"]: (r["service"], r["storage_gb"]) for r in cleanse.clean_billing(raw).collect()}
    assert got == {1: ("s3", 100.0), 2: ("s3", 0.0), 3: ("s3", 0.0), 4: ("ec2", 0.0), 5: ("ebs", 0.0)}


def test_labels_are_trimmed_of_unicode_space_and_lowered(spark):
    raw = _raw(spark, [_line(1, company="  Acme Corp\t", waste_label="　Zombie\n", team=None)])
    row = cleanse.clean_billing(raw).first()
    assert (row["company"], row["waste_label"], row["team"]) == ("acme corp", "zombie", None)


def test_calendar_columns(spark):
    row = cleanse.clean_billing(_raw(spark, [_line(1, date="2024-12-29")])).first()
    # 2024-12-29 is a Sunday in ISO week 52 of 2024.
    assert (row["year"], row["month"], row["day_of_week"], row["is_weekend"], row["week_num"], row["quarter"]) == (
        2024, 12, 6, True, 52, 4)


def test_trailing_windows_count_rows_not_days(spark):
    days = ["2025-01-01", "2025-01-02", "2025-01-10", "2025-02-01"]
    costs = [1.0, 2.0, 3.0, 4.0]
    raw = _raw(spark, [_line(i, date=d, cost_usd=c, get_requests=0) for i, (d, c) in enumerate(zip(days, costs))]
               + [_line(9, resource_id=None)])
    got = features.build_features(cleanse.clean_billing(raw)).orderBy("date").collect()
    assert len(got) == 4
    assert [r["rolling_7d_cost"] for r in got] == [1.0, 1.5, 2.0, 2.5]
    assert [r["zero_req_7d_sum"] for r in got] == [1, 2, 3, 4]
    assert [r["monthly_cost"] for r in got] == [6.0, 6.0, 6.0, 4.0]
    assert [r["cost_vs_30d_avg"] for r in got] == [1.0, round(2 / 1.5, 4), 1.5, 1.6]


def test_feature_signals_at_their_thresholds(spark):
    raw = _raw(spark, [
        _line(1, usage_hours=22.0, cpu_utilisation=4.99, memory_utilisation=10.0),
        _line(2, resource_id="r2", usage_hours=21.99, cpu_utilisation=1.0, is_reserved=True),
        _line(3, resource_id="r3", usage_hours=0.0, cpu_utilisation=0.0, memory_utilisation=0.0, cost_usd=2.0),
    ])
    got = {r["line_id"]: r for r in features.build_features(cleanse.clean_billing(raw)).collect()}
    assert (got[1]["zombie_signal"], got[2]["zombie_signal"]) == (1, 0)
    assert (got[1]["reservation_gap"], got[2]["reservation_gap"]) == (0, 0)
    assert got[1]["overprov_signal"] == 1 and got[3]["overprov_signal"] == 0
    assert got[3]["cost_per_hour"] == 0.0 and got[3]["idle_ratio"] == 0.0
    assert got[3]["util_efficiency"] == 0.1
    assert got[1]["idle_ratio"] == round(1 - 4.99 / 100, 4)


def test_reserved_under_ten_hours_is_a_gap(spark):
    raw = _raw(spark, [_line(1, is_reserved=True, usage_hours=9.99), _line(2, resource_id="r2", is_reserved=True, usage_hours=10.0),
                       _line(3, resource_id="r3", is_reserved=None, usage_hours=0.0)])
    got = {r["line_id"]: r["reservation_gap"] for r in features.build_features(cleanse.clean_billing(raw)).collect()}
    assert got == {1: 1, 2: 0, 3: 0}


def test_equal_raw_scores_normalise_to_zero(spark):
    raw = spark.createDataFrame([("a", -0.5), ("b", -0.5)], "resource_id string, raw_score double")
    got = [(r["anomaly_score"], r["is_anomaly"]) for r in anomalies.normalise_scores(raw).collect()]
    assert got == [(0.0, 0), (0.0, 0)]
    assert all(str(s) == "0.0" for s, _ in got)


def test_lowest_raw_score_is_one(spark):
    raw = spark.createDataFrame([("a", -0.7), ("b", -0.5), ("c", -0.6)], "resource_id string, raw_score double")
    got = {r["resource_id"]: (r["anomaly_score"], r["is_anomaly"]) for r in anomalies.normalise_scores(raw).collect()}
    assert got == {"a": (1.0, 1), "b": (0.0, 0), "c": (0.5, 1)}
