"""Jobs over long histories read, keep and sort no more than they need."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.operators import anomalies, cleanse, features, incremental, pricing, reports
from spendscope.plans import cleaning, movements
from tests.compare import rows_of_spark


def _explained(df, mode: str) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode)
    return text.getvalue()


@pytest.fixture
def plain_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_generated_feature_code_is_short_enough_for_java_to_compile(spark, sf0001, plain_plans):
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", _explained(cleaning.feature_rows(spark, sf0001), "codegen"))
    assert sizes and max(map(int, sizes)) < 8000


def _clean(spark, days):
    schema = "line_id long, date date, resource_id string, cost_usd double, usage_hours double, get_requests long"
    rows = [(n, day, resource, float(n % 7), 24.0, n % 3) for n, (resource, day) in enumerate(days)]
    df = spark.createDataFrame(rows, schema)
    texts = {c: F.lit("a") for c in (*cleanse.TEXT_COLUMNS, "account_id", "instance_type")}
    numbers = {c: F.lit(5.0) for c in ("storage_gb", "cpu_utilisation", "memory_utilisation", "waste_score")}
    others = {"is_reserved": F.lit(False), "ingested_at": F.col("date").cast("timestamp")}
    return cleanse.add_calendar(df.withColumns(texts | numbers | others))


def test_recent_features_are_built_from_recent_lines(spark):
    first, last = dt.date(2025, 1, 1), dt.date(2025, 8, 20)
    every = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    # "rare" has a line every twelve days, "gone" none of late.
    days = [("daily", d) for d in every] + [("rare", d) for d in every[::12]] + [("gone", d) for d in every[:60]]
    clean = _clean(spark, days)
    lines = anomalies.lines_of_recent_window(clean, last)
    begins = {r["resource_id"]: r["begin"] for r in lines.groupBy("resource_id").agg(F.min("date").alias("begin")).collect()}
    assert begins == {"daily": dt.date(2025, 5, 1), "rare": first}
    wanted = anomalies.recent_window(features.build_features(clean), last)
    assert rows_of_spark(anomalies.recent_window(features.build_features(lines), last)) == rows_of_spark(wanted)


def test_gaps_are_found_without_sorting_the_calendar(spark, plain_plans):
    d = dt.date
    calendar = spark.createDataFrame(
        [("a", d(2025, 1, 30) + dt.timedelta(n)) for n in range(40)] + [("a", d(2025, 2, 2)), ("b", d(2025, 1, 1))],
        "resource_id string, date date",
    )
    billed = [d(2025, 1, 31), d(2025, 2, 1), d(2025, 2, 1), d(2025, 2, 3), d(2025, 2, 4), d(2025, 3, 1)]
    clean = spark.createDataFrame([("a", day) for day in billed] + [(None, d(2025, 2, 9))], "resource_id string, date date")
    gaps = pricing.billing_gaps(calendar, clean)
    wanted = [("a", d(2025, 1, 30), None), ("a", d(2025, 2, 2), 1), ("a", d(2025, 2, 2), 1)]
    wanted += [("a", d(2025, 2, n), n - 4) for n in range(5, 29)]
    assert sorted(map(tuple, gaps.collect()), key=str) == sorted(wanted, key=str)
    assert "Sort" not in _explained(gaps, "simple")


def test_spikes_sort_lines_only_after_their_shuffle(spark, sf0001, plain_plans):
    plan = _explained(movements.spend_spikes(spark, sf0001), "simple")
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Sort" not in plan.split("Exchange hashpartitioning(resource_id")[-1]


def test_days_of_resources_with_many_lines_are_the_same(spark):
    days = [("a", dt.date(2025, 1, 1 + n % 3)) for n in range(9)] + [("b", dt.date(2025, 1, 1)), (None, dt.date(2025, 1, 1))]
    clean = _clean(spark, days)
    wanted = rows_of_spark(incremental.current_rows(clean))
    assert len(wanted) == 4
    for many_lines in (8, 9):
        assert rows_of_spark(incremental.current_rows_by_resource(clean, many_lines)) == wanted


def test_savings_of_flagged_resources_clean_only_their_lines(spark, plain_plans):
    lines = _clean(spark, [(r, dt.date(2025, 1, n)) for r in "abc" for n in (1, 2)]).select(*[f.name for f in schemas.RAW_BILLING])
    raw = lines.withColumn("date", F.col("date").cast("string"))
    scores = spark.createDataFrame([("a", 1), ("b", 0)], "resource_id string, is_anomaly int")
    flagged = anomalies.lines_of_flagged(raw, scores)
    assert [r["resource_id"] for r in flagged.collect()] == ["a", "a"]
    plan = _explained(reports.waste_summary(cleanse.clean_billing(flagged).withColumns({c: F.lit(0) for c in ("zombie_signal", "overprov_signal", "weekend_cost")})), "simple")
    assert "lower(" in plan and "lower(" not in plan.split("CollectMetrics")[-1]
