"""Physical plan checks: no Python outside the model steps, no window
without a partition key on table-sized input, one shuffle for all feature
windows, and column pruning down to the scan."""

from __future__ import annotations

import re

import pytest

from spendscope.operators import cleanse, features, reports
from spendscope.plans import cleaning, forecast, pricing, reporting
from spendscope.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    cleaning.cleaning_audit, cleaning.quarantine_bad_rows, cleaning.duplicate_resource_days,
    reporting.resources_table, reporting.daily_costs, reporting.monthly_summary, reporting.monthly_summary_approx,
    reporting.company_monthly_waste, reporting.waste_summary, reporting.savings_by_company_label,
    reporting.top_savings_resources, reporting.spend_overview, reporting.resource_monthly_cost,
    pricing.price_usage, pricing.resource_calendar, pricing.billing_gaps, pricing.cost_reconciliation,
    pricing.catalogue_coverage, pricing.waste_score_estimate,
    forecast.daily_spend_company, forecast.daily_spend_service, forecast.spend_series,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_global_window(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), f"window without partition key in {job.__name__}"


def test_feature_windows_share_one_shuffle(spark, sf001):
    clean = cleanse.clean_billing(tables.billing_raw(spark, sf001))
    # With blocks or without, all lines are shuffled once.
    for block_rows in (features.BLOCK_ROWS, 200):
        exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", _plan(features.build_features(clean, block_rows)))
        assert len(exchanges) == 1 and ("_block" in exchanges[0]) == (block_rows == 200)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.monthly_summary(cleaning.clean_rows(spark, sf001)))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    cols = {c.split("#")[0] for c in scanned.split(",")}
    assert cols == {"date", "resource_id", "company", "cloud_provider", "service", "cpu_utilisation",
                    "memory_utilisation", "cost_usd", "waste_label"}
