"""Small made-up bills for the jobs on owners, plans and movements of spend."""

from __future__ import annotations

import datetime as dt

import pytest

from spendscope.operators import movements, ownership, planning
from spendscope.plans import cleaning

SCHEMA = (
    "line_id long, resource_id string, date date, year int, month int, company string, account_id string, "
    "cloud_provider string, service string, instance_type string, region string, environment string, team string, "
    "is_reserved boolean, usage_hours double, cpu_utilisation double, memory_utilisation double, cost_usd double, "
    "ingested_at timestamp"
)
PLAIN = {
    "company": "acme", "account_id": "1", "cloud_provider": "aws", "service": "ec2", "instance_type": "Big", "region": "r",
    "environment": "testing", "team": "t", "is_reserved": False, "usage_hours": 24.0, "cpu_utilisation": 10.0,
    "memory_utilisation": 10.0, "cost_usd": 1.0,
}


def _bill(spark, rows):
    """Rows of (resource, date, other values); lines arrive the day after."""
    out = []
    for i, (resource, day, values) in enumerate(rows):
        day = dt.date.fromisoformat(day) if isinstance(day, str) else day
        at = values.pop("at", None) or dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        out.append({"line_id": i, "resource_id": resource, "date": day, "year": day.year, "month": day.month, **PLAIN, **values, "ingested_at": at})
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return spark.createDataFrame([[row[n] for n in names] for row in out], SCHEMA)


def _cards(spark):
    types = [("aws", "big", 8, 32, 1.0, True), ("aws", "mid", 4, 16, 0.5, False), ("aws", "also", 4, 16, 0.5, False), ("aws", "tiny", 1, 1, 0.1, False)]
    rates = spark.createDataFrame(types, "cloud_provider string, instance_type string, vcpu int, ram int, price double, is_default boolean")
    regions = spark.createDataFrame([("aws", "r", "R", 2.0, True)], "cloud_provider string, region string, name string, cost_multiplier double, is_default boolean")
    return rates, regions


def _days(first, count):
    return [dt.date.fromisoformat(first) + dt.timedelta(days=i) for i in range(count)]


def test_versions_end_when_an_attribute_changes(spark):
    rows = [("a", "2025-01-01", {"team": None}), ("a", "2025-01-02", {"team": "x"}), ("a", "2025-01-05", {"team": None}),
            ("a", "2025-01-06", {"team": "y"}), ("a", "2025-01-07", {"team": "x"})]
    found = ownership.resource_history(_bill(spark, rows)).orderBy("version").collect()
    assert [(r.version, str(r.valid_from), r.valid_to and str(r.valid_to), r.days, r.team) for r in found] == [
        (1, "2025-01-01", "2025-01-01", 1, None), (2, "2025-01-02", "2025-01-05", 2, "x"),
        (3, "2025-01-06", "2025-01-06", 1, "y"), (4, "2025-01-07", None, 1, "x"),
    ]


def test_missing_teams_come_from_earlier_days_then_the_inventory(spark):
    rows = [("a", "2025-01-01", {"team": None}), ("a", "2025-01-02", {}), ("a", "2025-01-03", {"team": None}), ("b", "2025-01-01", {"team": None})]
    listed = spark.createDataFrame([("a", " Core ")], "resource_id string, team string")
    found = {r.team: (r.cost, r.filled_cost, r.resources) for r in ownership.team_costs(_bill(spark, rows), listed).collect()}
    assert found == {"core": (1.0, 1.0, 1), "t": (2.0, 1.0, 1), None: (1.0, 1.0, 1)}


@pytest.mark.parametrize("used,machines", [(20, 1), (19, 1), (18, 0)])
def test_a_machine_is_reserved_if_that_pays_off(spark, used, machines):
    plan = planning.commitment_plan(_bill(spark, [("a", day, {}) for day in _days("2025-01-01", used)]), *_cards(spark)).collect()
    assert len(plan) == machines
    if machines:
        # 24 hours a day at the list price of 1 times the region's 2.
        assert (plan[0].machines, plan[0].on_demand_cost, plan[0].planned_cost) == (1, used * 48.0, pytest.approx(446.4 * 2))


def test_rightsizing_takes_the_cheapest_type_that_fits(spark):
    rows = [(r, day, {"cpu_utilisation": cpu}) for r, cpu in (("fits", 40.0), ("full", 40.1)) for day in _days("2025-01-01", 5)]
    found = planning.rightsizing_plan(_bill(spark, rows), _cards(spark)[0]).collect()
    assert [(r.resource_id, r.current_type, r.recommended_type, r.est_monthly_savings) for r in found] == [("fits", "Big", "also", 15.0)]


def test_late_and_restated_days_move_a_closed_month(spark):
    close = dt.datetime(2025, 2, 4, tzinfo=dt.timezone.utc)
    before = close - dt.timedelta(microseconds=1)
    rows = [("a", "2025-01-01", {"at": before}), ("a", "2025-01-01", {"at": close, "cost_usd": 3.0}),
            ("b", "2025-01-02", {"at": close}), ("c", "2025-01-03", {"at": before, "cost_usd": None})]
    found = movements.month_close_drift(_bill(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("acme", 2025, 1, 1.0, 4.0, 3.0, 1, 1)]


def test_a_change_in_spend_is_explained(spark):
    rows = [("stays", "2025-01-01", {"usage_hours": 10.0, "cost_usd": 10.0}), ("stays", "2025-02-01", {"usage_hours": 5.0, "cost_usd": 6.0}),
            ("stops", "2025-01-01", {"cost_usd": 2.0}), ("starts", "2025-02-01", {"cost_usd": 4.0}), ("starts", "2025-05-01", {"cost_usd": 4.0})]
    found = [tuple(r)[1:] for r in movements.spend_change(_bill(spark, rows)).orderBy("year", "month").collect()]
    assert found == [
        (2025, 2, 12.0, 10.0, 4.0, -2.0, -5.0, 1.0), (2025, 3, 10.0, 0.0, 0.0, -10.0, 0.0, 0.0),
        (2025, 4, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), (2025, 5, 0.0, 4.0, 4.0, 0.0, 0.0, 0.0),
    ]


@pytest.mark.parametrize("last,spikes", [(0.7, 0), (0.7001, 1)])
def test_a_spike_is_over_a_fifth_more(spark, last, spikes):
    days = _days("2025-01-01", 29)
    rows = [(r, day, {"cost_usd": 0.5}) for r in "ab" for day in days[:-1]]
    rows += [("a", days[-1], {"cost_usd": 0.5}), ("b", days[-1], {"cost_usd": last})]
    found = movements.spend_spikes(_bill(spark, rows)).collect()
    assert [(r.date, r.spend, r.usual_high, r.top_resource, r.top_increase) for r in found] == [(days[-1], 1.2001, 1.0, "b", 0.2001)] * spikes


def test_a_resource_that_changes_service_rises_from_nothing(spark):
    days = _days("2025-01-01", 29)
    rows = [("a", day, {"service": "s3", "cost_usd": 5.0}) for day in days[:-1]] + [("b", day, {}) for day in days]
    rows += [("a", days[-1], {"cost_usd": 2.0})]
    found = movements.spend_spikes(_bill(spark, rows)).collect()
    assert [(r.service, r.date, r.spend, r.usual_high, r.top_resource, r.top_increase) for r in found] == [("ec2", days[-1], 3.0, 1.0, "a", 2.0)]


def test_resource_history_sorts_its_days_once(spark, sf0001):
    days = cleaning.clean_rows(spark, sf0001).dropDuplicates(["resource_id", "date"]).localCheckpoint()
    plan = ownership.resource_history(days)._jdf.queryExecution().executedPlan().toString()
    plan = plan.split("== Initial Plan ==")[-1]
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan
