"""How spend moves: after the books close, from month to month and from one
week to the next.

Sums are exact on the four decimals of costs, so totals and comparisons do not
depend on how rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import exact_sum, half_even, scaled

# Day of the next month on which a month's books close, at 00:00 UTC.
CLOSING_DAY = 4

WEEKS_BEFORE = [7, 14, 21, 28]


def _cost(column: str = "cost_usd") -> Column:
    return F.coalesce(scaled(column, 4), F.lit(0).cast("long"))


def _rows(*rows: dict[str, Column]) -> Column:
    """Several rows out of one; a row has NULL for the values it lacks."""
    names = {name: None for row in rows for name in row}
    return F.inline(F.array(*[F.struct(*[row.get(n, F.lit(None)).alias(n) for n in names]) for row in rows]))


def month_close_drift(clean: DataFrame) -> DataFrame:
    """The bill at the close of each month's books and the final one, per
    company and month.

    Both bills count one line per resource and day, the latest that had arrived.
    One aggregation finds both lines of a day, so the feed is read once.
    """
    closes = F.unix_date(F.date_add(F.last_day("date"), CLOSING_DAY)) * 86_400
    line = F.struct("line_id", "company", "cost_usd")
    arrival = F.struct("ingested_at", "line_id")
    days = (
        clean.filter("resource_id IS NOT NULL")
        .groupBy("resource_id", "date", "year", "month")
        .agg(
            F.max_by(line, arrival).alias("final"),
            F.max_by(line, F.when(F.unix_seconds("ingested_at") < closes, arrival)).alias("closed"),
        )
    )
    late = F.col("closed").isNull()
    counted = _rows(
        {
            "company": F.col("final.company"),
            "final_cost": _cost("final.cost_usd"),
            "late": late.cast("long"),
            "restated": (~late & (F.col("closed.line_id") != F.col("final.line_id"))).cast("long"),
        },
        {"company": F.col("closed.company"), "closed_cost": _cost("closed.cost_usd")},
    )
    return (
        days.select("year", "month", counted)
        .filter("company IS NOT NULL")
        .groupBy("company", "year", "month")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("closed_cost", "final_cost", "late", "restated")])
        .select(
            "company",
            "year",
            "month",
            exact_sum(F.col("closed_cost"), 4).alias("closed_cost"),
            exact_sum(F.col("final_cost"), 4).alias("final_cost"),
            exact_sum(F.col("final_cost") - F.col("closed_cost"), 4).alias("drift"),
            F.col("late").alias("late_days"),
            F.col("restated").alias("restated_days"),
        )
    )


def spend_change(current: DataFrame) -> DataFrame:
    """Each company's change in spend from one calendar month to the next, split
    into resources that started or stopped, changed usage and changed rates.

    A resource's month speaks for itself and for the month after: there it is
    the previous cost, and the cost that stopped if the resource has no rows.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    months = (
        current.filter("company IS NOT NULL")
        .groupBy("company", "resource_id", month.alias("at"))
        .agg(F.sum(_cost()).alias("cost"), F.coalesce(F.sum(scaled("usage_hours", 2)), F.lit(0)).alias("hours"))
    )
    by_month = Window.partitionBy("company", "resource_id").orderBy("at")
    before = F.lag(F.struct("at", "cost", "hours")).over(by_month)
    joined = months.select(
        "*",
        F.when(before["at"] == F.col("at") - 1, before).alias("before"),
        F.coalesce(F.lead("at").over(by_month) == F.col("at") + 1, F.lit(False)).alias("goes_on"),
    )
    usage = F.when(
        F.col("before.hours") > 0,
        (F.col("hours") - F.col("before.hours")) * F.col("before.cost") / F.col("before.hours"),
    )
    effects = _rows(
        {
            "at": F.col("at"),
            "rows": F.lit(1),
            "cost": F.col("cost"),
            "started": F.when(F.col("before").isNull(), F.col("cost")),
            "changed": F.col("cost") - F.col("before.cost"),
            # Decimals add up to the same sum in every order.
            "usage": usage.cast("decimal(38,8)"),
        },
        {"at": F.col("at") + 1, "previous": F.col("cost"), "stopped": F.when(~F.col("goes_on"), -F.col("cost"))},
    )
    sums = ["previous", "cost", "started", "stopped", "changed", "usage"]
    by_company = Window.partitionBy("company")
    totals = (
        joined.select("company", effects)
        .groupBy("company", "at")
        .agg(F.count("rows").alias("rows"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
        .select(
            "*",
            F.min("at").over(by_company).alias("first"),
            F.max(F.when(F.col("rows") > 0, F.col("at"))).over(by_company).alias("last"),
            F.lead("at").over(by_company.orderBy("at")).alias("next"),
        )
        .filter("at <= last")
    )
    # Months without any rows follow the one before them.
    spelled = totals.select("*", F.explode(F.sequence("at", F.greatest("at", F.col("next") - 1))).alias("shown")).filter("shown > first")

    def shown(value: Column) -> Column:
        return half_even(F.when(F.col("shown") == F.col("at"), value / 10_000).otherwise(0.0), 4)

    usage_sum = F.col("usage").cast("double")
    return spelled.select(
        "company",
        F.floor(F.col("shown") / 12).cast("int").alias("year"),
        (F.col("shown") % 12 + 1).cast("int").alias("month"),
        shown(F.col("previous")).alias("previous_cost"),
        shown(F.col("cost")).alias("cost"),
        shown(F.col("started")).alias("started"),
        shown(F.col("stopped")).alias("stopped"),
        shown(usage_sum).alias("usage_effect"),
        shown(F.col("changed") - usage_sum).alias("rate_effect"),
    )


def spend_spikes(current: DataFrame) -> DataFrame:
    """Days on which a company spends over a fifth more on a service than on any
    of the same weekdays of the four weeks before, with the resource that rose most.

    ``top_increase`` is that resource's cost less its mean over the four days;
    a day without a row counts as 0. The first 28 days of a series are not judged.
    """
    costs = current.filter("company IS NOT NULL AND service IS NOT NULL").select(
        "company", "service", "resource_id", "date", _cost().alias("cost")
    )

    def on_days_before(value: str, keys: str) -> list[Column]:
        frames = [f"PARTITION BY {keys} ORDER BY date RANGE BETWEEN {n} PRECEDING AND {n} PRECEDING" for n in WEEKS_BEFORE]
        return [F.expr(f"first({value}) OVER ({frame})") for frame in frames]

    # A resource has one row a day, which may belong to another series than the present one.
    rows_before = on_days_before("struct(company, service, cost)", "resource_id")
    same = [(old["company"] == F.col("company")) & (old["service"] == F.col("service")) for old in rows_before]
    before = [F.when(alike, old["cost"]).otherwise(F.lit(0).cast("long")) for alike, old in zip(same, rows_before)]
    # The rise times four is whole; its negative makes the least pair the top one.
    least = F.struct((sum(before[1:], before[0]) - 4 * F.col("cost")).alias("fall"), F.col("resource_id"))
    series = (
        costs.withColumn("least", least)
        .groupBy("company", "service", "date")
        .agg(F.sum("cost").alias("spend"), F.min("least").alias("top"))
    )
    spend_before = [F.coalesce(spend, F.lit(0).cast("long")) for spend in on_days_before("spend", "company, service")]
    judged = series.select(
        "*",
        F.greatest(*spend_before).alias("high"),
        F.min("date").over(Window.partitionBy("company", "service")).alias("first"),
    ).filter((F.col("date") >= F.date_add("first", WEEKS_BEFORE[-1])) & (5 * F.col("spend") > 6 * F.col("high")))
    return judged.select(
        "company",
        "service",
        "date",
        exact_sum(F.col("spend"), 4).alias("spend"),
        exact_sum(F.col("high"), 4).alias("usual_high"),
        F.col("top.resource_id").alias("top_resource"),
        (-F.col("top.fall") / 40_000.0).alias("top_increase"),
    )
