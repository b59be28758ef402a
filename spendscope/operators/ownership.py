"""What was known of a resource on each day: dated versions of its attributes
and the team that owned it.

All jobs here take current billing rows, one per resource and day, so a window
over a resource holds no more rows than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions import exact_sum, normalise_text, scaled

TRACKED = [
    "company", "account_id", "cloud_provider", "service", "instance_type", "region", "environment", "team", "is_reserved",
]


def _by_day():
    return Window.partitionBy("resource_id").orderBy("date")


def last_known(column: str) -> Column:
    """The value on the resource's latest day up to this one that has any."""
    return F.last(column, ignorenulls=True).over(_by_day().rowsBetween(Window.unboundedPreceding, 0))


def resource_history(current: DataFrame) -> DataFrame:
    """One row per resource and version of its tracked attributes.

    A missing attribute keeps its last known value. A version lasts until a row
    differs from the one before; a return to earlier values is a new version.
    ``valid_to`` is the day before the next version, NULL for the last one, and
    ``days`` the number of billed days.
    """
    known = current.select(
        "resource_id",
        "date",
        F.struct(*[last_known(c).alias(c) for c in TRACKED]).alias("known"),
        F.row_number().over(_by_day()).alias("day"),
        F.lead("date").over(_by_day()).isNull().alias("ends"),
    )
    before = F.lag("known").over(_by_day())
    # Only the days on which a version starts and a resource's last day go on;
    # all windows share one sort order.
    edges = known.withColumn("starts", before.isNull() | (F.col("known") != before)).where("starts OR ends")
    last = F.last(F.when(F.col("ends"), F.col("day"))).over(_by_day().rowsBetween(0, Window.unboundedFollowing))
    versions = edges.withColumn("last", last).where("starts")
    following = F.lead(F.struct("date", "day")).over(_by_day())
    return versions.select(
        "resource_id",
        F.row_number().over(_by_day()).alias("version"),
        F.col("date").alias("valid_from"),
        F.date_sub(following["date"], 1).alias("valid_to"),
        (F.coalesce(following["day"], F.col("last") + 1) - F.col("day")).cast("long").alias("days"),
        "known.*",
    )


def team_costs(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Monthly cost per company and owning team.

    A row without a team takes the one its resource had last, then the one in
    the inventory; what is left belongs to team NULL. ``filled_cost`` is the part
    of the cost whose rows had no team of their own.
    """
    cost = F.sum(scaled("cost_usd", 4))
    # Months of a resource are few: the inventory joins these, not daily rows.
    months = (
        current.select("*", last_known("team").alias("known_team"), F.col("team").isNull().alias("filled"))
        .filter("company IS NOT NULL")
        .groupBy("company", "year", "month", "resource_id", "known_team", "filled")
        .agg(cost.alias("cost"))
    )
    listed = catalogue.select("resource_id", normalise_text("team").alias("listed_team"))
    return (
        months.join(listed, "resource_id", "left")
        .withColumn("team", F.coalesce("known_team", "listed_team"))
        .groupBy("company", "year", "month", "team")
        .agg(
            exact_sum(F.coalesce(F.sum("cost"), F.lit(0)), 4).alias("cost"),
            exact_sum(F.coalesce(F.sum(F.when(F.col("filled"), F.col("cost"))), F.lit(0)), 4).alias("filled_cost"),
            F.count_distinct("resource_id").alias("resources"),
        )
    )
