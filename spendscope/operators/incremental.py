"""Incremental maintenance: current-row upserts and partial refreshes of
stored reports when new billing lines arrive.

Each refresh finds the keys the new lines touch (a small, de-duplicated
set), recomputes only those keys from the history (a semi-join, which
prunes month partitions of a month-partitioned history), and keeps every
other stored row as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators import features, reports
from spendscope.sources import store

DAY_KEYS = ["resource_id", "date"]
# Of two lines for the same day, the later one holds.
ARRIVAL = ["ingested_at", "line_id"]
# Lines of one resource from which on its days are combined before a shuffle.
MANY_LINES = 100_000


def current_rows(rows: DataFrame) -> DataFrame:
    """One row per resource-day: the line with the latest ingested_at,
    ties going to the larger line_id. Identical re-deliveries count once.

    The choice is an aggregation, so each task reduces its lines to one
    per resource-day before the shuffle. Arrival leads the compared values, so
    a line is carried once and not beside its own sort key.
    """
    keyed = rows.where(F.col("resource_id").isNotNull())
    others = [c for c in rows.columns if c not in (*DAY_KEYS, *ARRIVAL)]
    best = keyed.groupBy(*DAY_KEYS).agg(F.max(F.struct(*ARRIVAL, *others)).alias("r"))
    return best.select(*[F.col(c if c in DAY_KEYS else f"r.{c}").alias(c) for c in rows.columns])


def current_rows_by_resource(rows: DataFrame, many_lines: int = MANY_LINES) -> DataFrame:
    """``current_rows`` with all days of a resource in one task, so that windows
    over its days need no other shuffle.

    Mostly resources have few lines, and lines are sorted only once, after
    their shuffle. If one has very many, each task first reduces its lines to one
    per resource-day; the calendar then bounds a resource's rows.
    """
    lines = rows.groupBy("resource_id").agg(F.count(F.lit(1)).alias("n"))
    if lines.agg(F.max("n") > many_lines).first()[0]:
        return current_rows(rows).repartition("resource_id")
    return current_rows(rows.repartition("resource_id"))


def newer_rows(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The current rows of a batch of clean lines that a current-row table lacks
    or has an older line for. Only keys and arrivals of the table are compared."""
    stored = current.select(*DAY_KEYS, F.struct(*ARRIVAL).alias("_stored"))
    rows = current_rows(batch.select(*current.columns)).join(stored, DAY_KEYS, "left")
    newer = F.col("_stored").isNull() | (F.struct(*ARRIVAL) > F.col("_stored"))
    return rows.where(newer).select(*current.columns)


def merge_current_rows(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of clean lines into a current-row table: matching
    resource-days are replaced by a later line, others are inserted.
    Merging the same batch again changes nothing."""
    newer = newer_rows(current, batch)
    return current.join(newer.select(*DAY_KEYS), DAY_KEYS, "left_anti").select(*current.columns).unionByName(newer)


def refresh_monthly_summary(stored: DataFrame, history: DataFrame, new: DataFrame) -> DataFrame:
    """Bring a stored monthly summary up to date with ``new`` clean lines.

    ``history`` holds every clean line, the new ones included. Only the
    company, provider, service and month groups that new lines touch are
    recomputed; all other stored rows are kept unchanged.
    """
    keys = reports.MONTHLY_KEYS
    touched = new
    for k in keys:
        touched = touched.where(F.col(k).isNotNull())
    touched = touched.select(*keys).distinct()
    recomputed = reports.monthly_summary(history.join(touched, keys, "left_semi").select(*history.columns))
    kept = stored.join(touched, keys, "left_anti").select(*stored.columns)
    return kept.unionByName(recomputed)


def refresh_features(
    stored: DataFrame, history: DataFrame, new: DataFrame, since: tuple[int, int] = (0, 1)
) -> DataFrame:
    """The feature rows from month ``since`` on, updated for ``new`` clean lines,
    none of which is older; ``stored`` holds the present ones.

    A late line shifts the trailing windows and monthly totals of the later
    rows of its resource, so every resource with a new line is recomputed
    from that month on; rows of other resources are kept unchanged.
    """
    store.ensure_checkpoint_dir(history.sparkSession)
    first, at = since[0] * 12 + since[1], F.col("year") * 12 + F.col("month")
    touched = new.where(F.col("resource_id").isNotNull()).select("resource_id").distinct()
    begins = touched.join(_window_begins(history, first), "resource_id", "left").select(
        "resource_id", F.coalesce("_begin", F.lit(first)).alias("_begin")
    ).checkpoint(eager=True)
    # As a literal, the earliest month keeps older partitions from being read.
    earliest = begins.agg(F.min("_begin")).first()[0]
    lines = history.where(at >= F.lit(earliest if earliest is not None else first)).join(begins, "resource_id")
    recomputed = features.build_features(lines.where(at >= F.col("_begin")).select(*history.columns)).where(at >= first)
    kept = stored.join(begins, "resource_id", "left_anti").select(*stored.columns)
    return kept.unionByName(recomputed)


def _window_begins(history: DataFrame, first: int) -> DataFrame:
    """Per resource with lines before month ``first`` (year * 12 + month), the
    month ``_begin`` from which on its lines fill every trailing window of ``first``."""
    at = F.col("year") * 12 + F.col("month")
    back = Window.partitionBy("resource_id").orderBy(F.desc("_begin")).rowsBetween(Window.unboundedPreceding, 0)
    months = history.where(at < first).groupBy("resource_id", at.alias("_begin")).agg(F.count(F.lit(1)).alias("n"))
    after = months.withColumn("after", F.sum("n").over(back) - F.col("n"))
    return after.where(F.col("after") < features.LONGEST_WINDOW - 1).groupBy("resource_id").agg(F.min("_begin").alias("_begin"))
