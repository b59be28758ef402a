"""Updates of stored tables that rewrite only the months they change.

The stored tables are laid out by year and month. Each update finds the months
that its lines touch, works out those months anew and replaces their partitions;
all other partitions keep their files. Running an update again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.operators import incremental, reports
from spendscope.plans.cleaning import CLEAN_PARTITIONS
from spendscope.sources import store


FEATURES = schemas.BILLING_FEATURES.fieldNames()

# Resource-days with a replaced line that are sent to every task.
BROADCAST_ROWS = 500_000


def months_of(rows: DataFrame) -> list[tuple[int, int]]:
    """The months that rows lie in: no more than the calendar has."""
    return sorted(tuple(r) for r in rows.select(*CLEAN_PARTITIONS).distinct().collect())


def _within(months: list[tuple[int, int]]) -> Column:
    """Rows of the given months; literal values, so other partitions are not read."""
    at = F.col("year") * 12 + F.col("month")
    return at.isin([year * 12 + month for year, month in months])


def _from_month(month: tuple[int, int]) -> Column:
    year, number = month
    return (F.col("year") > year) | ((F.col("year") == year) & (F.col("month") >= number))


def update_monthly_summary(root: str, history: DataFrame, new: DataFrame) -> DataFrame:
    """Bring the stored ``monthly_summary`` up to date with ``new`` clean lines,
    which ``history`` includes; returns the updated table."""
    columns = reports.monthly_summary(history).columns
    stored = store.read_published(new.sparkSession, root, "monthly_summary").select(*columns)
    months = months_of(new)
    if not months:
        return stored
    rows = incremental.refresh_monthly_summary(stored.where(_within(months)), history.where(_within(months)), new)
    return store.replace_partitions(rows, root, "monthly_summary", CLEAN_PARTITIONS, months)


def update_features(root: str, history: DataFrame, new: DataFrame) -> DataFrame:
    """Bring the stored ``billing_features`` up to date with ``new`` clean lines,
    which ``history`` includes; returns the updated table.

    Windows only look back, so months before the first new line stay. From
    there on, resources with new lines are worked out anew.
    """
    stored = store.read_published(new.sparkSession, root, "billing_features").select(*FEATURES)
    months = months_of(new)
    if not months:
        return stored
    later = _from_month(months[0])
    rows = incremental.refresh_features(stored.where(later), history, new, months[0])
    replaced = [m for m in set(months_of(stored) + months) if m >= months[0]]
    return store.replace_partitions(rows, root, "billing_features", CLEAN_PARTITIONS, replaced)


def merge_billing_days(root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of clean lines into the stored ``current_billing_days``,
    one current row per resource and day; returns the updated table.

    Lines that the table lacks, or has an older line for, are written first.
    Then only months with an older line are written again, without that line.
    """
    name = "current_billing_days"
    stored = store.read_published(batch.sparkSession, root, name).select(*batch.columns)
    newer = store.write_version(incremental.newer_rows(stored, batch), root, name, CLEAN_PARTITIONS)
    months = months_of(newer.rows)
    if not months:
        return stored
    keys = incremental.DAY_KEYS
    store.ensure_checkpoint_dir(batch.sparkSession)
    older = stored.where(_within(months)).select(*keys, *CLEAN_PARTITIONS).join(newer.rows.select(*keys), keys, "left_semi")
    older = older.checkpoint(eager=True)
    gone = older.select(*keys)
    gone = F.broadcast(gone) if older.count() <= BROADCAST_ROWS else gone
    changed = months_of(older)
    kept = stored.where(_within(changed)).join(gone, keys, "left_anti").select(*stored.columns)
    return store.replace_partitions(kept, root, name, CLEAN_PARTITIONS, changed, balance=False, added=newer.folders)


def reissue_month(root: str, month: tuple[int, int], lines: DataFrame) -> DataFrame:
    """Replace one month of the stored ``billing_clean`` by the clean ``lines``
    of the file reissued for it, and correct ``billing_features`` and
    ``monthly_summary``; returns the updated features.

    Resources of the month are known from its stored features, which change
    last: a run that stopped half way is made good by running it again.
    """
    spark = lines.sparkSession
    clean = store.replace_partitions(lines, root, "billing_clean", CLEAN_PARTITIONS, [month])
    summary = reports.monthly_summary(clean.where(_within([month])))
    store.replace_partitions(summary, root, "monthly_summary", CLEAN_PARTITIONS, [month])
    features = store.read_published(spark, root, "billing_features").select(*FEATURES)
    touched = features.where(_within([month])).select("resource_id").union(clean.where(_within([month])).select("resource_id"))
    later = _from_month(month)
    rows = incremental.refresh_features(features.where(later), clean, touched, month)
    replaced = [m for m in set([*months_of(features), month]) if m >= month]
    return store.replace_partitions(rows, root, "billing_features", CLEAN_PARTITIONS, replaced)
