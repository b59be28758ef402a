"""Per-row cost, utilisation and waste signals over trailing row windows.

All windows share one partitioning by resource and block and one sort order,
so the feature stage shuffles and sorts the clean rows once. Trailing sums are
differences of running sums, so a line costs the same whatever a window's length.

A resource may have any number of lines, so its lines are cut into blocks at
day boundaries. Where the blocks begin follows from the number of lines per
resource and day; a block also gets the days that hold the 29 lines before it,
so every trailing window of up to 30 lines is complete inside one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.functions import clip, exact_mean, exact_sum, flag, half_even, scaled
from spendscope.sources import store

# Rows are ordered by day, then feed line id, within each resource. The month
# comes first so that the monthly total finds its rows sorted.
_ORDER = ["year", "month", "date", "line_id"]

# Lines of a resource after which a new block begins on the next day.
BLOCK_ROWS = 100_000
# Days of resources with several blocks that are sent to every task.
BROADCAST_ROWS = 100_000
# The longest trailing window, in lines.
LONGEST_WINDOW = 30


def add_zero_request_flag(df: DataFrame) -> DataFrame:
    """Backfill zero_request_flag (1 when a day served no requests)."""
    if "zero_request_flag" in df.columns:
        return df
    return df.withColumn("zero_request_flag", flag(F.col("get_requests") == F.lit(0)))


def build_features(clean: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add the 15 feature columns to clean rows that name a resource.

    Rolling means are exact on the fixed-point inputs (costs have four
    decimals, utilisation two) and rounded half to even once, so the values
    do not depend on how rows were partitioned or summed.
    """
    rows = clean.where(F.col("resource_id").isNotNull())
    placed = _in_blocks(rows, block_rows)

    month = Window.partitionBy("resource_id", "_block", "year", "month")
    monthly = exact_sum(F.coalesce("_month_cost", F.sum(_cost_s()).over(month)), 4)
    return _finish(_window_signals(placed, monthly).where(~F.col("_before")))


def _in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """``rows`` with their ``_block``, ``_month_cost`` and, where a row only
    comes before a block, ``_before``.

    Resources of more than one block are looked for first. Mostly there are
    none, and the lines go to their windows without a join.
    """
    store.ensure_checkpoint_dir(rows.sparkSession)
    lines = rows.groupBy("resource_id").agg(F.count(F.lit(1)).alias("n"))
    large = lines.where(F.col("n") > block_rows).select("resource_id").checkpoint(eager=True)
    if large.isEmpty():
        return rows.withColumns(
            {"_block": F.lit(0).cast("long"), "_before": F.lit(False), "_month_cost": F.lit(None).cast("long")}
        )
    days = block_days(rows.join(large, "resource_id", "left_semi"), block_rows).checkpoint(eager=True)
    count = days.count()
    # A resource that fits one block has no row in ``days``.
    first = F.array(F.struct(F.lit(0).cast("long").alias("block"), F.lit(False).alias("before")))
    return (
        rows.join(F.broadcast(days) if count <= BROADCAST_ROWS else days, ["resource_id", "date"], "left")
        .withColumn("_at", F.explode(F.coalesce("_blocks", first)))
        .withColumns({"_block": F.col("_at.block"), "_before": F.col("_at.before")})
    )


def block_days(rows: DataFrame, block_rows: int) -> DataFrame:
    """For resources of more than one block, each day's ``_blocks`` and the
    cost of its month, ``_month_cost``.

    A day belongs to one block and also comes before the blocks that begin
    fewer than 29 lines after it. The windows here run over a resource's
    days, whose number the calendar bounds.
    """
    by_day = Window.partitionBy("resource_id").orderBy("date")
    later = by_day.rowsBetween(1, LONGEST_WINDOW - 1)
    days = (
        rows.groupBy("resource_id", "date", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_cost_s()).alias("cost"))
        .withColumn("end", F.sum("n").over(by_day))
        .withColumn("lines", F.sum("n").over(Window.partitionBy("resource_id")))
        .where(F.col("lines") > block_rows)
        .withColumn("block", F.floor((F.col("end") - F.col("n")) / block_rows))
        .withColumn("begin", F.min(F.col("end") - F.col("n")).over(Window.partitionBy("resource_id", "block")))
        .withColumn("next", F.collect_set(F.struct("block", "begin")).over(later))
        .withColumn("_month_cost", F.sum("cost").over(Window.partitionBy("resource_id", "year", "month")))
    )
    follows = F.filter(
        "next",
        lambda x: (x["block"] > F.col("block")) & (x["begin"] - F.col("end") < LONGEST_WINDOW - 1),
    )
    own = F.array(F.struct(F.col("block"), F.lit(False).alias("before")))
    others = F.transform(follows, lambda x: F.struct(x["block"].alias("block"), F.lit(True).alias("before")))
    return days.select("resource_id", "date", F.concat(own, others).alias("_blocks"), "_month_cost")


def _cost_s() -> Column:
    return scaled(F.col("cost_usd"), 4)


def _window_signals(df: DataFrame, monthly: Column) -> DataFrame:
    """The window columns over the trailing 7 and 30 lines of a resource."""
    cost, cpu, mem = F.col("cost_usd"), F.col("cpu_utilisation"), F.col("memory_utilisation")
    measured = {"cost": (cost, _cost_s()), "cpu": (cpu, scaled(cpu, 2)), "mem": (mem, scaled(mem, 2))}
    by_line = Window.partitionBy("resource_id", "_block").orderBy(*_ORDER)
    so_far = by_line.rowsBetween(Window.unboundedPreceding, 0)
    running = {"_zero": F.sum(flag(F.col("get_requests") == F.lit(0))).over(so_far)}
    for name, (value, units) in measured.items():
        running[f"_{name}"] = F.sum(F.coalesce(units, F.lit(0))).over(so_far)
        running[f"_{name}_n"] = F.count(value).over(so_far)

    def trailing(name: str, lines: int) -> Column:
        """The sum over the current row and up to ``lines - 1`` rows before it."""
        return F.col(name) - F.lag(name, lines, 0).over(by_line)

    def mean(name: str, lines: int, places: int) -> Column:
        return exact_mean(F.col(f"_{name}_{lines}"), F.col(f"_{name}_n_{lines}"), places, places)

    wanted = [(name, 7) for name in running] + [("_cost", LONGEST_WINDOW), ("_cost_n", LONGEST_WINDOW)]
    sums = df.withColumns(running).withColumns({f"{name}_{lines}": trailing(name, lines) for name, lines in wanted})
    return sums.select(
        "*",
        mean("cost", 7, 4).alias("rolling_7d_cost"),
        mean("cost", LONGEST_WINDOW, 4).alias("rolling_30d_cost"),
        mean("cpu", 7, 2).alias("cpu_7d_avg"),
        mean("mem", 7, 2).alias("mem_7d_avg"),
        F.col("_zero_7").cast("int").alias("zero_req_7d_sum"),
        F.coalesce(monthly, F.lit(0.0)).alias("monthly_cost"),
    )


def _finish(stage: DataFrame) -> DataFrame:
    """The derived feature columns, in the table's column order."""
    cost, hours = F.col("cost_usd"), F.col("usage_hours")
    cpu, mem = F.col("cpu_utilisation"), F.col("memory_utilisation")

    a = clip(cpu, lo=0.1)
    b = clip(mem, lo=0.1)
    r30 = F.col("rolling_30d_cost")
    derived = {
        "cost_per_hour": F.when(hours > 0, half_even(cost / hours, 6)).otherwise(F.lit(0.0)),
        "cost_vs_30d_avg": F.when(r30 > 0, half_even(cost / r30, 4)).otherwise(F.lit(1.0)),
        "idle_ratio": F.when(hours > 0, half_even(clip(F.lit(1.0) - cpu / F.lit(100.0), 0.0, 1.0), 4)).otherwise(
            F.lit(0.0)
        ),
        "overprov_signal": flag((F.col("cpu_7d_avg") < 30) & (F.col("mem_7d_avg") < 40) & (hours > 0)),
        "util_efficiency": half_even(F.lit(2.0) * a * b / (a + b), 2),
        "weekend_cost": F.when(F.col("is_weekend"), half_even(cost, 4)).otherwise(F.lit(0.0)),
        "reservation_gap": flag(F.col("is_reserved") & (hours < 10)),
        "zombie_signal": flag((hours >= 22) & (cpu < 5)),
        "zero_request_flag": flag(F.col("get_requests") == F.lit(0)),
    }
    out = [F.col(f.name) for f in schemas.CLEAN_BILLING.fields]
    for f in schemas.FEATURE_COLUMNS:
        expr = derived.get(f.name, F.col(f.name))
        out.append(expr.cast(f.dataType).alias(f.name))
    return stage.select(*out)
