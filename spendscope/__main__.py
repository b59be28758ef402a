"""Run one job over a data folder from the command line.

    python -m spendscope nightly_refresh s3a://bucket/billing/2025-06
    python -m spendscope monthly_summary /data/billing --show 20

The job publishes its tables as usual (see ``spendscope.sources.store``);
``--show`` also prints the first rows of its result. Session settings come
from ``spark-submit`` or the environment as for any Spark application.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from spendscope.plans import (
    anomaly,
    cleaning,
    exchange,
    forecast,
    movements,
    nightly,
    ownership,
    planning,
    pricing,
    reporting,
)

_MODULES = [cleaning, reporting, pricing, ownership, planning, movements, anomaly, forecast, exchange, nightly]


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
                params = getattr(fn, "__code__", None)
                if params is not None and params.co_varnames[:2] == ("spark", "sf_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m spendscope", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="data folder holding billing_raw.parquet and the rate tables")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"spendscope-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
