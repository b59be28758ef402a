"""spendscope: cloud cost and waste analytics on Apache Spark.

Daily per-resource billing lines are cleaned and priced, enriched with
rolling cost and utilisation signals, rolled up into spend and waste
reports, scored for anomalies with an isolation forest, forecast per
company and service, and checked against monthly budgets.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, windows, joins and aggregations; only model fitting and
scoring run as Arrow-batched pandas functions inside Spark tasks.
"""

__version__ = "0.1.0"
