"""Jobs over a billing data folder.

Each public function takes a ``SparkSession`` and the folder that holds the
input tables (``billing_raw``, ``resource_catalogue``, ``instance_rates``,
``region_rates``) and returns its result as a DataFrame. Jobs that publish
tables write them under the session's output root (see
``spendscope.sources.store``). Where a result can be stated in SQL, the
module keeps that SQL beside the job as a constant, written for DuckDB over
views of the same tables; the test suite runs both and compares.
"""
