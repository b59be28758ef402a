"""DataFrame operators of the cost and waste analytics: each takes and
returns Spark DataFrames and adds no action of its own."""
