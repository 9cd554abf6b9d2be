"""Sales and finance warehouse on Spark.

Loads a retail chain's operational tables into a star schema with dense
surrogate keys and integrity checks, derives three labelled datasets for
machine learning (repurchase within 90 days, receipt more than 30 days late,
revenue over the next 30 days), publishes them as CSV or month-partitioned
Parquet, and reconciles a separate financial-transactions feed against the
people registry.

Everything is expressed with the DataFrame API so that Catalyst and AQE plan
the joins, shuffles and windows; no Python UDF runs in a hot path.
"""

__version__ = "0.1.0"
