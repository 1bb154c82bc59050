"""cardwatch: card-transaction risk analytics as Spark DataFrame jobs.

The package profiles raw card transactions, cleans and enriches them, builds
per-card and per-card-day behavioural indicators, flags suspicious card-days
with explainable rules, scores risk, compares cohorts and writes the results
as Parquet datasets.  Every operator is a function from DataFrames to a lazy
DataFrame built only from Spark's own expressions, so Catalyst plans the work
and it scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
