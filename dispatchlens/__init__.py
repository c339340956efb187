"""dispatchlens: marketplace order and delivery analytics on Spark.

The library loads the nine raw marketplace exports, stages them into typed
frames, builds delivery, review, seller and retention marts, evaluates the
declared data-quality checks and derives the chart datasets of the delivery
dashboard.  Every model is a function from DataFrames to a DataFrame, so the
whole job is one Catalyst plan per output and runs unchanged from a laptop
to a large cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
