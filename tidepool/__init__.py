"""tidepool: event analytics on Spark.

Time, session and count windows, windowed top-N, interval, window and as-of
joins, row patterns, running aggregates, watermark audits, and jobs that load
logs and change feeds into partitioned and keyed tables.  Every operator is a
plain function over DataFrames; the jobs in ``tidepool.plans`` wire them to
the shop tables.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
