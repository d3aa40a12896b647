"""crashgrid: city traffic-safety analytics on Spark.

The library lands the crash export and the speed-camera export, cleans
them, tags every record with the community area that contains it through a
grid-indexed point-in-polygon join, pairs the two feeds day by day, and
publishes one wide table from which the reports and chart datasets are
computed.  Every operator is a function of DataFrames and Columns, so the
work runs on Spark's executors and scales with the cluster.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
