"""contrail: flight-operations analytics on Apache Spark.

Loads delivered airline files into typed warehouse tables, profiles and samples
them, answers the delay and cancellation reports, serves airport and route
lookups as batch joins, and keeps a few of those answers up to date with
Structured Streaming.  Every job is a DataFrame plan: Catalyst pushes filters
and projections into the scans, aggregations combine map-side before the
shuffle, and dimension tables are broadcast only after their size is checked.
"""

__version__ = "0.1.0"
