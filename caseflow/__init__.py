"""caseflow: a PySpark library for a daily case-count feed by country and place.

Cleaning into a date-partitioned daily table, re-runnable range refreshes of
the place-level and country-level serving tables, dashboard reports, feed
quality checks, per-country series and Structured Streaming jobs, all built
on DataFrame operations and built-in Spark functions.
"""

__version__ = "0.1.0"
