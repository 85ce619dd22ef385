"""DataFrame-to-DataFrame operators: cleaning, rollups, dashboard reports,
feed quality checks, time series and approximate summaries.

Every operator is lazy and composes with ``DataFrame.transform``.
"""
