"""Writers: the date-partitioned daily table, Parquet serving stores and the
quarantine folder. JDBC reads and writes live in :mod:`caseflow.sources.jdbc`."""

from caseflow.sinks.partitions import append_partitions, replace_partitions, replace_partitions_since, write_partitioned
from caseflow.sinks.serving import (
    append_rows,
    read_store,
    replace_dates,
    replace_range,
    rewrite_months,
    seed_store,
)

__all__ = [
    "append_partitions",
    "append_rows",
    "read_store",
    "replace_dates",
    "replace_partitions",
    "replace_partitions_since",
    "replace_range",
    "rewrite_months",
    "seed_store",
    "write_partitioned",
]
