"""Readers: the landed snapshot, the partitioned daily table, file listings,
the snapshot freshness check and JDBC serving tables."""

from caseflow.sources.tables import read_table, scan_partitioned, scan_snapshot
from caseflow.sources.listing import list_files

__all__ = ["list_files", "read_table", "scan_partitioned", "scan_snapshot"]
