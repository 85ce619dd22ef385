"""Readers and the freshness reload on small folders the tests build."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseflow import schema as S
from caseflow.operators.layout import audit_partition_layout
from caseflow.sources.freshness import ingest_if_modified, read_stamp
from caseflow.sources.tables import scan_partitioned, scan_snapshot


def _write(path, ids):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table({"id": pa.array(ids, pa.int64())}), path)


def test_partitioned_scan_skips_misplaced_files_and_audit_flags_them(spark, workdir):
    root = os.path.join(workdir, "daily")
    _write(os.path.join(root, "updated=2021-01-01", "part-0.parquet"), [1, 2])
    _write(os.path.join(root, "updated=2021-01-02", "part-0.parquet"), [3])
    _write(os.path.join(root, "day=2021-01-03", "part-0.parquet"), [4])
    _write(os.path.join(root, "part-9.parquet"), [5])
    _write(os.path.join(root, "updated=2021-02-31", "part-0.parquet"), [6])
    df = scan_partitioned(spark, root)
    got = sorted((r.id, str(r.updated)) for r in df.collect())
    assert (1, "2021-01-01") in got and (3, "2021-01-02") in got
    assert all(i not in (4, 5) for i, _ in got)
    audit = {r.rel_path: r.is_valid for r in audit_partition_layout(spark, "file:" + root).collect()}
    assert audit == {
        "updated=2021-01-01/part-0.parquet": True,
        "updated=2021-01-02/part-0.parquet": True,
        "day=2021-01-03/part-0.parquet": False,
        "part-9.parquet": False,
        "updated=2021-02-31/part-0.parquet": False,
    }


def test_empty_folders_read_as_empty_tables(spark, workdir):
    empty = os.path.join(workdir, "empty")
    os.makedirs(empty)
    assert scan_snapshot(spark, empty, S.FEED_SCHEMA).schema == S.FEED_SCHEMA
    assert scan_snapshot(spark, empty, S.FEED_SCHEMA).count() == 0
    assert scan_partitioned(spark, empty, schema=S.FEED_SCHEMA).count() == 0


def test_reload_only_when_strictly_newer(spark, workdir):
    source = os.path.join(workdir, "source")
    landing = os.path.join(workdir, "landing")
    state = os.path.join(workdir, "state")
    _write(os.path.join(source, "snapshot.parquet"), [1, 2, 3])
    t0 = int(time.time()) - 1000
    os.utime(os.path.join(source, "snapshot.parquet"), (t0, t0))

    first = ingest_if_modified(spark, source, landing, state)
    assert first["action"] == "load" and read_stamp(spark, state) == t0
    assert spark.read.parquet(first["landed"]).count() == 3

    assert ingest_if_modified(spark, source, landing, state)["action"] == "skip"

    # An older snapshot (stepped back) is not reloaded.
    os.utime(os.path.join(source, "snapshot.parquet"), (t0 - 50, t0 - 50))
    assert ingest_if_modified(spark, source, landing, state)["action"] == "skip"

    # A newer one is, and the stamp follows.
    _write(os.path.join(source, "snapshot.parquet"), [1, 2, 3, 4])
    os.utime(os.path.join(source, "snapshot.parquet"), (t0 + 50, t0 + 50))
    newer = ingest_if_modified(spark, source, landing, state)
    assert newer["action"] == "load" and newer["landed"] != first["landed"]
    assert read_stamp(spark, state) == t0 + 50
    assert spark.read.parquet(newer["landed"]).count() == 4
    # Earlier copies are kept; the newest complete one is current.
    from caseflow.sources.freshness import latest_landed

    assert latest_landed(spark, landing) == newer["landed"]


def test_failed_copy_keeps_the_stamp(spark, workdir):
    source = os.path.join(workdir, "source")
    state = os.path.join(workdir, "state")
    _write(os.path.join(source, "snapshot.parquet"), [1])
    blocker = os.path.join(workdir, "not-a-folder")
    with open(blocker, "w") as fh:
        fh.write("x")
    with pytest.raises(Exception):
        ingest_if_modified(spark, source, os.path.join(blocker, "landing"), state)
    assert read_stamp(spark, state) == 0


def test_file_cap_and_order(spark, sf001, workdir):
    from caseflow.operators.cleaning import clean_feed
    from caseflow.sinks.partitions import write_partitioned

    root = os.path.join(workdir, "capped")
    feed = spark.read.parquet(f"{sf001}/case_reports.parquet")
    write_partitioned(clean_feed(feed, dt.date(2021, 12, 1)), root, max_records=100)
    n = 0
    for d, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                rows = pq.read_table(os.path.join(d, name)).to_pylist()
                n += len(rows)
                assert len(rows) <= 100
                keys = [tuple((v is not None, v) for v in (r["country_region"], r["admin_region_1"], r["admin_region_2"])) for r in rows]
                assert keys == sorted(keys)
    assert n == clean_feed(feed, dt.date(2021, 12, 1)).count()


def test_snapshot_scan_skips_markers_and_checksums(spark, workdir):
    snap = os.path.join(workdir, "snapshot")
    _write(os.path.join(snap, "part-0.parquet"), [1, 2])
    _write(os.path.join(snap, "part-1.parquet"), [3])
    with open(os.path.join(snap, "_SUCCESS"), "w"):
        pass
    with open(os.path.join(snap, "notes.txt"), "w") as fh:
        fh.write("not data")
    assert sorted(r.id for r in scan_snapshot(spark, snap).collect()) == [1, 2, 3]
