"""Failed writes, folder tables in streams, and repeated stamps, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.operators import layout, rollups
from caseflow.sinks import fs, partitions, serving, versions
from caseflow.sources import freshness
from caseflow.streaming import jobs
from caseflow.streaming.upsert import upsert


def rows_of(spark, store):
    return sorted((r["country"], r["confirmed"], r["updated"].month) for r in serving.read_store(spark, store, S.COUNTRY_SERVING_SCHEMA).collect())


def rollup(spark, rows):
    """Made-up country totals, one for each name, count and month."""
    return spark.createDataFrame([(dt.date(2021, m, 5), c, 0, n) for c, n, m in rows], "updated date, country string, death int, confirmed int")


def fails_before_files(monkeypatch):
    monkeypatch.setattr(partitions, "write_partitioned", lambda *args, **kwargs: 1 / 0)


def fails_after_files(monkeypatch):
    monkeypatch.setattr(fs, "create_text", lambda *args: 1 / 0)


def leaves_half_a_version(monkeypatch):
    whole = fs.create_text

    def half(spark, path, text):
        whole(spark, path, text[: len(text) // 2])
        raise ZeroDivisionError

    monkeypatch.setattr(fs, "create_text", half)


@pytest.mark.parametrize("fault", [fails_before_files, fails_after_files, leaves_half_a_version])
def test_a_failed_write_hides_and_loses_nothing(spark, workdir, monkeypatch, fault):
    store, start = f"{workdir}/store", dt.date(2021, 11, 1)
    before = [("a", 1, 10), ("a", 2, 11), ("b", 3, 12)]
    serving.seed_store(serving.with_fresh_ids(rollup(spark, before), 1), store)
    new = rollup(spark, [("a", 7, 11), ("c", 8, 12)])
    with monkeypatch.context() as broken:
        fault(broken)
        with pytest.raises(ZeroDivisionError):
            serving.replace_range(spark, store, new, start, S.COUNTRY_SERVING_SCHEMA)
        with pytest.raises(ZeroDivisionError):
            serving.append_rows(spark, store, new, S.COUNTRY_SERVING_SCHEMA)
    assert rows_of(spark, store) == before
    serving.append_rows(spark, store, rollup(spark, [("d", 9, 10)]), S.COUNTRY_SERVING_SCHEMA)
    assert rows_of(spark, store) == sorted([*before, ("d", 9, 10)])
    serving.replace_range(spark, store, new, start, S.COUNTRY_SERVING_SCHEMA)
    assert rows_of(spark, store) == [("a", 1, 10), ("a", 7, 11), ("c", 8, 12), ("d", 9, 10)]


def test_of_two_writes_at_once_one_is_refused(spark, workdir):
    row = rollup(spark, [("a", 1, 10)]).withColumn("month", F.trunc("updated", "month"))
    old = versions.current(spark, workdir, "month")
    partitions.append_partitions(row, workdir, "month", sort_keys=None)
    with pytest.raises(versions.ConcurrentWriteError):
        versions.write(spark, workdir, "month", lambda folder: row.write.partitionBy("month").parquet(folder), old, old.folders)
    assert versions.read(spark, workdir, "month").count() == 1
    assert len(fs.partition_values(spark, workdir, "load")) == 1


def test_a_plain_folder_keeps_its_partitions(spark, workdir):
    rows = rollup(spark, [("a", 1, 10), ("b", 2, 11)]).withColumn("month", F.trunc("updated", "month"))
    partitions.write_partitioned(rows, workdir, "month", sort_keys=None)
    partitions.replace_partitions(rows.where("country = 'b'").withColumn("confirmed", F.lit(5)), workdir, "month", values=[dt.date(2021, 11, 1)], sort_keys=None)
    assert sorted(r["confirmed"] for r in versions.read(spark, workdir, "month").collect()) == [1, 5]
    assert versions.superseded(spark, workdir, "month") == ["month=2021-11-01"]


def test_upserts_keep_other_keys(spark, workdir):
    store = f"{workdir}/store"
    upsert(spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("c", 1, 2)], "k string, v int, part int"), store, ["k"], "part")
    upsert(spark.createDataFrame([("a", 2, 1), ("c", 2, 2), ("d", 2, 3)], "k string, v int, part int"), store, ["k"], "part")
    assert sorted(map(tuple, versions.read(spark, store, "part").select("k", "v", "part").collect())) == [("a", 2, 1), ("b", 1, 1), ("c", 2, 2), ("d", 2, 3)]


def test_streams_read_folder_tables_and_nothing_beside_them(spark, sf0001, workdir):
    feed = spark.read.parquet(f"{sf0001}/case_reports.parquet")
    feed.repartition(4, F.rand(7)).write.parquet(f"{workdir}/case_reports.parquet")
    feed.limit(50).write.parquet(f"{workdir}/case_reports_old.parquet")
    for query in (jobs.stream_load_lag_windows, jobs.stream_country_totals):
        found, expected = (sorted(map(str, query(spark, folder).collect())) for folder in (workdir, sf0001))
        assert found == expected and found


def test_a_stamp_can_be_written_twice(spark, workdir):
    freshness.write_stamp(spark, f"{workdir}/state", 5)
    freshness.write_stamp(spark, f"{workdir}/state", 5)
    assert freshness.read_stamp(spark, f"{workdir}/state") == 5


def test_layout_audit_takes_a_plain_root(spark, workdir):
    data = spark.createDataFrame([(1, "2021-01-01")], "v int, updated string")
    partitions.write_partitioned(data, f"{workdir}/daily", sort_keys=("updated",))
    assert [r["is_valid"] for r in layout.audit_partition_layout(spark, f"{workdir}/daily").collect()] == [True]


def test_a_missing_count_stays_missing(spark):
    assert spark.createDataFrame([(None,), (1 << 40,)], "death long").select(rollups._clamp("death")).collect() == [(None,), (2147483647,)]
