import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from caseflow.sinks import versions
from caseflow.streaming import jobs as J
from tests.oracle import assert_same

CASES = [
    (J.stream_daily_clean, J.STREAM_DAILY_CLEAN_SQL),
    (J.stream_country_totals, J.STREAM_COUNTRY_TOTALS_SQL),
    (J.stream_regional_totals, J.STREAM_REGIONAL_TOTALS_SQL),
    (J.stream_load_lag_windows, J.STREAM_LOAD_LAG_WINDOWS_SQL),
    (J.stream_partition_watch, J.STREAM_PARTITION_WATCH_SQL),
    (J.stream_top_regions, J.STREAM_TOP_REGIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_final_result(spark, sf0001, query, sql):
    assert_same(query(spark, sf0001), sf0001, sql)


def test_stream_freshness_matches_batch_rule(spark, sf001):
    from pyspark.sql import functions as F

    from caseflow.operators.freshness import freshness_decisions

    got = {tuple(r) for r in J.stream_freshness_decisions(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/feed_fetches.parquet")
    # The stream takes checks in log order: the same rule ordered by fetch_id.
    batch = freshness_decisions(log, order=("fetch_id",), block=F.floor(F.col("fetch_id") / 256)).collect()
    assert got == {(r.fetch_id, r.remote_epoch, r.action, r.stamp_after) for r in batch}


def _split_table(src, dst_dir, name, parts):
    table = pq.read_table(src)
    n = table.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{name}-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize(
    "starter,name,reader",
    [
        ("start_country_totals", "country", ["updated", "country", "death", "confirmed"]),
        ("start_daily_clean", "daily", None),
    ],
)
def test_restart_resumes_without_double_counting(spark, sf0001, workdir, starter, name, reader):
    # Inputs arrive in three files; the job stops after the first and resumes later.
    incoming = os.path.join(workdir, "incoming")
    os.makedirs(incoming)
    staged = _split_table(os.path.join(sf0001, "case_reports.parquet"), workdir, "case_reports", 3)
    os.rename(staged[0], os.path.join(incoming, os.path.basename(staged[0])))
    paths = J.StreamPaths(os.path.join(workdir, "job"))
    schema = spark.read.parquet(os.path.join(sf0001, "case_reports.parquet")).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        getattr(J, starter)(stream, paths)

    run()
    for p in staged[1:]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    run()
    run()
    if name == "country":
        out = versions.read(spark, paths.output("country"), "month").select(*reader)
        assert_same(out, sf0001, J.STREAM_COUNTRY_TOTALS_SQL)
    else:
        from caseflow import schema as S
        from pyspark.sql import functions as F

        out = spark.read.parquet(paths.output("daily"))
        out = out.select([F.col(f.name).cast(f.dataType) for f in S.FEED_SCHEMA.fields])
        assert_same(out, sf0001, J.STREAM_DAILY_CLEAN_SQL)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_final_result_on_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_freshness_state_survives_restart(spark, sf001, workdir):
    from pyspark.sql import functions as F

    from caseflow.operators.freshness import freshness_decisions

    # The check log arrives in three files in log order; the job stops after the first.
    incoming = os.path.join(workdir, "incoming")
    os.makedirs(incoming)
    table = pq.read_table(os.path.join(sf001, "feed_fetches.parquet")).sort_by("fetch_id")
    step = (table.num_rows + 2) // 3
    parts = []
    for i in range(3):
        path = os.path.join(workdir, f"feed_fetches-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        parts.append(path)
    os.rename(parts[0], os.path.join(incoming, os.path.basename(parts[0])))
    paths = J.StreamPaths(os.path.join(workdir, "job"))
    schema = spark.read.parquet(os.path.join(sf001, "feed_fetches.parquet")).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        J.start_freshness_decisions(stream, paths)

    run()
    for p in parts[1:]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    run()
    got = {tuple(r) for r in spark.read.parquet(paths.output("decisions")).select(
        "fetch_id", "remote_epoch", "action", "stamp_after").collect()}
    log = spark.read.parquet(os.path.join(sf001, "feed_fetches.parquet"))
    batch = freshness_decisions(log, order=("fetch_id",), block=F.floor(F.col("fetch_id") / 256)).collect()
    assert got == {(r.fetch_id, r.remote_epoch, r.action, r.stamp_after) for r in batch}


def test_complete_days_are_reported_and_corrected(spark, workdir):
    # Made-up load times: the second file holds a late row of the first day, the third nothing new for it.
    incoming, paths = os.path.join(workdir, "incoming"), J.StreamPaths(os.path.join(workdir, "job"))
    schema = T.StructType([T.StructField("updated", T.DateType()), T.StructField("load_time", T.TimestampNTZType())])
    at = lambda day, hour=5: dt.datetime(2021, 5, day, hour)
    files = [[at(1), at(1), at(2)], [at(1, 23), at(3)], [at(3, 1), None]]
    reports = []
    for rows in files:
        spark.createDataFrame([(dt.date(2021, 4, 20), t) for t in rows], schema).coalesce(1).write.mode("append").parquet(incoming)
        J.start_load_lag_windows(spark.readStream.schema(schema).parquet(incoming), paths)
        J.report_complete_days(spark, paths.output("lag"), paths.output("complete"))
        found = versions.read(spark, paths.output("complete"), "month").select("window_start", "loaded", "revision").collect()
        reports.append(sorted((r[0].day, r[1], r[2]) for r in found))
    assert reports == [[(1, 2, 1)], [(1, 3, 2), (2, 1, 1)], [(1, 3, 2), (2, 1, 1)]]


def test_an_upsert_does_not_work_the_state_out_again(spark, workdir, monkeypatch):
    from pyspark.sql import functions as F

    from caseflow.streaming import upsert as U

    write, lineage = U.replace_partitions, []

    def noted(rows, *args, **kwargs):
        lineage.append(rows._jdf.queryExecution().toRdd().toDebugString())
        return write(rows, *args, **kwargs)

    monkeypatch.setattr(U, "replace_partitions", noted)
    spark.range(20).select((F.col("id") % 5).alias("k")).write.parquet(f"{workdir}/rows")
    totals = spark.readStream.schema("k long").parquet(f"{workdir}/rows").groupBy("k").count().withColumn("part", F.col("k") % 2)
    paths = J.StreamPaths(workdir)
    J._run(totals.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint("rows")).foreachBatch(J._upsert_sink(paths.output("store"), ["k"], "part")))
    assert len(lineage) == 1 and "StateStore" not in lineage[0]
    assert sorted(map(tuple, versions.read(spark, paths.output("store"), "part").select("k", "count").collect())) == [(k, 4) for k in range(5)]
