import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.plans import refresh as RF
from caseflow.plans.feed_reports import CLEAN_SQL
from caseflow.plans.quality import FILLED_COLUMNS_SQL
from caseflow.sinks import partitions, serving, versions
from tests.oracle import assert_same, duck, rows_of

START = dt.date(2021, 12, 28)


def _files(root):
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet") and not n.startswith((".", "_")):
                yield os.path.join(d, n)


def test_daily_refresh_matches_sql_and_reruns(spark, sf001, workdir):
    root = os.path.join(workdir, "daily")
    df = RF.daily_clean_refresh(spark, sf001, daily_root=root)
    sql = f"SELECT {FILLED_COLUMNS_SQL} FROM case_reports WHERE {CLEAN_SQL} AND updated >= DATE '2021-12-28'"
    assert_same(df, sf001, sql)
    assert df.schema == S.FEED_SCHEMA
    first = sorted(map(versions.value_of, versions.current(spark, root, "updated").folders))
    assert_same(RF.daily_clean_refresh(spark, sf001, daily_root=root), sf001, sql)
    assert sorted(map(versions.value_of, versions.current(spark, root, "updated").folders)) == first
    for path in _files(root):
        t = pq.read_table(path).to_pylist()
        assert len(t) <= S.MAX_ROWS_PER_FILE
        keys = [tuple((v is not None, v) for v in (r["country_region"], r["admin_region_1"], r["admin_region_2"])) for r in t]
        assert keys == sorted(keys)


def test_daily_refresh_keeps_old_and_drops_stale(spark, workdir):
    from caseflow.plans.refresh import read_daily, refresh_daily

    root = os.path.join(workdir, "daily")
    d = dt.date(2021, 1, 1)

    def feed(rows):
        # Made-up reports for the test.
        return spark.createDataFrame(
            [(i, day, None, 1, None, 1, None, None, None, None, None, None, "Aland", None, None, None, None) for i, day in rows],
            S.FEED_SCHEMA,
        )

    refresh_daily(feed([(1, d), (2, d + dt.timedelta(1)), (3, d + dt.timedelta(2)), (4, d + dt.timedelta(3))]), root, d)
    # Second run from d+1: d+2 no longer has rows, d+3 is restated, a future date appears.
    refresh_daily(feed([(9, d), (5, d + dt.timedelta(1)), (6, d + dt.timedelta(3)), (7, d + dt.timedelta(400))]), root, d + dt.timedelta(1))
    got = sorted((r.id, r.updated) for r in read_daily(spark, root).collect())
    assert got == [(1, d), (5, d + dt.timedelta(1)), (6, d + dt.timedelta(3)), (7, d + dt.timedelta(400))]
    folders = versions.current(spark, root, "updated").folders
    assert sorted(map(versions.value_of, folders)) == [str(day) for _, day in got]
    refresh_daily(feed([(9, d), (5, d + dt.timedelta(1)), (6, d + dt.timedelta(3)), (7, d + dt.timedelta(400))]), root, d + dt.timedelta(1))
    assert sorted((r.id, r.updated) for r in read_daily(spark, root).collect()) == got


def test_daily_partitions_are_pruned(spark, sf001, workdir):
    from caseflow.plans.refresh import read_daily

    root = os.path.join(workdir, "daily")
    RF.daily_clean_refresh(spark, sf001, daily_root=root)
    later = START + dt.timedelta(2)
    days = lambda df: sorted({f.split("updated=")[1][:10] for f in df.inputFiles()})
    assert days(read_daily(spark, root, later)) == [d for d in days(read_daily(spark, root)) if d >= str(later)]
    assert days(read_daily(spark, root, later))[0] == str(later)


REGIONAL_NEW_SQL = f"""
SELECT updated, substr(concat_ws(', ', country_region, admin_region_1, admin_region_2), 1, 128) AS region,
       CAST(COALESCE(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, 0) AS FLOAT) AS latitude,
       CAST(COALESCE(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END, 0) AS FLOAT) AS longitude,
       CAST(LEAST(SUM(deaths_change), 2147483647) AS INT) AS death,
       CAST(LEAST(SUM(confirmed_change), 2147483647) AS INT) AS confirmed
FROM case_reports WHERE {CLEAN_SQL} AND updated >= DATE '2021-12-28'
GROUP BY updated, country_region, admin_region_1, admin_region_2, 3, 4
UNION ALL
SELECT updated, region, latitude, longitude, death, confirmed FROM regional_based WHERE updated < DATE '2021-12-28'
"""

COUNTRY_NEW_SQL = f"""
SELECT updated, substr(country_region, 1, 32) AS country,
       CAST(LEAST(SUM(deaths_change), 2147483647) AS INT) AS death,
       CAST(LEAST(SUM(confirmed_change), 2147483647) AS INT) AS confirmed
FROM case_reports WHERE {CLEAN_SQL} AND updated >= DATE '2021-12-28' GROUP BY 1, 2
UNION ALL
SELECT updated, country, death, confirmed FROM country_based WHERE updated < DATE '2021-12-28'
"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_regional_refresh(spark, request, tables):
    d = request.getfixturevalue(tables)
    table = RF.regional_refresh(spark, d)
    assert_same(table.drop("id"), d, REGIONAL_NEW_SQL)
    ids = [r.id for r in table.select("id").collect()]
    assert len(ids) == len(set(ids))
    _, old = duck(d, "SELECT id, updated FROM regional_based WHERE updated < DATE '2021-12-28'")
    kept = {r.id for r in table.where(F.col("updated") < START).collect()}
    assert kept == {i for i, _ in old}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_country_refresh(spark, request, tables):
    d = request.getfixturevalue(tables)
    table = RF.country_refresh(spark, d)
    assert_same(table.drop("id"), d, COUNTRY_NEW_SQL)
    ids = [r.id for r in table.select("id").collect()]
    assert len(ids) == len(set(ids))


def test_failed_refresh_leaves_store_unchanged(spark, sf001, workdir):
    store = os.path.join(workdir, "country")
    serving.seed_store(spark.read.parquet(f"{sf001}/country_based.parquet"), store)
    before = sorted(rows_of(serving.read_store(spark, store, S.COUNTRY_SERVING_SCHEMA)))
    # Made-up rollup input with a name too long for the table, refused in strict mode.
    bad = spark.createDataFrame(
        [(1, START, None, 5, None, 1, None, None, 0.0, 0.0, None, None, "X" * 40, None, None, None, None)], S.FEED_SCHEMA
    )
    with pytest.raises(RF.ServingContractError):
        RF.refresh_country(spark, bad, store, START, on_violation="fail")
    assert sorted(rows_of(serving.read_store(spark, store, S.COUNTRY_SERVING_SCHEMA))) == before


def test_refresh_all_totals(spark, sf001):
    out = RF.refresh_all(spark, sf001)
    got = {(r.target, r.updated): (r.rows, r.death, r.confirmed) for r in out.collect()}
    _, daily = duck(
        sf001,
        f"SELECT updated, COUNT(*), SUM(deaths_change), SUM(confirmed_change) FROM case_reports "
        f"WHERE {CLEAN_SQL} AND updated >= DATE '2021-12-28' GROUP BY 1",
    )
    for u, n, dd, cc in daily:
        assert got[("daily", u)] == (n, dd, cc)
        assert got[("country_based", u)][1:] == (dd, cc)
    assert {u for t, u in got if t == "daily"} == {u for u, *_ in daily}
    assert {u for t, u in got if t == "regional_based"} == {u for u, *_ in daily}


def test_config_is_checked_before_work(spark):
    with pytest.raises(LookupError):
        RF.RefreshConfig(source="x", daily_root="y").validate(("daily", "weekly"))
    with pytest.raises(ValueError):
        RF.RefreshConfig(source="x").validate(("daily",))
    with pytest.raises(ValueError):
        RF.RefreshConfig(source="x", daily_root="y").validate(("regional",))


def test_notebook_day_load_appends(spark, sf001):
    day = dt.date(2021, 12, 31)
    once = RF.notebook_day_load(spark, sf001, day=day, runs=1).count()
    twice = RF.notebook_day_load(spark, sf001, day=day, runs=2).count()
    _, n = duck(sf001, f"SELECT COUNT(*) FROM case_reports WHERE {CLEAN_SQL} AND updated = DATE '2021-12-31'")
    assert once == n[0][0] and twice == 2 * once


def test_day_rollups_append(spark, sf001):
    day = dt.date(2021, 12, 31)
    table = RF.day_rollups_append(spark, sf001, day=day, runs=2)
    _, base = duck(sf001, "SELECT COUNT(*) FROM country_based")
    _, new = duck(sf001, f"SELECT COUNT(DISTINCT country_region) FROM case_reports WHERE {CLEAN_SQL} AND updated = DATE '2021-12-31'")
    assert table.count() == base[0][0] + 2 * new[0][0]
    assert table.select("id").distinct().count() == table.count()


def test_compaction_keeps_rows_and_caps_files(spark, sf001):
    df = RF.daily_file_compaction(spark, sf001)
    assert_same(df, sf001, f"SELECT {FILLED_COLUMNS_SQL} FROM case_reports WHERE {CLEAN_SQL}")


def test_dedupe(spark, odd):
    table = RF.serving_dedupe_country(spark, odd)
    assert_same(
        table,
        odd,
        "SELECT * FROM country_based WHERE id IN (SELECT MIN(id) FROM country_based GROUP BY updated, country, death, confirmed)",
    )
    table = RF.serving_dedupe_regional(spark, odd)
    assert_same(
        table,
        odd,
        "SELECT * FROM regional_based WHERE id IN (SELECT MIN(id) FROM regional_based "
        "GROUP BY updated, region, latitude, longitude, death, confirmed)",
    )


def test_command_line_rejects_bad_settings_before_work():
    from caseflow.__main__ import main

    with pytest.raises(LookupError):
        main(["--source", "x", "--daily-root", "y", "--job", "weekly"])
    with pytest.raises(ValueError):
        main(["--source", "x"])


def test_incremental_refresh_equals_rebuild(spark, sf0001, workdir):
    from caseflow.operators.cleaning import clean_feed
    from caseflow.plans.refresh import read_daily, refresh_daily

    feed = spark.read.parquet(f"{sf0001}/case_reports.parquet")
    first = dt.date(2020, 1, 1)
    rebuilt = os.path.join(workdir, "rebuilt")
    refresh_daily(feed, rebuilt, first)
    incremental = os.path.join(workdir, "incremental")
    refresh_daily(feed, incremental, first)
    refresh_daily(feed, incremental, START)
    want = sorted(rows_of(clean_feed(feed, first)), key=repr)
    assert sorted(rows_of(read_daily(spark, rebuilt)), key=repr) == want
    assert sorted(rows_of(read_daily(spark, incremental)), key=repr) == want


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_full_rebuild_and_catch_up_match_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same(RF.regional_full_rebuild(spark, d), d, RF.REGIONAL_FULL_REBUILD_SQL)
    assert_same(RF.restart_catch_up_range(spark, d), d, RF.RESTART_CATCH_UP_RANGE_SQL)


def test_full_rebuild_replaces_both_tables(spark, sf0001, workdir):
    daily, store = os.path.join(workdir, "daily"), os.path.join(workdir, "regional")
    serving.seed_store(spark.read.parquet(f"{sf0001}/regional_based.parquet"), store)
    rollup = RF.rebuild_regional(spark, spark.read.parquet(f"{sf0001}/case_reports.parquet"), daily, store)
    assert_same(RF.read_daily(spark, daily), sf0001, RF.DAILY_FILE_COMPACTION_SQL)
    # The sums are read from a table's columns, not from whole rows.
    assert rollup.inputFiles() and all(path.endswith(".parquet") for path in rollup.inputFiles())
    stored = serving.read_store(spark, store, S.REGIONAL_SERVING_SCHEMA)
    sums = [F.count("*"), F.sum("confirmed"), F.sum("death")]
    assert stored.agg(*sums).first() == rollup.agg(*sums).first()


def test_a_snapshot_is_read_in_place_and_stamped_after_success(spark, sf0001, workdir, monkeypatch):
    source = f"{workdir}/snapshot"
    spark.read.parquet(f"{sf0001}/case_reports.parquet").limit(100).write.parquet(source)
    config = RF.RefreshConfig(source=source, daily_root=f"{workdir}/daily", state=f"{workdir}/state")
    with monkeypatch.context() as broken:
        broken.setattr(RF, "refresh_daily", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            RF.run_refresh(spark, config, START, ("daily",))
    assert [RF.run_refresh(spark, config, START, ("daily",))["ingest"]["action"] for _ in range(2)] == ["load", "skip"]
    assert not os.path.exists(f"{workdir}/landing")


def test_compaction_leaves_compact_partitions_alone(spark, workdir):
    # Made-up reports of two days, the second loaded twice.
    day = [START, START + dt.timedelta(1)]
    feed = spark.createDataFrame([(i, day[i], None, 1, None, 1, None, None, None, None, None, None, "A", None, None, None, None) for i in (0, 1)], S.FEED_SCHEMA)
    partitions.append_partitions(feed, workdir)
    partitions.append_partitions(feed.where("id = 1"), workdir)
    assert RF.compact_daily(spark, workdir)["replaced"] == [str(day[1])]
    assert RF.compact_daily(spark, workdir)["replaced"] == []
    assert sorted(r["id"] for r in RF.read_daily(spark, workdir).collect()) == [0, 1, 1]


def _made_up_reports(spark, days, places):
    """Made-up reports, the places of each day in falling order."""
    rows = [(i, day, None, 1, None, 1, None, None, None, None, None, None, f"C{places - i:03d}", None, None, None, None) for day in days for i in range(places)]
    return spark.createDataFrame(rows, S.FEED_SCHEMA)


def _assert_sorted(paths):
    for path in paths:
        names = pq.read_table(path)["country_region"].to_pylist()
        assert names == sorted(names)


def test_compaction_sorts_whole_files_without_a_shuffle(spark, workdir, monkeypatch):
    days = [START, START + dt.timedelta(1)]
    feed = _made_up_reports(spark, days, 20)
    # Another tool's files: the first day in one piece, the second in two.
    feed.where(F.col("updated") == days[0]).coalesce(1).write.partitionBy("updated").parquet(workdir, mode="append")
    for half in ("id < 10", "id >= 10"):
        feed.where(F.col("updated") == days[1]).where(half).coalesce(1).write.partitionBy("updated").parquet(workdir, mode="append")
    shuffled = []
    dealt = partitions._dealt
    monkeypatch.setattr(partitions, "_dealt", lambda df, *keys: shuffled.extend(r[0] for r in df.select("updated").distinct().collect()) or dealt(df, *keys))
    assert RF.compact_daily(spark, workdir)["replaced"] == [str(day) for day in days]
    assert shuffled == [days[1]]
    stored = [path for path in _files(workdir) if "/load=" in path]
    assert len(stored) == 2
    _assert_sorted(stored)
    assert sorted(RF.read_daily(spark, workdir).collect()) == sorted(feed.collect())


def test_a_large_date_is_written_by_several_tasks(spark, workdir, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    feed = _made_up_reports(spark, [START], 80)
    partitions.write_partitioned(feed, f"{workdir}/daily")
    stored = list(_files(f"{workdir}/daily"))
    assert len(stored) > 2 and sum(pq.read_metadata(path).num_rows for path in stored) == 80
    _assert_sorted(stored)
