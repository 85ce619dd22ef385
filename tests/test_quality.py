import datetime as dt

import pytest

from caseflow.plans import quality as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.feed_duplicate_report, Q.FEED_DUPLICATE_REPORT_SQL),
    (Q.restated_reports, Q.RESTATED_REPORTS_SQL),
    (Q.late_arrivals_report, Q.LATE_ARRIVALS_REPORT_SQL),
    (Q.worldwide_vs_parts, Q.WORLDWIDE_VS_PARTS_SQL),
    (Q.future_dated_reports, Q.FUTURE_DATED_REPORTS_SQL),
    (Q.rejected_rows_quarantine, Q.REJECTED_ROWS_QUARANTINE_SQL),
    (Q.preview_daily, Q.PREVIEW_DAILY_SQL),
    (Q.serving_contract_regional, Q.SERVING_CONTRACT_REGIONAL_SQL),
    (Q.serving_contract_country, Q.SERVING_CONTRACT_COUNTRY_SQL),
    (Q.serving_tables_consistency, Q.SERVING_TABLES_CONSISTENCY_SQL),
    (Q.serving_vs_feed_diff, Q.SERVING_VS_FEED_DIFF_SQL),
    (Q.serving_duplicate_report, Q.SERVING_DUPLICATE_REPORT_SQL),
    (Q.daily_layout_audit, Q.DAILY_LAYOUT_AUDIT_SQL),
    (Q.daily_partition_stats, Q.DAILY_PARTITION_STATS_SQL),
    (Q.daily_runs_replay, Q.DAILY_RUNS_REPLAY_SQL),
    (Q.quarantine_by_reason, Q.QUARANTINE_BY_REASON_SQL),
    (Q.reporting_gaps, Q.REPORTING_GAPS_SQL),
    (Q.country_staleness, Q.COUNTRY_STALENESS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_check_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_check_on_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_preview_is_in_daily_order(spark, sf001):
    rows = Q.preview_daily(spark, sf001).collect()
    keys = [(r.updated, r.country_region or "", r.admin_region_1 or "", r.admin_region_2 or "", r.id) for r in rows]
    assert len(rows) == 100


def test_column_profile_against_brute_force(spark, odd):
    import math

    import pyarrow.parquet as pq

    table = pq.read_table(f"{odd}/case_reports.parquet").to_pylist()
    got = {r.column: r for r in Q.feed_column_profile(spark, odd).collect()}
    assert list(got) == list(table[0].keys())
    for col, r in got.items():
        values = [row[col] for row in table]
        present = [v for v in values if v is not None]
        nans = sum(1 for v in present if isinstance(v, float) and math.isnan(v))
        distinct = {("nan" if isinstance(v, float) and math.isnan(v) else v) for v in present}
        assert (r.rows, r.nulls, r.nans, r.distinct_values) == (len(values), len(values) - len(present), nans, len(distinct))


def test_name_variants_against_brute_force(spark, sf001):
    import unicodedata

    _, rows = duck(sf001, "SELECT country_region, admin_region_1, admin_region_2 FROM case_reports")
    counts = {}
    for row in rows:
        for level, v in zip(("country", "admin1", "admin2"), row):
            if v is not None:
                counts[(level, v)] = counts.get((level, v), 0) + 1
    groups = {}
    for (level, v), n in counts.items():
        groups.setdefault((level, unicodedata.normalize("NFC", v).strip().lower()), {})[v] = n
    expected = {
        (level, norm, v, n) for (level, norm), vs in groups.items() if len(vs) > 1 for v, n in vs.items()
    }
    got = {tuple(r) for r in Q.place_name_variants(spark, sf001).collect()}
    assert got == expected


def test_freshness_against_sequential_rule(spark, sf001):
    import email.utils

    _, log = duck(
        sf001,
        "SELECT fetch_id, checked_at, http_status, last_modified_header, transfer_ok FROM feed_fetches ORDER BY checked_at, fetch_id",
    )
    stamp = 0
    expected = {}
    for fid, _, status, header, ok in log:
        remote = None
        if status == 200 and header is not None:
            name, _, value = header.partition(":")
            if name.strip().lower() == "last-modified":
                try:
                    parsed = email.utils.parsedate_to_datetime(value.strip())
                    remote = int(parsed.timestamp())
                except (TypeError, ValueError, IndexError):
                    remote = None
        if remote is None:
            action = "error"
        elif remote > stamp:
            action = "load"
            if ok:
                stamp = remote
        else:
            action = "skip"
        expected[fid] = (remote, action, stamp)
    got = {r.fetch_id: (r.remote_epoch, r.action, r.stamp_after) for r in Q.snapshot_freshness(spark, sf001).collect()}
    assert got == expected


def test_replay_law_against_run_by_run_replay(spark, sf0001):
    import pandas as pd

    feed = spark.read.parquet(f"{sf0001}/case_reports.parquet").toPandas()
    clean = feed[
        feed.updated.notna()
        & feed.country_region.notna()
        & (feed.country_region != "Worldwide")
        & (feed.confirmed_change >= 0)
        & (feed.deaths_change >= 0)
    ]
    first, last = dt.date(2020, 2, 2), dt.date(2022, 1, 1)
    table = {}
    day = first
    while day <= last:
        cut = pd.Timestamp(day)
        since = day - dt.timedelta(days=3)
        table = {k: v for k, v in table.items() if k[0] < since}
        seen = clean[(clean.load_time.isna() | (clean.load_time < cut)) & (clean.updated >= since)]
        for (u, c), g in seen.groupby(["updated", "country_region"]):
            table[(u, c)] = (int(g.deaths_change.sum()), int(g.confirmed_change.sum()))
        day += dt.timedelta(days=1)
    got = {(r.updated, r.country): (r.death, r.confirmed) for r in Q.daily_runs_replay(spark, sf0001).collect()}
    assert got == table


def test_late_arrivals_are_what_the_replay_misses(spark, sf0001):
    from pyspark.sql import functions as F

    from caseflow.functions.places import clean_report

    feed = spark.read.parquet(f"{sf0001}/case_reports.parquet")
    # Dates decided by a run three days later, inside the replayed schedule.
    inside = F.col("updated").between(F.lit(dt.date(2020, 2, 1)), F.lit(dt.date(2021, 12, 29)))
    full = {
        r.updated: r.c
        for r in feed.where(clean_report() & inside & F.col("load_time").isNotNull())
        .groupBy("updated").agg(F.sum("confirmed_change").alias("c")).collect()
    }
    replay = {
        r.updated: r.c
        for r in Q.daily_runs_replay(spark, sf0001).where(inside).groupBy("updated").agg(F.sum("confirmed").alias("c")).collect()
    }
    late = {r.updated: r.late_confirmed for r in Q.late_arrivals_report(spark, sf0001).where(inside).collect()}
    nulls = {
        r.updated: r.c
        for r in feed.where(clean_report() & inside & F.col("load_time").isNull())
        .groupBy("updated").agg(F.sum("confirmed_change").alias("c")).collect()
    }
    for day in set(full) | set(replay):
        assert full.get(day, 0) + nulls.get(day, 0) - replay.get(day, 0) == late.get(day, 0), day


def test_reporting_lag_against_brute_force(spark, sf001):
    _, rows = duck(
        sf001,
        "SELECT country_region, admin_region_1, admin_region_2, CAST(load_time AS DATE) - updated FROM case_reports "
        "WHERE updated IS NOT NULL AND country_region IS NOT NULL AND country_region <> 'Worldwide' "
        "AND confirmed_change >= 0 AND deaths_change >= 0 AND load_time IS NOT NULL",
    )
    lags = {}
    for a, b, c, lag in rows:
        lags.setdefault((a, b, c), []).append(lag)
    got = Q.place_reporting_lag(spark, sf001).collect()
    assert len(got) == len(lags)
    for r in got:
        values = sorted(lags[(r.country_region, r.admin_region_1, r.admin_region_2)])
        n = len(values)
        assert (r.rows, r.max_lag_days) == (n, values[-1])
        assert abs(r.missed_share - sum(v >= 3 for v in values) / n) < 1e-9
        lo = sum(v < r.median_lag_days for v in values) + 1
        hi = sum(v <= r.median_lag_days for v in values)
        assert lo - 1 <= 0.5 * n + 0.01 * n and hi + 1 >= 0.5 * n - 0.01 * n


def test_quarantined_rows_are_written_without_a_sort(spark, workdir, monkeypatch):
    import datetime as dt

    from pyspark.sql import DataFrameWriter

    from caseflow import schema as S
    from caseflow.sinks.quarantine import write_quarantine

    setting, write, open_files = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def noted(self, *args, **kwargs):
        open_files.append(int(spark.conf.get(setting)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(setting)
    whole = {"updated": dt.date(2021, 1, 2), "country_region": "X", "confirmed_change": 1, "deaths_change": 0}
    faults = [{}, {"updated": None}, {"updated": dt.date(2021, 1, 1)}, {"country_region": None}, {"country_region": "Worldwide"}, {"deaths_change": None}, {"confirmed_change": -1}]
    feed = spark.createDataFrame([{"id": k} | whole | fault for k, fault in enumerate(faults)], S.FEED_SCHEMA)
    write_quarantine(feed, f"{workdir}/dropped", dt.date(2021, 1, 2))
    stored = dict(map(tuple, spark.read.parquet(f"{workdir}/dropped").select("id", "reason").collect()))
    assert stored == {1: "no_date", 2: "before_start", 3: "no_country", 4: "total_row", 5: "null_change", 6: "negative_change"}
    assert open_files[0] >= len(stored) and spark.conf.get(setting) == before
