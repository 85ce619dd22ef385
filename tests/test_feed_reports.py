import pytest
from pyspark.sql import functions as F

from caseflow.plans import feed_reports as FR
from tests.oracle import assert_same, duck

CASES = [
    (FR.top_regions_from_feed, FR.TOP_REGIONS_FROM_FEED_SQL),
    (FR.map_points_from_feed, FR.MAP_POINTS_FROM_FEED_SQL),
    (FR.country_trend_from_feed, FR.COUNTRY_TREND_FROM_FEED_SQL),
    (FR.top_places_per_country, FR.TOP_PLACES_PER_COUNTRY_SQL),
    (FR.region_label_collisions, FR.REGION_LABEL_COLLISIONS_SQL),
    (FR.moved_coordinates_report, FR.MOVED_COORDINATES_REPORT_SQL),
    (FR.country_monthly_totals, FR.COUNTRY_MONTHLY_TOTALS_SQL),
    (FR.country_running_totals, FR.COUNTRY_RUNNING_TOTALS_SQL),
    (FR.country_rolling_7d, FR.COUNTRY_ROLLING_7D_SQL),
    (FR.country_growth_rate, FR.COUNTRY_GROWTH_RATE_SQL),
    (FR.country_week_over_week, FR.COUNTRY_WEEK_OVER_WEEK_SQL),
    (FR.approx_top_regions, FR.APPROX_TOP_REGIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_feed_report_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_feed_report_on_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_distinct_places_within_error(spark, sf001):
    from caseflow.plans.feed_reports import CLEAN_SQL, LABEL_SQL

    _, exact = duck(
        sf001,
        f"SELECT country_region, COUNT(DISTINCT {LABEL_SQL}) FROM case_reports WHERE {CLEAN_SQL} GROUP BY 1",
    )
    got = {r.country: r.places for r in FR.approx_distinct_places(spark, sf001).collect()}
    assert set(got) == {c for c, _ in exact}
    for country, n in exact:
        assert abs(got[country] - n) <= 0.05 * n


def test_change_quantiles_within_rank_error(spark, sf001):
    from caseflow.plans.feed_reports import CLEAN_SQL

    _, vals = duck(sf001, f"SELECT country_region, confirmed_change FROM case_reports WHERE {CLEAN_SQL}")
    by_country = {}
    for c, v in vals:
        by_country.setdefault(c, []).append(v)
    for r in FR.approx_change_quantiles(spark, sf001).collect():
        values = sorted(by_country[r.country])
        n = len(values)
        assert r.rows == n
        for q, target in ((r.median, 0.5 * n), (r.p95, 0.95 * n)):
            assert q in values
            lo = sum(1 for v in values if v < q) + 1
            hi = sum(1 for v in values if v <= q)
            # Some rank among equal values lies within 1% of n of the target;
            # ranks are whole numbers, so a small group may be off by under one.
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack


def test_forecast_shape_and_sign(spark, sf001):
    df = FR.country_forecast(spark, sf001)
    rows = df.collect()
    assert rows and all(r.confirmed_forecast >= 0 and r.death_forecast >= 0 for r in rows)
    assert {r.horizon for r in rows} == set(range(1, 8))
    per_country = df.groupBy("country").count().where(F.col("count") != 7).count()
    assert per_country == 0


def test_spikes_flag_negative_and_dumps(spark):
    # Made-up series for the test: steady 10 a day, one backlog dump and one correction.
    import datetime as dt

    from caseflow.operators.timeseries import spikes
    from caseflow.schema import FEED_SCHEMA

    base = dt.date(2021, 1, 1)
    rows = []
    for i in range(40):
        change = 10
        if i == 30:
            change = 5000
        if i == 35:
            change = -50
        rows.append((i, base + dt.timedelta(days=i), None, change, None, 0, None, None, 1.0, 2.0,
                     "AL", "ALD", "Aland", "North", None, None, None))
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    flagged = {(r.updated - base).days: r.kind for r in spikes(df).collect()}
    assert flagged == {30: "backlog_dump", 35: "sign_flip"}


def made_up_feed(spark, days):
    """Reports of one made-up place: (day, confirmed, confirmed change)."""
    import datetime as dt

    from caseflow.schema import FEED_SCHEMA

    base = dt.date(2021, 1, 1)
    rows = [
        (i, base + dt.timedelta(day), total, change, None, 0, None, None, 1.0, 2.0, "AL", "ALD", "Aland", "North", None, None, None)
        for i, (day, total, change) in enumerate(days)
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_spikes_use_reported_days_and_see_outweighed_corrections(spark):
    from caseflow.operators.timeseries import spikes

    # Three times the usual count is no dump, however few days were reported.
    assert spikes(made_up_feed(spark, [(d, None, 100) for d in range(7)] + [(7, None, 300)])).count() == 0
    flipped = spikes(made_up_feed(spark, [(0, None, -50), (0, None, 80)])).collect()
    assert [(r.kind, r.change, r.lowest) for r in flipped] == [("sign_flip", 30, -50)]
    # A small place: one case a day, then a backlog of forty.
    small = spikes(made_up_feed(spark, [(d, None, 1) for d in range(10)] + [(10, None, 40)])).collect()
    assert [(r.kind, r.change) for r in small] == [("backlog_dump", 40)]


def test_cumulative_gaps_bridge_missing_totals(spark):
    from caseflow.operators.timeseries import cumulative_gaps

    found = cumulative_gaps(made_up_feed(spark, [(0, 10, 10), (1, None, 5), (2, 50, 5), (3, 57, 7)])).collect()
    assert [(r.updated.day, r.previous_confirmed, r.confirmed_changes, r.confirmed_gap) for r in found] == [(3, 10, 10, 30)]
    assert cumulative_gaps(made_up_feed(spark, [(0, 10, 10), (1, None, None), (2, 50, 5)])).count() == 0


def test_cumulative_gaps_against_brute_force(spark, odd):
    from caseflow.operators.timeseries import cumulative_gaps, latest_reports

    feed = spark.read.parquet(f"{odd}/case_reports.parquet")
    series = {}
    for r in latest_reports(feed).collect():
        series.setdefault((r.country_region, r.admin_region_1, r.admin_region_2), []).append(r)

    def gap(reports, total, change):
        """Walk back from the last report to the one that has a total."""
        changes = 0
        for later, earlier in zip(reports[::-1], reports[-2::-1]):
            if later[change] is None or reports[-1][total] is None:
                return None
            changes += later[change]
            if earlier[total] is not None:
                return reports[-1][total] - earlier[total] - changes
        return None

    expected = set()
    for key, reports in series.items():
        reports.sort(key=lambda r: r.updated)
        for n in range(2, len(reports) + 1):
            if gap(reports[:n], "confirmed", "confirmed_change") or gap(reports[:n], "deaths", "deaths_change"):
                expected.add(key + (reports[n - 1].updated,))
    got = {(r.country_region, r.admin_region_1, r.admin_region_2, r.updated) for r in cumulative_gaps(feed).collect()}
    assert got == expected


def test_forecast_covers_silent_countries_in_one_scan(spark, capsys):
    import datetime as dt

    from caseflow.operators.timeseries import forecast

    result = forecast(made_up_feed(spark, [(0, None, 500)]), dt.date(2021, 6, 1))
    assert [r.confirmed_forecast for r in result.collect()] == [0.0] * 7
    result.explain()
    assert "Join" not in capsys.readouterr().out


def test_imputation_never_returns_origin(spark, sf001):
    rows = FR.coordinate_imputation(spark, sf001).collect()
    assert rows
    for r in rows:
        if r.method != "none":
            assert not (r.latitude == 0 and r.longitude == 0)
        assert r.missing_reports > 0


def test_forecast_beats_last_week_mean_on_held_out_week(spark, sf001):
    import datetime as dt

    from caseflow.operators import timeseries as TS

    feed = spark.read.parquet(f"{sf001}/case_reports.parquet")
    daily = TS.country_daily(feed)
    model = baseline = 0.0
    # Held-out weeks after four cut dates; errors summed over all of them.
    for cut in (dt.date(2020, 12, 31), dt.date(2021, 3, 1), dt.date(2021, 6, 30), dt.date(2021, 12, 24)):
        held_out = daily.where(F.col("updated").between(cut + dt.timedelta(1), cut + dt.timedelta(7)))
        fc = TS.forecast(feed, cut).join(held_out, ["country", "updated"], "left").fillna(0, ["confirmed_daily"])
        model += fc.agg(F.sum(F.abs(F.col("confirmed_forecast") - F.col("confirmed_daily")))).first()[0]
        last = daily.where(F.col("updated").between(cut - dt.timedelta(6), cut)).groupBy("country").agg(
            (F.sum("confirmed_daily") / 7).alias("m")
        )
        naive = fc.join(last, "country", "left").fillna(0, ["m"])
        baseline += naive.agg(F.sum(F.abs(F.col("m") - F.col("confirmed_daily")))).first()[0]
    assert model < baseline


def test_spikes_against_brute_force(spark, sf0001):
    from caseflow.operators.timeseries import spikes

    feed = spark.read.parquet(f"{sf0001}/case_reports.parquet")
    pdf = feed.toPandas()
    pdf = pdf[pdf.updated.notna() & pdf.country_region.notna() & (pdf.country_region != "Worldwide") & pdf.confirmed_change.notna()]
    keys = ["country_region", "admin_region_1", "admin_region_2"]
    daily = pdf.groupby(keys + ["updated"], dropna=False)["confirmed_change"].sum().reset_index()
    expected = set()
    lowest = pdf.fillna({k: "" for k in keys}).groupby(keys + ["updated"])["confirmed_change"].min().to_dict()
    for key, g in daily.groupby(keys, dropna=False):
        key = tuple("" if isinstance(k, float) or k is None else k for k in key)
        series = {r.updated: int(r.confirmed_change) for r in g.itertuples()}
        for day, change in series.items():
            window = [max(v, 0) for d, v in series.items() if 1 <= (day - d).days <= 28]
            history = len(window)
            mean = sum(window) / history if history else 0.0
            std = (sum((v - mean) ** 2 for v in window) / history) ** 0.5 if history else 0.0
            score = (change - mean) / max(std, mean**0.5, 1.0)
            dump = history >= 7 and score > 6 and change > 10 * mean
            if lowest[key + (day,)] < 0 or dump:
                expected.add(key + (day,))
    got = {(r.country_region, r.admin_region_1 or "", r.admin_region_2 or "", r.updated) for r in spikes(feed).collect()}
    assert expected and got == expected


def test_imputation_methods(spark):
    import datetime as dt

    from caseflow.operators.imputation import impute_coordinates
    from caseflow.schema import FEED_SCHEMA

    day = dt.date(2021, 1, 1)
    nan = float("nan")
    # Made-up places: (country, admin 1, admin 2, latitude, longitude).
    reports = [
        ("Aland", "North", "Port", 10.0, 20.0),
        ("Aland", "North", "Port", 10.0, 20.0),
        ("Aland", "North", "Port", 11.0, 21.0),
        ("Aland", "North", "Port", 0.0, 0.0),
        ("Aland", "North", "Bay", 12.0, 22.0),
        ("Aland", "North", "Cove", None, 5.0),
        ("Aland", "South", "Dune", nan, nan),
        ("Borea", None, None, 0.0, 0.0),
    ]
    rows = [
        (i, day, None, 1, None, 0, None, None, lat, lon, None, None, c, a1, None, a2, None)
        for i, (c, a1, a2, lat, lon) in enumerate(reports)
    ]
    got = {
        (r.country_region, r.admin_region_2): (r.latitude, r.longitude, r.method, r.missing_reports)
        for r in impute_coordinates(spark.createDataFrame(rows, FEED_SCHEMA)).collect()
    }
    assert got == {
        ("Aland", "Port"): (10.0, 20.0, "place", 1),
        ("Aland", "Cove"): (11.0, 21.0, "admin1", 1),
        ("Aland", "Dune"): (11.0, 21.0, "country", 1),
        ("Borea", None): (None, None, "none", 1),
    }
