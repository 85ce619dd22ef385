import pytest

from caseflow.plans import dashboard as D
from tests.oracle import assert_same

CASES = [
    (D.map_points_confirmed, D.MAP_POINTS_CONFIRMED_SQL),
    (D.map_points_death, D.MAP_POINTS_DEATH_SQL),
    (D.severity_bands_confirmed, D.SEVERITY_BANDS_CONFIRMED_SQL),
    (D.severity_bands_death, D.SEVERITY_BANDS_DEATH_SQL),
    (D.top_regions_confirmed, D.TOP_REGIONS_CONFIRMED_SQL),
    (D.top_regions_death, D.TOP_REGIONS_DEATH_SQL),
    (D.country_trend_confirmed, D.COUNTRY_TREND_CONFIRMED_SQL),
    (D.country_trend_death, D.COUNTRY_TREND_DEATH_SQL),
    (D.country_trend_any_case, D.COUNTRY_TREND_ANY_CASE_SQL),
    (D.country_list, D.COUNTRY_LIST_SQL),
    (D.country_list_any_case, D.COUNTRY_LIST_ANY_CASE_SQL),
    (D.latest_snapshot_regional, D.LATEST_SNAPSHOT_REGIONAL_SQL),
    (D.region_centroids_latest, D.REGION_CENTROIDS_LATEST_SQL),
    (D.serving_range_read, D.SERVING_RANGE_READ_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_panel_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_panel_on_odd_tables(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_trend_is_ordered_and_top_list_is_ranked(spark, sf001):
    times = [r.time for r in D.country_trend_confirmed(spark, sf001).collect()]
    assert times == sorted(times)
    plan = D.top_regions_confirmed(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
