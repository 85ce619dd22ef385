"""The physical plans keep filters at the scan, prune columns and avoid full sorts."""

from caseflow.plans import dashboard, feed_reports, quality


def _plan(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_feed_report_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(feed_reports.top_regions_from_feed(spark, sf001))
    assert "PushedFilters: [IsNotNull(updated), GreaterThanOrEqual(updated,2021-12-25)" in plan
    assert "Not(EqualTo(country_region,Worldwide))" in plan
    assert "ReadSchema: struct<updated:date,confirmed_change:int,deaths_change:int,country_region:string" in plan
    assert "load_time" not in plan
    assert "TakeOrderedAndProject" in plan


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    plan = feed_reports.top_places_per_country(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_latest_snapshot_filters_at_scan(spark, sf001):
    plan = _plan(dashboard.latest_snapshot_regional(spark, sf001))
    assert "EqualTo(updated,ScalarSubquery" in plan


def test_name_folding_runs_on_distinct_names_only(spark, sf001):
    plan = dashboard.country_trend_any_case(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_replay_is_one_aggregation(spark, sf001):
    plan = _plan(quality.daily_runs_replay(spark, sf001))
    assert plan.count("Exchange (") == 1


def test_rollups_aggregate_map_side_before_the_shuffle(spark, sf001):
    from caseflow.operators.cleaning import clean_feed
    from caseflow.operators.rollups import rollup_country, rollup_regional

    feed = spark.read.parquet(f"{sf001}/case_reports.parquet")
    for rollup in (rollup_country(clean_feed(feed)), rollup_regional(clean_feed(feed))):
        plan = _plan(rollup)
        assert "partial_sum" in plan
        assert plan.count("Exchange (") == 1
