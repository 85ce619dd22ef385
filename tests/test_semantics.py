"""Hand-written feed rows that pin the cleaning, labelling and rollup rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.bands import severity_band
from caseflow.operators.cleaning import clean_feed
from caseflow.operators.reports import map_points, severity_bands, top_regions
from caseflow.operators.rollups import (
    country_violations,
    regional_violations,
    rollup_country,
    rollup_regional,
    to_country_serving,
    to_regional_serving,
)

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)

# Made-up reports for the test: (id, date, country, admin 1, admin 2, lat, lon, confirmed change, deaths change).
ROWS = [
    (1, D1, "Worldwide", None, None, None, None, 999, 99),
    (2, D1, "Aland", None, None, 10.0, 20.0, 100, 10),
    (3, D1, "Aland", "North", None, 11.0, 21.0, 60, 6),
    (4, D1, "Aland", "North", "Port", 11.5, 21.5, 25, 2),
    (5, D1, "Aland", "North", "Port", 11.5, 21.5, 25, 2),
    (6, D1, "Aland", None, "North", 11.0, 21.0, 7, 0),
    (7, D2, "Aland", "North", None, 11.25, 21.0, 33, 1),
    (8, D2, "Aland", None, None, 10.0, 20.0, -5, 1),
    (9, D2, "Borea", None, None, 30.0, 40.0, 8, None),
    (10, D2, None, None, None, 1.0, 1.0, 5, 5),
    (11, D2, "Borea", None, None, None, float("nan"), 0, 0),
    (12, D2, "Borea", "", None, 30.0, 40.0, 4, 0),
    (13, D3, "worldwide", None, None, 0.0, 0.0, 1, 0),
    (14, D3, "Borea", None, None, 30.0, 40.0, 9, -1),
    (15, None, "Borea", None, None, 30.0, 40.0, 2, 0),
]


@pytest.fixture(scope="module")
def feed(spark):
    full = [
        (i, d, None, cc, None, dc, None, None, lat, lon, None, None, c, a1, None, a2, None)
        for i, d, c, a1, a2, lat, lon, cc, dc in ROWS
    ]
    return spark.createDataFrame(full, S.FEED_SCHEMA)


def test_cleaning_keeps_the_right_rows(feed):
    ids = sorted(r.id for r in clean_feed(feed, D1).collect())
    assert ids == [2, 3, 4, 5, 6, 7, 11, 12, 13]
    row11 = clean_feed(feed, D1).where("id = 11").first()
    assert (row11.latitude, row11.longitude, row11.confirmed) == (0.0, 0.0, 0)


def test_regional_rollup(feed):
    got = sorted(
        (r.updated, r.region, r.latitude, r.longitude, r.death, r.confirmed)
        for r in rollup_regional(clean_feed(feed, D1)).collect()
    )
    assert got == sorted(
        [
            (D1, "Aland", 10.0, 20.0, 10, 100),
            (D1, "Aland, North", 11.0, 21.0, 6, 60),
            (D1, "Aland, North", 11.0, 21.0, 0, 7),
            (D1, "Aland, North, Port", 11.5, 21.5, 4, 50),
            (D2, "Aland, North", 11.25, 21.0, 1, 33),
            (D2, "Borea", 0.0, 0.0, 0, 0),
            (D2, "Borea, ", 30.0, 40.0, 0, 4),
            (D3, "worldwide", 0.0, 0.0, 0, 1),
        ]
    )


def test_country_rollup(feed):
    got = sorted(tuple(r) for r in rollup_country(clean_feed(feed, D1)).collect())
    assert got == [(D1, "Aland", 20, 217), (D2, "Aland", 1, 33), (D2, "Borea", 0, 4), (D3, "worldwide", 0, 1)]


def test_top_regions_ties_and_map_points(feed):
    regional = to_regional_serving(rollup_regional(clean_feed(feed, D1)))
    top = [tuple(r) for r in top_regions(regional, "confirmed", D1, D3).collect()]
    assert top == [
        ("Aland", 100),
        ("Aland, North", 100),
        ("Aland, North, Port", 50),
        ("Borea, ", 4),
        ("worldwide", 1),
        ("Borea", 0),
    ]
    points = map_points(regional, "confirmed", D1, D3)
    assert points.count() == 7
    assert severity_bands(points, S.CONFIRMED_BAND_CUTS).count() == 6


def test_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in (-3, 0, 99, 100, 1000, 5000, 10000)], "metric long")
    got = [r.band for r in df.select(severity_band("metric", S.CONFIRMED_BAND_CUTS).alias("band")).collect()]
    assert got == [0, 0, 0, 1, 2, 3, 4]


def test_serving_contract_flags_and_stored_form(spark):
    # Made-up rollup rows that break each limit once.
    rollup = spark.createDataFrame(
        [
            (D1, "C" * 33, "R" * 130, 10000.5, 0.0, 3_000_000_000, 1),
            (D1, "Ok", "Ok", 1.0, 2.0, 1, 2),
        ],
        "updated date, country string, region string, latitude double, longitude double, death long, confirmed long",
    )
    reg = {r.region[:3]: r.violations for r in regional_violations(rollup).collect()}
    assert reg == {"RRR": "too_long:region,overflow:death,range:latitude"}
    cty = [r.violations for r in country_violations(rollup).collect()]
    assert cty == ["too_long:country,overflow:death"]
    stored = to_country_serving(rollup).where(F.col("country").startswith("C")).first()
    assert (len(stored.country), stored.death) == (32, 2_147_483_647)
    stored = to_regional_serving(rollup).where(F.col("region").startswith("R")).first()
    assert len(stored.region) == 128


def test_label_counts_decomposed_accents_as_extra_characters(spark):
    import unicodedata

    name = unicodedata.normalize("NFD", "é") * 65  # 130 code points, 65 visible letters
    rollup = spark.createDataFrame([(D1, name, 0.0, 0.0, 1, 1)], "updated date, region string, latitude double, longitude double, death long, confirmed long")
    assert regional_violations(rollup).count() == 1


def test_collation_option_groups_case_variants(spark):
    from caseflow.operators.reports import country_list, country_trend

    # Made-up serving rows with case and spacing variants of one name.
    rows = spark.createDataFrame(
        [(D1, "Valdoria", 1, 5), (D1, "VALDORIA", 1, 7), (D2, "valdoria", 0, 2), (D2, "Borea", 0, 1)],
        "updated date, country string, death int, confirmed int",
    )
    assert country_list(rows).count() == 4
    assert country_list(rows, collation="UTF8_LCASE").count() == 2
    assert country_trend(rows, "Valdoria", "confirmed", D1, D3).count() == 1
    assert country_trend(rows, "Valdoria", "confirmed", D1, D3, collation="UTF8_LCASE").count() == 3


def test_conform_serving_schema_keeps_every_row(spark):
    from caseflow.operators.rollups import conform_serving_schema

    # Made-up rollup rows: one too long and overflowing, one fine.
    rollup = spark.createDataFrame(
        [(D1, "C" * 33, 3_000_000_000, 1), (D1, "Ok", 1, 2)],
        "updated date, country string, death long, confirmed long",
    )
    got = {r.country: (r.death, r.violations) for r in conform_serving_schema(rollup, "country").collect()}
    assert got == {"C" * 32: (2_147_483_647, "too_long:country,overflow:death"), "Ok": (1, "")}


def test_small_operators(feed):
    from caseflow.operators.cleaning import (
        filter_lookback,
        filter_on_date,
        filter_since,
        project_serving_columns,
        sort_rows,
    )

    assert sorted(r.id for r in filter_on_date(feed, D2).collect()) == [7, 8, 9, 10, 11, 12]
    assert filter_on_date(feed, None).count() == len(ROWS)
    assert sorted(r.id for r in filter_lookback(feed, D3, days=1).collect()) == [7, 8, 9, 10, 11, 12, 13, 14]
    assert filter_since(feed, None).count() == len(ROWS) - 1
    ordered = [r.id for r in sort_rows(clean_feed(feed, D1)).collect()]
    assert ordered[:2] == [2, 6] and ordered[-1] == 13
    renamed = project_serving_columns(feed, {"updated": "updated", "country_region": "country"})
    assert renamed.columns == ["updated", "country"]


def test_accent_insensitive_selector_and_trend(spark):
    import unicodedata

    from caseflow.operators.reports import country_list_any_case, country_trend_any_case

    composed = "Valdória"
    decomposed = unicodedata.normalize("NFD", composed)
    # Made-up serving rows: one country under four spellings, and another country.
    rows = spark.createDataFrame(
        [(D1, composed, 0, 1), (D1, decomposed, 0, 2), (D2, "VALDORIA ", 0, 3), (D2, "valdoria", 0, 4), (D3, "Borea", 0, 5)],
        "updated date, country string, death int, confirmed int",
    )
    groups = {r.country: r.variants for r in country_list_any_case(rows).collect()}
    assert groups == {min(composed, decomposed, "VALDORIA ", "valdoria"): 4, "Borea": 1}
    trend = [r.metric for r in country_trend_any_case(rows, "Valdoria", "confirmed", D1, D3).collect()]
    assert sorted(trend) == [1, 2, 3, 4]
