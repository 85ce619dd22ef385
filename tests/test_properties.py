"""Properties of the rollups on generated feeds."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.operators.cleaning import clean_feed
from caseflow.operators.rollups import rollup_country, rollup_regional

BASE = dt.date(2021, 3, 1)

names = st.sampled_from(["Aland", "aland", "Aland ", "Borea", "Worldwide", None])
levels = st.sampled_from([None, "", "North", "South"])
changes = st.one_of(st.none(), st.integers(min_value=-5, max_value=50))
coords = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5, -2.25]))
report = st.tuples(
    st.one_of(st.none(), st.integers(min_value=0, max_value=4)), names, levels, levels, coords, coords, changes, changes
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(report, min_size=1, max_size=30))
def test_rollups_conserve_clean_totals(spark, rows):
    # Generated reports for the test, with NULL, NaN, negative and case variants.
    data = [
        (i, None if d is None else BASE + dt.timedelta(days=d), None, cc, None, dc, None, None, lat, lon,
         None, None, c, a1, None, a2, None)
        for i, (d, c, a1, a2, lat, lon, cc, dc) in enumerate(rows)
    ]
    feed = spark.createDataFrame(data, S.FEED_SCHEMA)
    clean = clean_feed(feed, BASE)
    expected = [
        r for r in data
        if r[1] is not None and r[12] is not None and r[12] != "Worldwide"
        and r[3] is not None and r[5] is not None and r[3] >= 0 and r[5] >= 0
    ]
    want = (sum(r[3] for r in expected), sum(r[5] for r in expected))
    for rollup in (rollup_regional(clean), rollup_country(clean)):
        got = rollup.agg(F.sum("confirmed"), F.sum("death")).first()
        assert (got[0] or 0, got[1] or 0) == want
    assert rollup_country(clean).count() == len({(r[1], r[12]) for r in expected})
