"""Late reports brought into the tables, and the audit of stored rollups."""

import datetime as dt

import pytest

from caseflow import schema as S
from caseflow.operators import histories
from caseflow.plans import corrections as C
from caseflow.plans.refresh import read_daily
from caseflow.sinks import serving
from caseflow.sources.freshness import read_stamp
from tests.oracle import assert_same

DAY = dt.date(2021, 3, 1)


def feed_of(spark, rows):
    """Made-up reports from (date, load time, country, confirmed, deaths)."""
    fields = {"updated": 0, "load_time": 1, "country_region": 2, "confirmed_change": 3, "deaths_change": 4}
    return spark.createDataFrame([tuple(r[fields[f.name]] if f.name in fields else None for f in S.FEED_SCHEMA.fields) for r in rows], S.FEED_SCHEMA)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_corrected_dates_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    table = C.corrected_dates_refresh(spark, folder)
    assert_same(table.drop("id"), folder, C.CORRECTED_DATES_REFRESH_SQL)
    stored = {tuple(r) for r in spark.read.parquet(f"{folder}/country_based.parquet").select(*table.columns).collect()}
    days = set(C.changed_dates(spark.read.parquet(f"{folder}/case_reports.parquet"), C.DEFAULT_SINCE))
    found = [tuple(r) for r in table.collect()]
    assert {r for r in found if r[1] not in days} == {r for r in stored if r[1] not in days}
    assert len({r[0] for r in found}) == len(found)


def test_only_touched_dates_change_and_state_follows_success(spark, workdir, monkeypatch):
    at = lambda hours: dt.datetime(2021, 3, 2) + dt.timedelta(hours=hours)
    later = DAY + dt.timedelta(40)
    rows = [(DAY, at(0), "A", 5, 1), (DAY, None, "B", 2, 0), (later, at(-5), "A", 7, 0)]
    places = [f"{workdir}/{name}" for name in ("daily", "regional", "country")]

    def run():
        return C.refresh_corrected_dates(spark, feed_of(spark, rows), *places, state=f"{workdir}/state")

    def stored():
        return sorted((r["updated"], r["country"], r["confirmed"]) for r in serving.read_store(spark, places[2], S.COUNTRY_SERVING_SCHEMA).collect())

    assert run() == [DAY, later]
    before = stored()
    assert before == [(DAY, "A", 5), (DAY, "B", 2), (later, "A", 7)]
    ids = {r["id"] for r in serving.read_store(spark, places[2], S.COUNTRY_SERVING_SCHEMA, start=later).collect()}
    stamp = read_stamp(spark, f"{workdir}/state")
    # A late report and one with a load time far in the future.
    rows += [(DAY, at(30), "A", 10, 0), (DAY, dt.datetime(2999, 1, 1), "C", 1, 0)]
    with monkeypatch.context() as broken:
        broken.setattr(C, "rollup_country", lambda clean: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert stored() == before and read_stamp(spark, f"{workdir}/state") == stamp
    for _ in range(2):
        assert DAY in run()
        assert stored() == [(DAY, "A", 15), (DAY, "B", 2), (DAY, "C", 1), (later, "A", 7)]
    assert {r["id"] for r in serving.read_store(spark, places[2], S.COUNTRY_SERVING_SCHEMA, start=later).collect()} == ids
    assert read_stamp(spark, f"{workdir}/state") == stamp + 30 * 3600
    assert read_daily(spark, places[0], days=[DAY]).count() == 4


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_conservation_matches_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(C.serving_rollup_conservation(spark, folder), folder, C.SERVING_ROLLUP_CONSERVATION_SQL)


def test_capped_counts_are_explained_and_lost_rows_are_not(spark, workdir):
    most = S.INT32_MAX
    feed_of(spark, [(DAY, None, "A", most, 0), (DAY, None, "A", 5, 0), (DAY, None, "B", 1, 2)]).write.parquet(f"{workdir}/case_reports.parquet")
    found = C.serving_rollup_conservation(spark, workdir).collect()
    assert [tuple(r) for r in found] == [(DAY, most + 6, 2, most + 1, 2, most + 1, 2, 2, False)]
    daily = spark.createDataFrame([(DAY, 5, 1)], "updated date, confirmed_change int, deaths_change int")
    sums = spark.createDataFrame([(DAY, 5, 1)], "updated date, confirmed long, death long")
    assert C.rollup_conservation(daily, {"country": (sums, sums)}).first()["conserved"]
    with pytest.raises(C.ConservationError, match="2021-03-01"):
        C.rollup_conservation(daily, {"country": (sums, sums.limit(0))})


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_dropped_reports_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(C.recover_dropped_reports(spark, folder), folder, C.RECOVER_DROPPED_REPORTS_SQL)


def test_repair_passes_once_over_a_places_reports(spark):
    plan = histories.repair_reports(feed_of(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    # Only the usual names are joined; the totals before a report come from its place's own history.
    assert plan.count("Join ") == 1 and plan.count("Window ") == 1


def test_repaired_reports_reach_every_table_once(spark, workdir, monkeypatch):
    def report(id, day, country="A", change=0, total=None, deaths=0, at=None, iso="AA", place=None):
        values = {"id": id, "updated": DAY + dt.timedelta(day), "country_region": country, "confirmed_change": change, "confirmed": total}
        values |= {"deaths_change": deaths, "load_time": at, "iso2": iso, "admin_region_1": place}
        return tuple(values.get(f.name) for f in S.FEED_SCHEMA.fields)

    late = dt.datetime(2021, 4, 1)
    rows = [
        report(1, 0, change=5, total=100), report(2, 0, change=9, total=120, at=late), report(3, 0, "B", 1, place="x", total=S.INT32_MAX),
        report(4, 3, change=None, total=150), report(4, 3, change=None, total=150), report(5, 4, None, 7), report(6, 5, change=None, total=160),
        report(7, 1, change=None, total=1, place="x"), report(8, 1, None, 3, iso="ZZ"), report(9, 0, change=-4), report(10, 6, None, -1),
    ]
    feed = spark.createDataFrame(rows, S.FEED_SCHEMA)
    places = [f"{workdir}/{name}" for name in ("daily", "regional", "country")]
    C.replace_partitions(C.clean_feed(feed), places[0])
    repaired = histories.repair_reports(feed)
    found = {r["id"]: (r["country_region"], r["confirmed_change"], r["usable"]) for r in repaired.collect()}
    # The report before id 6 has no total, the total of id 7 fell, and nobody names the country ZZ.
    assert found == {4: ("A", 30, True), 5: ("A", 7, True), 6: ("A", None, False), 7: ("A", None, False), 8: (None, 3, False), 10: ("A", -1, False)}
    with monkeypatch.context() as broken:
        broken.setattr(C, "rollup_country", lambda clean: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            C.add_repaired_reports(spark, repaired, *places)
    days = [DAY + dt.timedelta(3), DAY + dt.timedelta(4)]
    assert C.add_repaired_reports(spark, repaired, *places) == days
    assert C.add_repaired_reports(spark, repaired, *places) == []
    assert sorted(r["id"] for r in read_daily(spark, places[0]).collect()) == [1, 2, 3, 4, 5]
    for store, schema in ((places[1], S.REGIONAL_SERVING_SCHEMA), (places[2], S.COUNTRY_SERVING_SCHEMA)):
        assert sorted((r["updated"], r["confirmed"]) for r in serving.read_store(spark, store, schema).collect()) == [(days[0], 30), (days[1], 7)]
