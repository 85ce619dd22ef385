"""Repaired and versioned histories against plain versions."""

import datetime as dt
import random
import statistics
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from caseflow import schema as S
from caseflow.operators import histories
from caseflow.plans import histories as H
from caseflow.sinks import versions
from tests.oracle import assert_same

TABLES = pytest.mark.parametrize("tables", ["sf0001", "odd"])


def reports_of(spark, folder):
    return spark.read.parquet(f"{folder}/case_reports.parquet").collect()


def same(found, expected):
    assert sorted(map(repr, found)) == sorted(map(repr, expected)) and found


@TABLES
@pytest.mark.parametrize("query,sql", [(H.report_history, H.REPORT_HISTORY_SQL), (H.backlog_spread, H.BACKLOG_SPREAD_SQL)])
def test_histories_match_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same(query(spark, folder), folder, sql)


@TABLES
def test_corrections_come_off_earlier_days(spark, request, tables):
    folder = request.getfixturevalue(tables)
    latest = {}
    for r in reports_of(spark, folder):
        if r["updated"] and r["country_region"] not in (None, "Worldwide"):
            key, rank = (tuple(r[c] for c in S.PLACE_LEVELS), r["updated"]), (r["load_time"] is not None, r["load_time"] or dt.datetime.min, r["id"])
            if key not in latest or rank > latest[key][0]:
                latest[key] = rank, [r["confirmed_change"] or 0, r["deaths_change"] or 0]
    places = defaultdict(dict)
    for (place, day), (_, counts) in latest.items():
        places[place][day] = counts
    expected, left = [], {}
    for place, days in places.items():
        order = sorted(days)
        over = [0, 0]
        for i, day in enumerate(order):
            for k in (0, 1):
                owed, days[day][k] = max(-days[day][k], 0), max(days[day][k], 0)
                for earlier in reversed(order[:i]):
                    taken = min(owed, days[earlier][k])
                    days[earlier][k] -= taken
                    owed -= taken
                over[k] += owed
        expected += [(day, *place, *counts) for day, counts in days.items()]
        if any(over):
            left[place] = tuple(over)
    same([tuple(r) for r in H.corrections_carried_back(spark, folder).collect()], expected)
    settled = histories.settle_corrections(spark.read.parquet(f"{folder}/case_reports.parquet"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in histories.uncovered_corrections(settled).collect()} == left


def test_waves_equal_their_definition():
    rng = random.Random(4)
    for _ in range(25):
        cases = np.array([max(int(40 * np.sin(i / rng.choice((9, 25))) + rng.choice((0, 5, 30))), 0) for i in range(rng.choice((1, 20, 150)))])
        level = [statistics.median(cases[max(i - 14, 0) : i + 15].tolist()) for i in range(len(cases))]
        expected = []
        for day, height in enumerate(level):
            first = last = day
            while first and level[first - 1] > height / 2:
                first -= 1
            while last + 1 < len(level) and level[last + 1] > height / 2:
                last += 1
            if height >= 10 and max(level[first : last + 1]) == height and height not in level[first:day]:
                expected.append((day, height, first, last))
        assert histories.find_waves(cases) == expected


@TABLES
def test_waves_of_tables_never_overlap(spark, request, tables):
    folder = request.getfixturevalue(tables)
    waves = defaultdict(list)
    for r in H.country_waves(spark, folder).collect():
        assert r["start_date"] <= r["peak_date"] <= r["end_date"] and r["level"] >= 10
        waves[r["iso2"]].append((r["start_date"], r["end_date"]))
    assert waves and all(a[1] < b[0] for own in waves.values() for a, b in zip(sorted(own), sorted(own)[1:]))


@TABLES
def test_every_place_is_registered_once(spark, request, tables):
    folder = request.getfixturevalue(tables)
    fold = lambda name: None if name is None else unicodedata.normalize("NFC", name).strip().lower()
    once = {r["id"]: r for r in reports_of(spark, folder) if r["iso2"] is not None and r["country_region"] != "Worldwide"}
    places = defaultdict(list)
    for r in once.values():
        names = fold(r["admin_region_1"]), fold(r["admin_region_2"])
        if "" not in names:
            places[r["iso2"], tuple(sorted(n for n in names if n))].append(r)
    expected = []
    nulls_first = lambda pair: tuple((v is not None, (v or "").encode()) for v in pair)
    for (iso2, _), own in places.items():
        raw = Counter((r["admin_region_1"], r["admin_region_2"]) for r in own)
        at = Counter((r["latitude"], r["longitude"]) for r in own if r["latitude"] == r["latitude"] and r["longitude"] == r["longitude"] and None not in (r["latitude"], r["longitude"]))
        days = [r["updated"] for r in own if r["updated"]]
        spot = min(at, key=lambda p: (-at[p], p)) if at else (None, None)
        expected.append((iso2, *min(raw, key=lambda p: (-raw[p], nulls_first(p))), *spot, len(own), min(days, default=None), max(days, default=None)))
    found = H.place_registry(spark, folder).collect()
    same([tuple(r)[1:] for r in found], expected)
    assert len({r["place_id"] for r in found}) == len(found)


def test_history_grows_run_by_run(spark, sf0001, workdir):
    feed = spark.read.parquet(f"{sf0001}/case_reports.parquet")
    middle = dt.datetime(2021, 3, 1)
    H.extend_history(spark, feed.where(feed["load_time"].isNull() | (feed["load_time"] < middle)), workdir)
    assert H.extend_history(spark, feed, workdir) and H.extend_history(spark, feed, workdir) == []
    columns = H.HISTORY_SCHEMA.fieldNames()
    assert_same(versions.read(spark, workdir, "month").select(*columns), sf0001, H.REPORT_HISTORY_SQL)


def test_backlogs_are_spread_with_two_sorts(spark):
    feed = spark.createDataFrame([{"id": 1, "updated": dt.date(2021, 1, 1), "country_region": "X", "confirmed_change": 5, "deaths_change": 0}], S.FEED_SCHEMA)
    plan = histories.spread_backlogs(feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Sort [") == 2
