"""Country estimates and outbreak areas against plain versions."""

import datetime as dt
import itertools
import math
import random
import unicodedata
from collections import defaultdict

import pytest

from caseflow import schema as S
from caseflow.operators import estimates, outbreaks
from caseflow.plans import estimates as E
from tests.oracle import assert_same

DAY = dt.date(2021, 12, 30)


def plain_areas(rows, min_cases=100, km=100):
    """Areas by comparing all pairs of points."""
    cases = defaultdict(int)
    for day, region, lat, lon, n in rows:
        if DAY - dt.timedelta(6) <= day <= DAY:
            cases[region, lat, lon] += n
    points = [p for p, n in cases.items() if n >= min_cases and p[1] and p[2] and abs(p[1]) <= 90 and abs(p[2]) <= 180]
    root = {p: p for p in points}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    def distance(p, q):
        (a, b), (c, d) = [[math.radians(x) for x in place[1:]] for place in (p, q)]
        return 2 * 6371 * math.asin(math.sqrt(min(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2, 1)))

    for p, q in itertools.combinations(points, 2):
        if distance(p, q) <= km:
            root[find(p)] = find(q)
    areas = defaultdict(list)
    for p in points:
        areas[find(p)].append(p)
    return sorted((*min(a, key=lambda p: (-cases[p], p[0].encode(), *p[1:])), len(a), sum(cases[p] for p in a)) for a in areas.values())


def made_up_points(seed):
    """Scattered places, a dense city, chains over the date line and around a pole, and unusable coordinates."""
    rng = random.Random(seed)
    places = [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(48 + rng.gauss(0, 0.4), 9 + rng.gauss(0, 0.6)) for _ in range(150)]
    places += [(-17 + rng.random() * 3, rng.choice((-1, 1)) * (180 - rng.random() * 3)) for _ in range(40)]
    places += [(89 + rng.random(), rng.uniform(-180, 180)) for _ in range(25)]
    places += [(10.0, 20.0), (10.0, 20.8), (10.0, 21.7), (0.0, 20.0), (95.0, 1.0), (math.nan, 3.0), (5.0, math.nan), (5.0, 181.0)]
    rows = []
    for lat, lon in places:
        for _ in range(rng.choice((1, 1, 2))):
            rows.append((DAY - dt.timedelta(rng.choice((0, 3, 6, 7))), rng.choice("abÄ"), lat, lon, rng.choice((40, 99, 100, 5000))))
    return rows


@pytest.mark.parametrize("seed,km", [(1, 100), (2, 100), (3, 40), (4, 700)])
def test_outbreak_areas_equal_all_pairs(spark, seed, km):
    rows = made_up_points(seed)
    regional = spark.createDataFrame(rows, "updated date, region string, latitude double, longitude double, confirmed int")
    found = outbreaks.outbreak_areas(regional, DAY - dt.timedelta(6), DAY, distance_km=km)
    assert sorted(map(tuple, found.collect())) == plain_areas(rows, km=km)
    assert outbreaks.outbreak_areas(regional.limit(0), DAY, DAY).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_outbreak_areas_of_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    stored = spark.read.parquet(f"{folder}/regional_based.parquet")
    rows = [tuple(r) for r in stored.select("updated", "region", "latitude", "longitude", "confirmed").collect() if r["updated"]]
    found = E.outbreak_areas(spark, folder, as_of=DAY)
    assert sorted(map(tuple, found.collect())) == plain_areas(rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(E.country_incidence, E.COUNTRY_INCIDENCE_SQL), (E.recent_days_nowcast, E.RECENT_DAYS_NOWCAST_SQL)])
def test_estimates_match_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same(query(spark, folder), folder, sql)


def test_nowcast_is_never_below_the_count(spark, sf001):
    rows = E.recent_days_nowcast(spark, sf001).collect()
    assert rows and all(r["estimate"] is None or r["estimate"] >= r["reported"] for r in rows)


def test_incidence_takes_the_estimate_valid_on_the_day(spark):
    # Made-up reports of three days and revised estimates.
    day = lambda n: dt.date(2021, 7, n)
    feed = [(i, day(n), c, 0, iso, "X") for i, (n, c, iso) in enumerate([(1, 10, "AA"), (2, 20, "AA"), (9, 5, "AA"), (1, 7, "BB"), (1, 7, None)])]
    feed = spark.createDataFrame(feed, "id long, updated date, confirmed_change int, deaths_change int, iso2 string, country_region string")
    population = [(1, "AA", day(2), 1000), (2, "AA", day(2), 2000), (3, "AA", day(5), None), (4, "AA", day(5), 0), (5, "AA", day(9), 500), (6, None, day(1), 9)]
    found = estimates.country_incidence(feed, spark.createDataFrame(population, "pop_id long, iso2 string, valid_from date, population long"))
    assert sorted(map(tuple, found.collect())) == [
        ("AA", day(1), 10, None, None), ("AA", day(2), 30, 2000, 1500.0), ("AA", day(9), 5, 500, 1000.0), ("BB", day(1), 7, None, None)
    ]


def plain_totals(rows):
    fold = lambda name: None if name is None else unicodedata.normalize("NFC", name).strip().lower()
    latest = {}
    for r in rows:
        key = (r["updated"], *(fold(r[level]) for level in S.PLACE_LEVELS))
        if None in key[:2] or key[1] == "worldwide" or any(r[c] is None or r[c] < 0 for c in ("confirmed_change", "deaths_change")):
            continue
        rank = (r["load_time"] is not None, r["load_time"] or dt.datetime.min, r["id"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = rank, (r["confirmed_change"], r["deaths_change"])
    countries = defaultdict(lambda: defaultdict(dict))
    for (day, country, region, part), (_, counts) in latest.items():
        countries[country, day][region][part] = counts
    total = lambda many: tuple(map(sum, zip(*many)))
    out = []
    for (country, day), regions in countries.items():
        own = regions.get(None, {}).pop(None, None)
        groups = [parts[None] if None in parts else total(parts.values()) for parts in regions.values() if parts]
        out.append((country, day, *(own or total(groups)), "country" if own else "parts"))
    return sorted(out)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_case_counts_once(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = sorted(map(tuple, E.country_totals_counted_once(spark, folder).collect()))
    assert found and found == plain_totals(spark.read.parquet(f"{folder}/case_reports.parquet").collect())


def test_copies_and_spellings_change_no_total(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/case_reports.parquet").limit(2000)
    other = feed.selectExpr(*(f"concat(' ', upper({c}), ' ') AS {c}" if c in S.PLACE_LEVELS else c for c in feed.columns))
    once, twice = (sorted(map(tuple, estimates.country_totals_counted_once(f).collect())) for f in (feed, feed.union(feed).union(other)))
    assert once == twice
