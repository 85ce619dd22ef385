"""The database target: settings, SQL text and the order of steps. No database is reached; the connection is a recorder."""

import datetime as dt

import pytest

from caseflow.__main__ import database_of, parse_args
from caseflow.operators import rollups
from caseflow.plans import dashboard, refresh
from caseflow.sources import jdbc

# A made-up address and account.
DATABASE = jdbc.Database("jdbc:mariadb://db.example/cases", {"user": "loader"}, "serving.regional_based", "serving.country_based")
DAY = dt.date(2021, 12, 31)


def test_names_are_quoted_part_by_part():
    assert DATABASE.quoted("serving.regional_based") == "`serving`.`regional_based`"
    assert jdbc.Database("jdbc:postgresql://db.example/cases").quoted('a.odd"name') == '"a"."odd""name"'
    assert DATABASE.replacement("serving.t", "serving.t_new", ["updated", "death"]) == (
        "DELETE FROM `serving`.`t` WHERE `updated` >= ?",
        "INSERT INTO `serving`.`t` (`updated`, `death`) SELECT `updated`, `death` FROM `serving`.`t_new`",
    )


@pytest.mark.parametrize(
    "database",
    [
        jdbc.Database("mariadb://db.example/cases", {"user": "loader"}),
        jdbc.Database("jdbc:mariadb", {"user": "loader"}),
        jdbc.Database("jdbc:mariadb://db.example/cases"),
        jdbc.Database("jdbc:mariadb://db.example/cases?user=loader&password=made-up", {"user": "loader"}),
        jdbc.Database("jdbc:mariadb://db.example/cases", {"user": "loader"}, regional_table="serving."),
    ],
)
def test_bad_settings_are_refused_before_any_work(database):
    with pytest.raises(ValueError):
        refresh.RefreshConfig(source="x", daily_root="y", database=database).validate(("regional",))


def test_the_command_line_takes_a_database(monkeypatch):
    monkeypatch.setenv("CASEFLOW_DATABASE_PASSWORD", "made-up")
    found = database_of(parse_args(["--source", "x", "--database-url", DATABASE.url, "--database-user", "loader"]))
    assert found == jdbc.Database(DATABASE.url, {"user": "loader", "password": "made-up"}) and "made-up" not in repr(found)
    refresh.RefreshConfig(source="x", daily_root="y", database=found).validate(refresh.JOBS)
    with pytest.raises(ValueError):
        refresh.RefreshConfig(source="x", daily_root="y", regional_store="z", database=found).validate(refresh.JOBS)


class Recorder:
    """Stands for a connection and its statements and notes what is asked of them."""

    def __init__(self, fails=""):
        self.steps, self.fails = [], fails

    def executeUpdate(self, sql=None):
        self.steps.append((sql or "DELETE").split("`")[0].strip())
        if self.fails and self.fails in self.steps[-1]:
            raise ConnectionError(self.fails)

    def createStatement(self):
        return self

    def prepareStatement(self, sql):
        return self

    def setDate(self, at, value):
        self.steps.append(str(value))

    def __getattr__(self, name):
        return lambda *args: self.steps.append((name, *args) if args else name)


@pytest.mark.parametrize("fails", ["", "INSERT", "load"])
def test_delete_and_insert_are_one_transaction(spark, monkeypatch, fails):
    connection = Recorder(fails)

    def load(df, database, table):
        connection.steps.append("load")
        if fails == "load":
            raise ConnectionError("load")

    monkeypatch.setattr(jdbc, "_connection", lambda *args: connection)
    monkeypatch.setattr(jdbc, "write_jdbc", load)
    rows = spark.createDataFrame([(DAY, "A", 1, 2)], "updated date, country string, death int, confirmed int")
    if fails:
        with pytest.raises(ConnectionError):
            jdbc.replace_jdbc_since(rows, DATABASE, "serving.country_based", DAY)
    else:
        jdbc.replace_jdbc_since(rows, DATABASE, "serving.country_based", DAY)
    inside = {"": ["INSERT INTO", "commit"], "INSERT": ["INSERT INTO", "rollback"]}
    changed = [] if fails == "load" else [("setAutoCommit", False), "2021-12-31", "DELETE", *inside[fails]]
    assert connection.steps == ["load", *changed, ("setAutoCommit", True), "DROP TABLE IF EXISTS", "close"]


def test_refresh_writes_both_rollups_to_the_database(spark, sf0001, workdir, monkeypatch):
    written = {}
    monkeypatch.setattr(refresh, "replace_jdbc_since", lambda rows, database, table, start: written.update({table: (start, rows.columns, rows.count())}))
    config = refresh.RefreshConfig(source=f"{sf0001}/case_reports.parquet", daily_root=f"{workdir}/daily", database=DATABASE, on_violation="cut")
    refresh.run_refresh(spark, config, DAY)
    assert set(written) == {"serving.regional_based", "serving.country_based"}
    assert all(start == DAY and "id" not in columns and n for start, columns, n in written.values())


def test_all_panels_in_one_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(dashboard, "scan_jdbc", lambda s, database, table, bounds=None: s.read.parquet(f"{sf001}/{table.split('.')[1]}.parquet"))
    rows = dashboard.database_panels(spark, DATABASE).collect()
    assert sorted(map(str, rows)) == sorted(map(str, dashboard.dashboard_panels(spark, sf001).collect()))
    alone = {
        "map_confirmed": dashboard.map_points_confirmed, "map_death": dashboard.map_points_death,
        "top_confirmed": dashboard.top_regions_confirmed, "top_death": dashboard.top_regions_death,
        "trend_confirmed": dashboard.country_trend_confirmed, "trend_death": dashboard.country_trend_death, "countries": dashboard.country_list,
    }
    for panel, query in alone.items():
        expected = [r.asDict() for r in query(spark, sf001).collect()]
        found = [r for r in rows if r["panel"] == panel]
        assert len(found) == len(expected) > 0
        assert sum(r["metric"] or 0 for r in found) == sum(r.get("metric", 0) for r in expected)


def test_conforming_flags_nulls_and_rounds_coordinates(spark):
    rollup = spark.createDataFrame(
        [(DAY, "A", 1.23456789, 2.0, 1, 2), (None, None, None, 2.0, None, 1 << 40)],
        "updated date, region string, latitude double, longitude double, death long, confirmed long",
    )
    good, bad = rollups.conform_serving_schema(rollup).collect()
    assert good["violations"] == "" and good["latitude"] == pytest.approx(1.234568, abs=1e-7)
    assert bad["violations"] == "null:updated,null:region,null:latitude,null:death,overflow:confirmed"
