"""Command line for the scheduled refresh.

    python -m caseflow --source SNAPSHOT --daily-root DIR \
        [--regional-store DIR] [--country-store DIR] [--landing DIR --state DIR] \
        [--database-url jdbc:... --database-user NAME] [--quarantine-root DIR] [--start YYYY-MM-DD | --as-of YYYY-MM-DD] [--job daily --job regional ...]

Without ``--start`` the refresh starts three days before ``--as-of`` (default
today, UTC). Every setting is checked before any work starts. With a database
URL, the serving tables are in that database instead of two folders; its
password is read from the environment variable CASEFLOW_DATABASE_PASSWORD.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os

from caseflow.plans.refresh import JOBS, RefreshConfig, run_refresh
from caseflow.session import local_session
from caseflow.sources.jdbc import Database


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="caseflow", description="Run the daily case-feed refresh.")
    p.add_argument("--source", required=True)
    p.add_argument("--daily-root")
    p.add_argument("--regional-store")
    p.add_argument("--country-store")
    p.add_argument("--database-url")
    p.add_argument("--database-user", default="")
    p.add_argument("--database-driver", help="class name, where the driver does not register itself")
    p.add_argument("--landing")
    p.add_argument("--state")
    p.add_argument("--quarantine-root")
    p.add_argument("--on-violation", choices=("fail", "cut"), default="fail", help="rows that a serving table cannot hold")
    p.add_argument("--start", type=dt.date.fromisoformat)
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date())
    p.add_argument("--lookback-days", type=int, default=3)
    p.add_argument("--job", action="append", dest="jobs")
    p.add_argument("--master", default=None, help="only for a local run, e.g. local[8]")
    return p.parse_args(argv)


def database_of(args: argparse.Namespace) -> Database | None:
    if not args.database_url:
        return None
    settings = {"user": args.database_user, "password": os.environ.get("CASEFLOW_DATABASE_PASSWORD"), "driver": args.database_driver}
    return Database(args.database_url, {k: v for k, v in settings.items() if v})


def main(argv=None) -> dict:
    args = parse_args(argv)
    jobs = tuple(args.jobs or JOBS)
    config = RefreshConfig(
        source=args.source,
        daily_root=args.daily_root,
        regional_store=args.regional_store,
        country_store=args.country_store,
        landing=args.landing,
        state=args.state,
        quarantine_root=args.quarantine_root,
        on_violation=args.on_violation,
        database=database_of(args),
    )
    config.validate(jobs)
    start = args.start or args.as_of - dt.timedelta(days=args.lookback_days)
    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("caseflow-refresh").getOrCreate()
    result = run_refresh(spark, config, start, jobs)
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
