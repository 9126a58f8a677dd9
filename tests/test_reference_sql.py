"""Every report with reference SQL equals it, on clean, odd and scaled tables."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ballotlens.plans.catalog import JOBS, REFERENCE_SQL

TABLES = ["ballot_records", "voter_file", "locality_map", "election_calendar"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def connections(data_root):
    return {name: _duck(os.path.join(data_root, name)) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference_sql(spark, data_root, connections, folder, name):
    df = JOBS[name](spark, os.path.join(data_root, folder))
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    con = connections[folder]
    cursor = con.execute(REFERENCE_SQL[name])
    columns = [d[0] for d in cursor.description]
    expected = Counter(tuple(_norm(x) for x in r) for r in cursor.fetchall())
    assert df.columns == columns
    assert got == expected


# Reports whose row order is part of the result.
ORDERED = [
    "precinct_summary",
    "county_summary",
    "daily_returns",
    "weekly_returns",
    "daily_change",
    "with_total_row",
    "select_county",
    "search_counties",
    "search_precincts",
    "daily_returns_all_elections",
    "snapshot_as_loaded",
    "daily_revision_report",
    "return_pace",
    "county_return_pace",
    "publish_json_dataset",
    "ballot_status_funnel",
    "county_status_funnel",
]


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_reports_keep_the_stated_order(spark, small_tables, connections, name):
    got = [tuple(_norm(x) for x in r) for r in JOBS[name](spark, small_tables).collect()]
    expected = [tuple(_norm(x) for x in r) for r in connections["sf0.001"].execute(REFERENCE_SQL[name]).fetchall()]
    assert got == expected
