"""Classification rules on made-up rows, dashboard filters, and plan shape."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ballotlens.functions import channel, is_outstanding, is_returned, party, return_date, status_rank
from ballotlens.operators import dashboard
from ballotlens.operators.quality import duplicate_voter_keys
from ballotlens.plans.context import report_context
from ballotlens.sources.tables import read_tables

from tests import fixture_data as fx


def test_party_rule_edges(spark):
    nan = float("nan")
    rows = [
        ("sd", 10.0, "Dem"), ("ld", None, "Dem"), ("sr", 90.0, "Rep"), ("lr", nan, "Rep"),
        ("nd", 50.0, "Dem"), ("U", 49.9, "Rep"), ("I", None, "Unknown"), ("nd", nan, "Unknown"),
        ("SD", 80.0, "Unknown"), ("", 80.0, "Unknown"), (None, 80.0, "Unknown"), ("xx", 60.0, "Unknown"),
    ]
    df = spark.createDataFrame([(c, s) for c, s, _ in rows], "party_code string, support_score double")
    got = [r.p for r in df.select(party().alias("p")).collect()]
    assert got == [p for _, _, p in rows]


def test_status_rules(spark):
    df = spark.createDataFrame(
        [("Marked", None, "True"), ("On Machine", "2026-03-07 10:00:00", "true"), ("marked", "2026-03-07 10:00:00", None),
         ("Issued", None, "True"), (None, None, "True"), ("On Machine ", "2026-03-07 10:00:00", "False")],
        "status string, receipt string, ongoing string",
    ).withColumn("receipt_ts", F.col("receipt").cast("timestamp_ntz"))
    rows = df.select(
        status_rank().alias("rank"), channel().alias("ch"), is_returned().alias("ret"), is_outstanding().alias("out")
    ).collect()
    assert [tuple(r) for r in rows] == [
        (1, "Mail", False, True),
        (3, "InPerson", True, False),
        (5, None, False, False),
        (5, None, False, True),
        (None, None, False, True),
        (5, None, False, False),
    ]


def test_return_date_floor_keeps_null(spark):
    df = spark.createDataFrame(
        [("2026-03-02 08:00:00",), ("2026-03-09 23:59:59",), (None,)], "r string"
    ).select(F.col("r").cast("timestamp_ntz").alias("receipt_ts"))
    got = [r.d for r in df.select(return_date("receipt_ts", F.lit(fx.FLOOR)).alias("d")).collect()]
    assert got == [fx.FLOOR, dt.date(2026, 3, 9), None]


def test_dashboard_searches(spark):
    # Made-up precinct names; one holds a no-break space.
    rows = [("Tamdale City", "P-1 CEDAR%HILL"), ("Tamdale City", None), ("Tamdale City", "P-2\u00a0OAK"), ("Northfield", "P-3")]
    base = spark.createDataFrame(rows, "CountyName string, PrecinctName string")
    for m in ("VotedCount",):
        base = base.withColumn(m, F.lit(1).cast("bigint"))
    assert dashboard.search_counties(base.select("CountyName").distinct(), "CITY").count() == 1
    assert dashboard.search_counties(base.select("CountyName").distinct(), "").count() == 2
    assert dashboard.search_precincts(base, "Tamdale City", "").count() == 3
    assert dashboard.search_precincts(base, "Tamdale City", "r%h").count() == 1
    assert dashboard.search_precincts(base, "Tamdale City", "_").count() == 0
    assert dashboard.search_precincts(base, "Tamdale City", "2\u00a0o").count() == 1
    assert dashboard.search_precincts(base, "Tamdale City", "2 o").count() == 0
    assert dashboard.select_county(base, None).count() == 0


def test_total_row_on_top_and_party_progress(spark):
    ctx = report_context(fx.tables(spark), None, fx.AS_OF, fx.FLOOR)
    table = dashboard.with_total_row(dashboard.select_county(ctx.precincts, "Alpha"), "Alpha").collect()
    assert table[0].is_total and table[0].PrecinctName is None and table[0].VotedCount == 3
    assert [r.PrecinctName for r in table[1:]] == ["A1", "A2"]
    empty = dashboard.with_total_row(dashboard.select_county(ctx.precincts, "Nowhere"), "Nowhere").collect()
    assert len(empty) == 1 and empty[0].VotedCount == 0
    progress = {r.party: (r.returned, r.outstanding) for r in dashboard.party_progress(ctx.statewide(), ctx.counties()).collect()}
    assert progress == {"Dem": (2, 1), "Rep": (2, 1), "Unknown": (3, 1)}
    assert dashboard.party_progress(ctx.statewide(), ctx.counties(), "Nowhere").count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_limits_before_shuffle_and_broadcasts_crosswalk(spark, small_tables):
    ctx = report_context(read_tables(spark, small_tables), None, None)
    plan = ctx.precincts._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = ctx.live._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(election), EqualTo(election," in scan


def test_voters_listed_once_leave_before_distinct_rows_are_counted(spark):
    day = dt.datetime(2026, 4, 1)
    row = lambda voter, file_id, score: (voter, file_id, "A", None, "D", score, day)
    rows = [row(1, 10, 0.5), row(2, 20, math.nan), row(2, 20, math.nan), row(3, 30, None), row(3, 31, None), row(4, None, 1.0), row(4, None, 2.0)]
    names = "voter_id long, voter_file_id long, county string, precinct string, party_code string, support_score double, updated_at timestamp"
    found = duplicate_voter_keys(spark.createDataFrame(rows, names))
    assert sorted(map(tuple, found.collect())) == [(2, 2, 1, True), (3, 2, 2, False), (4, 2, 0, False)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("_listed") and "Window" in plan
