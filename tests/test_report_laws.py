"""Relations that must hold between reports."""

from collections import Counter

from pyspark.sql import functions as F

from ballotlens.operators import dashboard, turnout
from ballotlens.plans.context import report_context
from ballotlens.schemas import SUMMARY_MEASURES
from ballotlens.sources.tables import read_tables

from tests import fixture_data as fx


def test_returned_rows_count_to_daily_totals(spark, odd_tables):
    ctx = report_context(read_tables(spark, odd_tables), None, None)
    per_day = Counter({r.ReturnDate: r["count"] for r in ctx.returned.groupBy("ReturnDate").count().collect()})
    daily = Counter({r.ReturnDate: r.TotalReturned for r in ctx.daily().collect()})
    assert per_day == daily


def test_outstanding_rows_match_statewide_counts_without_repeated_localities(spark):
    ctx = report_context(fx.tables(spark), None, fx.AS_OF, fx.FLOOR)
    parties = Counter(r.party for r in turnout.outstanding_ballots(ctx.attached).collect())
    state = ctx.statewide().collect()[0]
    assert (parties["Dem"], parties["Rep"], parties["Unknown"]) == (state.DemOutCount, state.RepOutCount, state.UnknownOutCount)


def test_selected_county_sums_to_its_county_row(spark, odd_tables):
    ctx = report_context(read_tables(spark, odd_tables), None, None)
    counties = {r.CountyName: tuple(r[m] for m in SUMMARY_MEASURES) for r in ctx.counties().collect()}
    for county in list(counties)[:5]:
        rows = dashboard.select_county(ctx.precincts, county)
        sums = rows.agg(*[F.sum(m) for m in SUMMARY_MEASURES]).collect()[0]
        assert tuple(sums) == counties[county]


def test_county_search_ignores_the_case_of_the_text(spark, small_tables):
    counties = report_context(read_tables(spark, small_tables), None, None).counties()
    lower = {r.CountyName for r in dashboard.search_counties(counties, "city").collect()}
    upper = {r.CountyName for r in dashboard.search_counties(counties, "CiTy").collect()}
    assert lower == upper and lower


def test_county_days_add_up_to_the_statewide_day_without_repeated_localities(spark):
    from ballotlens.operators import daily

    ctx = report_context(fx.tables(spark), None, fx.AS_OF, fx.FLOOR)
    rows = daily.returned_ballots(ctx.geo, ctx.as_of, ctx.floor, ctx.rules, keep=("CountyName",))
    per_county = daily.daily_returns_by_county(rows)
    summed = {r.ReturnDate: r.n for r in per_county.groupBy("ReturnDate").agg(F.sum("TotalReturned").alias("n")).collect()}
    assert summed == {r.ReturnDate: r.TotalReturned for r in ctx.daily().collect()}
    last = per_county.groupBy("CountyName").agg(F.max("CumTotalReturned").alias("c"), F.sum("TotalReturned").alias("t"))
    assert all(r.c == r.t for r in last.collect())


def test_weeks_add_up_to_the_days(spark, odd_tables):
    from ballotlens.operators import daily

    ctx = report_context(read_tables(spark, odd_tables), None, None)
    days = ctx.daily()
    weeks = daily.weekly_returns(days)
    assert weeks.agg(F.sum("TotalReturned")).first()[0] == days.agg(F.sum("TotalReturned")).first()[0]
    assert weeks.agg(F.sum("days")).first()[0] == days.count()
    assert all(r.week_start.weekday() == 0 for r in weeks.collect())
