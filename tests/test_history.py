"""Point-in-time and all-election reports against brute-force recomputation."""

import datetime as dt

from pyspark.sql import functions as F

from ballotlens.operators.summaries import statewide_summary
from ballotlens.plans import history
from ballotlens.plans.context import report_context
from ballotlens.sources.tables import Tables, read_tables

AS_OF = dt.date(2026, 6, 30)


def _restricted(tables, cutoff_date):
    ballots = tables.ballots.filter(F.col("loaded_at").cast("date") <= F.lit(cutoff_date))
    return Tables(ballots, tables.voters, tables.localities, tables.calendar)


def test_snapshot_as_loaded_equals_rerunning_each_day(spark, small_tables):
    tables = read_tables(spark, small_tables)
    ctx = report_context(tables, None, AS_OF)
    series = {r.load_date: r for r in history.snapshot_as_loaded(tables, ctx.election).collect()}
    days = sorted(series)
    # Every tenth day and the last day, recomputed from scratch.
    for day in days[::10] + days[-1:]:
        past = report_context(_restricted(tables, day), ctx.election, AS_OF)
        state = statewide_summary(past.precincts).collect()[0]
        got = series[day]
        assert (got.TotalMatchedVoters, got.VotedCount, got.OutCount) == (
            state.TotalMatchedVoters, state.VotedCount, state.OutCount
        ), day


def test_active_election_rows_of_archives_equal_the_report(spark, small_tables):
    tables = read_tables(spark, small_tables)
    ctx = report_context(tables, None, AS_OF)
    archive = history.precinct_summary_all_elections(tables).filter(F.col("election") == ctx.election).drop("election")
    assert sorted(map(tuple, archive.collect()), key=str) == sorted(map(tuple, ctx.precincts.collect()), key=str)
    daily = history.daily_returns_all_elections(tables, AS_OF).filter(F.col("election") == ctx.election).drop("election")
    assert [tuple(r) for r in daily.orderBy("ReturnDate").collect()] == [
        tuple(r) for r in ctx.daily().orderBy("ReturnDate").collect()
    ]
    hist = history.election_history_summary(tables).filter(F.col("election") == ctx.election).drop("election")
    assert tuple(hist.collect()[0]) == tuple(ctx.statewide().collect()[0])


def test_revision_report_equals_difference_of_two_series(spark, small_tables):
    tables = read_tables(spark, small_tables)
    ctx = report_context(tables, None, AS_OF)
    a, b = dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 20)
    report = {r.ReturnDate: (r.before, r.after, r.diff) for r in history.daily_revision_report(
        tables, ctx.election, a, b, AS_OF, ctx.floor
    ).collect()}

    def totals(cutoff):
        t = Tables(history.loaded_by(tables.ballots, cutoff), tables.voters, tables.localities, tables.calendar)
        return {r.ReturnDate: r.TotalReturned for r in report_context(t, ctx.election, AS_OF).daily().collect()}

    before, after = totals(a), totals(b)
    expected = {}
    for day in set(before) | set(after):
        x, y = before.get(day, 0), after.get(day, 0)
        if x != y:
            expected[day] = (x, y, y - x)
    assert report == expected and report
