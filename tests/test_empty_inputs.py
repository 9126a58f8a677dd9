"""Reports stay well formed when the dimension tables are empty."""

import datetime as dt

from ballotlens.operators.daily import returns_after_election_day
from ballotlens.plans import snapshot
from ballotlens.plans.context import report_context

from tests import fixture_data as fx


def test_no_voters_no_crosswalk_no_calendar(spark, scratch):
    tables = fx.tables(spark, voters=[], localities=[], calendar=[])
    ctx = report_context(tables, None, fx.AS_OF)
    assert ctx.floor is None and ctx.election_day is None
    rows = ctx.precincts.collect()
    assert rows and all(r.CountyName is None for r in rows)
    assert all(r.TotalMatchedVoters == 0 and r.DemVotedCount == 0 and r.RepVotedCount == 0 for r in rows)
    state = ctx.statewide().collect()[0]
    assert state.CountyCount == 0 and state.UnknownVotedCount == state.VotedCount == 7
    # Without a floor, the 2026-03-02 in-person return keeps its own date.
    days = {r.ReturnDate for r in ctx.daily().collect()}
    assert dt.date(2026, 3, 2) in days
    assert returns_after_election_day(ctx.returned, ctx.election_day).count() == 0
    manifest = snapshot.publish_snapshot(tables, scratch, fx.AS_OF, dt.datetime(2026, 3, 11, 7, 0)).collect()[0]
    assert manifest.election == "SPRING" and manifest.election_day is None
