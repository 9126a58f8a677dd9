"""The report chain on a small invented election with hand-derived results."""

import pytest

from ballotlens.operators.election import NoElectionError, active_election_name
from ballotlens.operators.summaries import sort_geography
from ballotlens.plans.context import report_context
from ballotlens.schemas import STATEWIDE_COLUMNS, SUMMARY_MEASURES

from tests import fixture_data as fx


def _context(spark, **overrides):
    return report_context(fx.tables(spark, **overrides), None, fx.AS_OF, fx.FLOOR)


def _by_key(df, keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: tuple(r[m] for m in SUMMARY_MEASURES) for r in df.collect()}


def test_active_election_is_spring(spark):
    assert active_election_name(fx.tables(spark).ballots) == "SPRING"


def test_precinct_rows(spark):
    ctx = _context(spark)
    assert _by_key(ctx.precincts, ["CountyName", "PrecinctName"]) == fx.PRECINCTS


def test_precinct_order_puts_null_county_first(spark):
    rows = sort_geography(_context(spark).precincts).collect()
    assert [(r.CountyName, r.PrecinctName) for r in rows] == [
        (None, "009"), ("Alpha", "A1"), ("Alpha", "A2"), ("Beta", "007"), ("Beta", "A1")
    ]


def test_county_rows_leave_out_null_county(spark):
    assert _by_key(_context(spark).counties(), ["CountyName"]) == fx.COUNTIES


def test_statewide_row_keeps_null_county(spark):
    row = _context(spark).statewide().collect()
    assert len(row) == 1
    assert tuple(row[0][c] for c in STATEWIDE_COLUMNS) == fx.STATE


def test_daily_rows(spark):
    rows = _context(spark).daily().orderBy("ReturnDate").collect()
    assert [tuple(r) for r in rows] == fx.DAILY


def test_duplicate_voter_row_counts_twice(spark):
    voters = fx.VOTERS + [fx.VOTERS[0]]
    ctx = _context(spark, voters=voters)
    precincts = _by_key(ctx.precincts, ["CountyName", "PrecinctName"])
    assert precincts[("Alpha", "A1")][1] == 3
    daily = {r.ReturnDate: r.TotalReturned for r in ctx.daily().collect()}
    assert daily[fx.DAILY[1][0]] == 2


def test_duplicate_locality_doubles_summary_not_daily(spark):
    ctx = _context(spark, localities=fx.LOCALITIES + [("ALPHA CO", "Alpha")])
    counties = _by_key(ctx.counties(), ["CountyName"])
    assert counties["Alpha"] == tuple(2 * x for x in fx.COUNTIES["Alpha"])
    assert [tuple(r) for r in ctx.daily().orderBy("ReturnDate").collect()] == fx.DAILY


def test_null_voter_ids_collapse_to_one_winner(spark):
    extra = [
        (None, "SPRING", "Marked", "2026-03-08 10:00:00", "False", "ALPHA CO", "001"),
        (None, "SPRING", "Marked", "2026-03-08 11:00:00", "False", "ALPHA CO", "001"),
    ]
    ctx = _context(spark, ballots=fx.BALLOTS + extra)
    nulls = ctx.resolved.filter("voter_id IS NULL").collect()
    assert len(nulls) == 1
    assert str(nulls[0].receipt_ts) == "2026-03-08 11:00:00"


def test_no_named_election_fails(spark):
    ballots = [(v, None, s, r, o, loc, p) for v, _, s, r, o, loc, p in fx.BALLOTS]
    with pytest.raises(NoElectionError):
        active_election_name(fx.tables(spark, ballots=ballots).ballots)


def test_all_void_election_stays_active_with_zero_totals(spark):
    ballots = [
        (v, e, "Deleted" if e == "SPRING" else s, r, o, loc, p) for v, e, s, r, o, loc, p in fx.BALLOTS
    ]
    ctx = _context(spark, ballots=ballots)
    assert ctx.election == "SPRING"
    assert ctx.precincts.count() == 0
    state = ctx.statewide().collect()[0]
    assert all(state[c] == 0 for c in STATEWIDE_COLUMNS)
    assert ctx.daily().count() == 0


def test_dedupe_is_idempotent_and_order_free(spark):
    from ballotlens.operators.resolve import RESOLVED_COLUMNS, dedupe_ballots

    ctx = _context(spark)
    once = ctx.resolved
    twice = dedupe_ballots(once.drop("status_rank").withColumn("loaded_at", once["receipt_ts"]))
    key = ["voter_id", "status", "receipt_ts", "ongoing", "locality", "precinct"]
    assert sorted(map(tuple, once.select(*key).collect()), key=str) == sorted(
        map(tuple, twice.select(*key).collect()), key=str
    )
    shuffled = report_context(
        fx.tables(spark, ballots=list(reversed(fx.BALLOTS))), None, fx.AS_OF, fx.FLOOR
    ).resolved
    assert sorted(map(tuple, once.select(*RESOLVED_COLUMNS).collect()), key=str) == sorted(
        map(tuple, shuffled.repartition(3).select(*RESOLVED_COLUMNS).collect()), key=str
    )
