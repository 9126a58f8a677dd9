"""Ballots and voters bucketed by voter id: same reports, no voter-id shuffle."""

from collections import Counter

from ballotlens.plans.context import report_context
from ballotlens.sources.loaders import store_bucketed
from ballotlens.sources.tables import catalog_tables, read_tables


def test_bucketed_inputs_need_no_voter_shuffle(spark, small_tables, scratch):
    tables = read_tables(spark, small_tables)
    store_bucketed(tables.ballots, "test_ballots_bucketed", f"{scratch}/ballots", 8, partition_by=("election",))
    store_bucketed(tables.voters, "test_voters_bucketed", f"{scratch}/voters", 8)
    bucketed = catalog_tables(
        spark, "test_ballots_bucketed", "test_voters_bucketed", tables.localities, tables.calendar
    )
    plain = report_context(tables, None, None)
    ctx = report_context(bucketed, None, None)
    assert Counter(map(tuple, ctx.precincts.collect())) == Counter(map(tuple, plain.precincts.collect()))
    plan = ctx.attached._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(voter_id" not in plan
    assert "hashpartitioning(voter_id" in plain.attached._jdf.queryExecution().executedPlan().toString()
