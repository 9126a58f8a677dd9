"""The command line lists and runs reports; custom rules reach every step."""

import os

from ballotlens.__main__ import main
from ballotlens.plans.context import report_context
from ballotlens.rules import Rules

from tests import fixture_data as fx


def test_cli_lists_reports(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "precinct_summary" in out and "stream_daily_returns" in out


def test_cli_writes_a_report(spark, small_tables, scratch):
    out = os.path.join(scratch, "coverage")
    assert main(["run", "coverage_counts", small_tables, "--out", out]) == 0
    rows = spark.read.json(out).collect()
    assert len(rows) == 1 and rows[0].PrecinctCount > 0


def test_cli_publishes_a_resumable_run(spark, small_tables, scratch):
    assert main(["publish", small_tables, scratch, "--as-of", "2026-05-01", "--resumable"]) == 0
    current = spark.read.json(os.path.join(scratch, "current")).collect()[0]
    summary = spark.read.option("multiLine", True).json(os.path.join(current.path, "summary")).collect()
    assert len(summary) == 1 and summary[0].PrecinctCount > 0


def test_custom_rules_change_the_winner_and_party(spark):
    # A state where 'Issued' counts as a mail return and 'xx' is a Democratic code.
    rules = Rules(
        status_order=("Marked", "Issued", "Pre-Processed", "On Machine", "Unmarked"),
        mail_statuses=("Marked", "Pre-Processed", "Issued"),
        dem_codes=("sd", "ld", "xx"),
    )
    ctx = report_context(fx.tables(spark), None, fx.AS_OF, fx.FLOOR, rules)
    winners = {r.voter_id: r.status for r in ctx.resolved.collect()}
    assert winners[13] == "Issued"
    parties = {r.voter_id: r.party for r in ctx.attached.collect()}
    assert parties[17] == "Dem"
    state = ctx.statewide().collect()[0]
    default = report_context(fx.tables(spark), None, fx.AS_OF, fx.FLOOR).statewide().collect()[0]
    assert state.MailCount > default.MailCount
