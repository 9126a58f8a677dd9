"""Turnout by vote history on a hand-derived case, and propensities learned from made-up voters."""

import datetime as dt
import random

import pytest

from ballotlens.operators.participation import past_elections, turnout_by_vote_history, turnout_propensity
from ballotlens.plans import jobs
from ballotlens.schemas import BALLOT_RECORDS, ELECTION_CALENDAR, VOTER_FILE

from tests import fixture_data as fx

DAY = lambda year: dt.date(year, 4, 1)
CALENDAR = [(f"E{y}", DAY(y), DAY(y)) for y in (2023, 2024, 2025, 2026)] + [("LATER", DAY(2027), DAY(2027))]


def ballot(voter, year, status="Marked", back=True):
    return (voter, f"E{year}", status, dt.datetime(year, 3, 1) if back else None, "False", "X", "1", fx.LOADED)


def test_hand_derived_histories(spark):
    ballots = [
        ballot(1, 2026), ballot(1, 2025), ballot(1, 2025), ballot(1, 2024, "On Machine"), ballot(1, 2023, "Issued"),
        ballot(2, 2025), ballot(2, 2026, back=False), ballot(2, 2026, "Unmarked"),
        ballot(3, 2026), ballot(3, 2025, "Deleted"), ballot(None, 2026), ballot(9, 2026), (1, None, "Marked", None, None, None, None, fx.LOADED),
    ]
    voters = [(v, v, c, "1", p, None, fx.LOADED) for v, c, p in [(1, "A", "sd"), (1, "A", "sd"), (2, "A", "sd"), (3, None, "x"), (4, None, "x"), (5, "A", "sr")]]
    tables = (spark.createDataFrame(ballots, BALLOT_RECORDS), spark.createDataFrame(voters, VOTER_FILE), spark.createDataFrame(CALENDAR, ELECTION_CALENDAR))
    found = {tuple(r) for r in turnout_by_vote_history(*tables, "E2026").collect()}
    assert found == {("A", "Dem", 2, 2, 2, 1.0), ("A", "Dem", 1, 1, 0, 0.0), (None, "Unknown", 0, 2, 1, 0.5), ("A", "Rep", 0, 1, 0, 0.0)}
    assert past_elections(tables[2], "E2026") == ["E2025", "E2024", "E2023"]
    assert past_elections(tables[2], "unlisted") == []
    with pytest.raises(ValueError, match="before"):
        turnout_propensity(*tables, "unlisted")


def test_propensity_learns_from_the_last_election_only(spark):
    rng = random.Random(2)
    voters, ballots = [], []
    for v in range(3000):
        party, county = rng.choice(["sd", "sr", None]), rng.choice(["A", "B", None])
        voters.append((v, v, county, rng.choice("12345"), party, rng.choice([None, float("nan"), 20.0, 80.0]), fx.LOADED))
        often = 0.2 + 0.4 * (party == "sd") + 0.2 * (county == "A")
        past = [y for y in (2024, 2025) if rng.random() < often]
        ballots += [ballot(v, y) for y in past] + [ballot(v, 2026)] * (v % 3 == 0)
    calendar = spark.createDataFrame(CALENDAR, ELECTION_CALENDAR)
    voters = spark.createDataFrame(voters + voters[:20], VOTER_FILE)
    scores, error = turnout_propensity(spark.createDataFrame(ballots, BALLOT_RECORDS), voters, calendar, "E2026")
    error = error.first()
    assert 400 < error.voters < 800 and error.model_error < 0.9 * error.constant_error
    found = {r.voter_id: r.probability for r in scores.collect()}
    assert set(found) == {v for v in range(3000) if v % 3} and all(0 <= p <= 1 for p in found.values())
    # Ballots of the election in question change who is scored, never the scores.
    fewer, _ = turnout_propensity(spark.createDataFrame([b for b in ballots if b[1] != "E2026"], BALLOT_RECORDS), voters, calendar, "E2026")
    assert {r.voter_id: r.probability for r in fewer.collect() if r.voter_id % 3} == pytest.approx(found)


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_held_out_error_on_the_tables(spark, request, scratch, folder):
    scores = jobs.turnout_propensity(spark, request.getfixturevalue(folder), out_dir=scratch)
    assert scores.filter("probability is null or probability < 0 or probability > 1").count() == 0
    assert scores.count() == scores.select("voter_id").distinct().count() > 0
    error = spark.read.parquet(f"{scratch}/propensity_error").first()
    assert error.model_error <= 1.02 * error.constant_error
