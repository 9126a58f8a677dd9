"""Winning records over time and the newest row per voter, on random small inputs made up for the test."""

import datetime as dt
import random
from collections import Counter

import pytest

from ballotlens.operators.resolve import attach_voters, dedupe_ballots
from ballotlens.operators.voters import current_voter_file
from ballotlens.operators.winners import WINNER_COLUMNS, winner_history, winners_at
from ballotlens.plans.history import loaded_by
from ballotlens.schemas import BALLOT_RECORDS, VOTER_FILE

START = dt.datetime(2026, 3, 1)


def ballots(rng, n):
    hour = lambda k: START + dt.timedelta(hours=rng.randrange(k))
    status = ["Marked", "Pre-Processed", "On Machine", "Unmarked", "Issued", "marked "]
    rows = [
        (
            rng.choice([None, None, 1, 2, 3, 4, 5, 6]), "SPRING", rng.choice(status), rng.choice([None, hour(3)]),
            rng.choice([None, "True", "False"]), rng.choice([None, "A", "a"]), rng.choice([None, "1", "2"]), hour(12),
        )
        for _ in range(n)
    ]
    return rows + rows[: n // 5]


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("hot", [[], [1, 2]])
def test_winners_at_any_time_equal_a_dedupe_of_that_time(spark, hot):
    rng = random.Random(5)
    rows = ballots(rng, 150)
    live = spark.createDataFrame(rows, BALLOT_RECORDS)
    history = winner_history(live, hot=hot).persist()
    for hours in (-1, 0, 1, 4, 7, 30):
        at = START + dt.timedelta(hours=hours)
        expected = dedupe_ballots(loaded_by(live, at)).select("voter_id", *WINNER_COLUMNS)
        assert rows_of(winners_at(history, at).select("voter_id", *WINNER_COLUMNS)) == rows_of(expected)
    assert rows_of(history.filter("valid_to is null").select("voter_id", *WINNER_COLUMNS)) == rows_of(
        dedupe_ballots(live).select("voter_id", *WINNER_COLUMNS)
    )
    # Neighbouring periods differ, and input order does not matter.
    found = sorted(history.collect(), key=lambda r: (str(r.voter_id), r.valid_from))
    for a, b in zip(found, found[1:]):
        if a.voter_id == b.voter_id:
            assert a.valid_to == b.valid_from and tuple(a)[1:6] != tuple(b)[1:6]
    rng.shuffle(rows)
    assert rows_of(winner_history(spark.createDataFrame(rows, BALLOT_RECORDS), hot=[])) == rows_of(history)
    assert winner_history(live.limit(0), hot=[]).count() == 0


def test_newest_row_of_each_voter(spark):
    rng = random.Random(8)
    pick = lambda *values: rng.choice([None, *values])
    rows = [
        (rng.randrange(30), pick(7, 8), pick("Á", "B", "b"), pick("1", "2"), pick("sd", "x"), pick(float("nan"), 1.0, 2.0), START + dt.timedelta(days=rng.randrange(3)))
        for _ in range(300)
    ]
    number = lambda x: (x is not None and x == x, x if x is not None and x == x else 0)
    text = lambda x: (x is None, (x or "").encode())
    best = {}
    for r in rows:
        rank = (r[6], number(r[1]), number(r[5]))
        kept = best.get(r[0])
        if kept is None or rank > kept[0] or rank == kept[0] and tuple(map(text, r[2:5])) < tuple(map(text, kept[1][2:5])):
            best[r[0]] = rank, r
    expected = Counter(tuple(None if x != x else x for x in r) for _, r in best.values())
    voters = spark.createDataFrame(rows, VOTER_FILE)
    current = current_voter_file(voters)
    assert rows_of(current) == expected
    assert rows_of(current_voter_file(current)) == expected
    resolved = dedupe_ballots(spark.createDataFrame(ballots(rng, 100), BALLOT_RECORDS))
    assert attach_voters(resolved, current).count() == resolved.count() < attach_voters(resolved, voters).count()
