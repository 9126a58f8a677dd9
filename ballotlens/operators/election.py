"""Pick the active election and keep its live ballot records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.functions import is_void
from ballotlens.rules import DEFAULT_RULES, Rules


class NoElectionError(ValueError):
    """The ballot list names no election."""


def election_activity(ballots: DataFrame) -> DataFrame:
    """One row per non-NULL election string: latest receipt time and record count.

    Every record counts, void and future-dated ones included. Election names
    are compared exactly, so a trailing-space variant is its own election.
    """
    return (
        ballots.filter(F.col("election").isNotNull())
        .groupBy("election")
        .agg(F.max("receipt_ts").alias("latest_receipt"), F.count(F.lit(1)).alias("records"))
    )


def rank_elections(activity: DataFrame) -> DataFrame:
    """Elections from most to least recent activity; NULL receipts rank last."""
    return activity.orderBy(F.col("latest_receipt").desc_nulls_last(), F.col("election").asc())


def active_election(ballots: DataFrame) -> DataFrame:
    """The one election whose records carry the latest receipt time.

    Ties on the latest receipt go to the smallest name. Empty when no record
    names an election; ``active_election_name`` raises in that case.
    """
    return rank_elections(election_activity(ballots)).limit(1)


def active_election_name(ballots: DataFrame) -> str:
    """Name of the active election; raises ``NoElectionError`` when there is none."""
    row = active_election(ballots).select("election").first()
    if row is None:
        raise NoElectionError("no ballot record names an election")
    return row["election"]


def prior_election_name(ballots: DataFrame, current: str) -> str | None:
    """The most recently active election other than ``current``, if any."""
    row = (
        rank_elections(election_activity(ballots).filter(F.col("election") != F.lit(current)))
        .select("election")
        .first()
    )
    return None if row is None else row["election"]


def live_ballots(ballots: DataFrame, election: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records of one election, matched exactly, whose status is not void.

    These are the candidates for each voter's winning record. Repeated rows
    and NULL voter ids are kept. The election is a literal, so storage
    partitioned by election is pruned to one folder.
    """
    return ballots.filter((F.col("election") == F.lit(election)) & ~is_void("status", rules))


def election_dates(calendar: DataFrame, election: str) -> tuple[dt.date | None, dt.date | None]:
    """(election_day, early_start) of an election, or (None, None) if unlisted."""
    row = (
        calendar.filter(F.col("election") == F.lit(election))
        .select("election_day", "early_start")
        .orderBy("election_day", "early_start")
        .first()
    )
    if row is None:
        return None, None
    return row["election_day"], row["early_start"]


# Reference SQL (DuckDB dialect) for the queries of this module, over views
# named like the input tables. The common table expressions are shared by the
# SQL of later modules.
ACTIVE_ELECTION_CTE = """
activity AS (
    SELECT election, max(receipt_ts) AS latest_receipt, count(*) AS records
    FROM ballot_records
    WHERE election IS NOT NULL
    GROUP BY election
),
active AS (
    SELECT election, latest_receipt, records
    FROM activity
    ORDER BY latest_receipt DESC NULLS LAST, election ASC
    LIMIT 1
)"""

LIVE_BALLOTS_CTE = """
live AS (
    SELECT b.*
    FROM ballot_records b
    WHERE b.election = (SELECT election FROM active)
      AND b.status IS NOT NULL
      AND b.status NOT IN ('Deleted', 'Not Issued')
)"""

ACTIVE_ELECTION_SQL = "WITH" + ACTIVE_ELECTION_CTE + "\nSELECT election, latest_receipt, records FROM active"

LIVE_BALLOTS_SQL = (
    "WITH" + ACTIVE_ELECTION_CTE + "," + LIVE_BALLOTS_CTE + """
SELECT voter_id, election, status, receipt_ts, ongoing, locality, precinct, loaded_at FROM live"""
)
