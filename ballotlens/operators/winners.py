"""Each voter's winning ballot record over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions import status_rank
from ballotlens.operators.election import ACTIVE_ELECTION_CTE, LIVE_BALLOTS_CTE
from ballotlens.operators.resolve import winner_order
from ballotlens.operators.skew import hot_keys
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.session import ntz_literal

WINNER_COLUMNS = ["status", "receipt_ts", "ongoing", "locality", "precinct"]
# Records of a voter id with very many of them are first compared within this many groups.
HOT_GROUPS = 64


def _improvements(records: DataFrame, *keys: str) -> DataFrame:
    """Records that beat every record loaded before them, per ``keys``.

    Of records loaded together the best one counts; a repeat of an earlier record beats nothing.
    """
    by_rank = Window.partitionBy(*keys).orderBy(*winner_order()[:-1])
    earlier = Window.partitionBy(*keys).orderBy("loaded_at", "_place").rowsBetween(Window.unboundedPreceding, -1)
    ranked = records.withColumn("_place", F.dense_rank().over(by_rank))
    best_before = F.min("_place").over(earlier)
    return (
        ranked.withColumn("_wins", best_before.isNull() | (F.col("_place") < best_before))
        .filter("_wins")
        .drop("_place", "_wins")
    )


def winner_history(live: DataFrame, rules: Rules = DEFAULT_RULES, hot: list | None = None) -> DataFrame:
    """One row per voter and unbroken period with the same winning record.

    A record wins from its load until a better one arrives: the order of records
    never changes, so a beaten record does not come back. ``valid_to`` is NULL for
    today's winners, which equal ``dedupe_ballots``. All NULL voter ids are one
    voter. What loses within a part of a voter's records loses among all, so very
    frequent voter ids (``hot``, sampled if not given) are thinned out in parts.
    """
    hot = hot_keys(live, "voter_id") if hot is None else hot
    is_hot = F.col("voter_id").isNull() | F.col("voter_id").isin(*hot)
    part = F.when(is_hot, F.pmod(F.xxhash64("loaded_at", *WINNER_COLUMNS), F.lit(HOT_GROUPS))).otherwise(0)
    records = live.select("voter_id", *WINNER_COLUMNS, "loaded_at").withColumn("status_rank", status_rank("status", rules))
    thinned = _improvements(records.withColumn("_part", part), "voter_id", "_part").drop("_part")
    until = F.lead("loaded_at").over(Window.partitionBy("voter_id").orderBy("loaded_at"))
    return _improvements(thinned, "voter_id").select(
        "voter_id", *WINNER_COLUMNS, F.col("loaded_at").alias("valid_from"), until.alias("valid_to")
    )


def winners_at(history: DataFrame, moment) -> DataFrame:
    """The rows of a winner history that were valid at a time."""
    at = ntz_literal(moment)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


# Reference SQL (DuckDB dialect): a version of a voter's record starts with its
# first load and counts if no better one was there by then.
WINNER_HISTORY_SQL = (
    "WITH"
    + ACTIVE_ELECTION_CTE
    + ","
    + LIVE_BALLOTS_CTE
    + """,
versions AS (
    SELECT voter_id, status, receipt_ts, ongoing, locality, precinct, min(loaded_at) AS valid_from
    FROM live GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY voter_id
        ORDER BY CASE status WHEN 'Marked' THEN 1 WHEN 'Pre-Processed' THEN 2
                             WHEN 'On Machine' THEN 3 WHEN 'Unmarked' THEN 4 ELSE 5 END,
                 receipt_ts DESC NULLS LAST, ongoing DESC NULLS LAST,
                 locality ASC NULLS LAST, precinct ASC NULLS LAST, status ASC NULLS LAST) AS place
    FROM versions
),
best AS (
    SELECT *, min(place) OVER (PARTITION BY voter_id ORDER BY valid_from
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_place
    FROM placed
)
SELECT voter_id, status, receipt_ts, ongoing, locality, precinct, valid_from,
       lead(valid_from) OVER (PARTITION BY voter_id ORDER BY valid_from) AS valid_to
FROM best WHERE place = best_place"""
)
