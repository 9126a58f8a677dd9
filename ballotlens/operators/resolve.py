"""Resolve each voter's winning ballot record and attach voter-file rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions import channel, is_outstanding, is_returned, party, score_or_null, status_rank
from ballotlens.operators.election import ACTIVE_ELECTION_CTE, LIVE_BALLOTS_CTE
from ballotlens.operators.skew import hot_keys, left_join_split_hot
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.session import bounded_broadcast

BALLOT_COLUMNS = ["voter_id", "election", "status", "receipt_ts", "ongoing", "locality", "precinct", "loaded_at"]
RESOLVED_COLUMNS = ["voter_id", "election", "status", "receipt_ts", "ongoing", "locality", "precinct", "status_rank"]


def winner_order() -> list[Column]:
    """Order of a voter's records, best first.

    Most resolved status, then newest receipt, then the ongoing flag
    descending, then locality, precinct and status ascending, NULLs last at
    every step. Records still tied differ at most in their load time; the
    latest load wins, so the pick is deterministic in every column.
    """
    return [
        F.col("status_rank").asc_nulls_last(),
        F.col("receipt_ts").desc_nulls_last(),
        F.col("ongoing").desc_nulls_last(),
        F.col("locality").asc_nulls_last(),
        F.col("precinct").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
        F.col("loaded_at").desc_nulls_last(),
    ]


def dedupe_ballots(
    live: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keys: tuple[str, ...] = ("voter_id",),
    keep: list[str] | None = None,
) -> DataFrame:
    """Keep one record per voter (per ``keys``): the first in ``winner_order``.

    All NULL voter ids form one group. The ``row_number() == 1`` filter lets
    Spark put a partial group limit before the shuffle, so a hot key (NULL ids,
    a voter with many reissues) sends at most one row per map task.
    """
    cols = keep if keep is not None else BALLOT_COLUMNS
    ranked = live.withColumn("status_rank", status_rank("status", rules))
    w = Window.partitionBy(*keys).orderBy(*winner_order())
    return (
        ranked.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .select(*cols, "status_rank")
    )


def voter_rows(voters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Voter-file columns the reports use, NaN scores as NULL, party attached."""
    return voters.select(
        "voter_id",
        "voter_file_id",
        "county",
        F.col("precinct").alias("voter_precinct"),
        "party_code",
        score_or_null("support_score").alias("support_score"),
    ).withColumn("party", party("party_code", "support_score", rules))


def join_voter_rows(
    ballots: DataFrame, voters: DataFrame, rules: Rules = DEFAULT_RULES, hot: list | None = None
) -> DataFrame:
    """Left-join ballot rows to every voter-file row with the same voter id, plus party.

    Both sides are keyed on voter_id, so the sort-merge join reuses the
    dedupe's shuffle. Voter ids repeated in a large share of the voter file
    are joined apart (``skew.left_join_split_hot``) so no task takes them all;
    ``hot`` gives them when already known, else a sample finds them.
    """
    v = voter_rows(voters, rules).drop("party")
    hot = hot_keys(voters, "voter_id") if hot is None else hot
    joined = left_join_split_hot(ballots, v, "voter_id", hot)
    return joined.withColumn("party", party("party_code", "support_score", rules))


def attach_voters(
    resolved: DataFrame, voters: DataFrame, rules: Rules = DEFAULT_RULES, keep_loaded_at: bool = False
) -> DataFrame:
    """Left-join resolved ballots to every voter-file row with the same voter id.

    A voter id listed twice gives two rows, on purpose: the reports count
    both. Ballots without a voter row keep NULL voter columns and party
    'Unknown'; voters without a ballot drop out.
    """
    cols = ["voter_id", "status", "receipt_ts", "ongoing", "locality", "precinct"]
    if keep_loaded_at:
        cols.append("loaded_at")
    return join_voter_rows(resolved.select(*cols), voters, rules)


def with_geography(attached: DataFrame, localities: DataFrame) -> DataFrame:
    """Add the reporting county and precinct, and where each came from.

    Every crosswalk row with the same locality pairs with the ballot, so a
    repeated locality multiplies rows as the reports require. County falls
    back to the crosswalk and precinct to the ballot's own, independently.
    The crosswalk is broadcast after a size check.
    """
    cross = bounded_broadcast(
        localities.select(F.col("locality").alias("_map_locality"), F.col("county").alias("_map_county"))
    )
    joined = attached.join(cross, attached["locality"] == cross["_map_locality"], "left")
    return joined.drop("_map_locality").select(
        "*",
        F.coalesce(F.col("county"), F.col("_map_county")).alias("CountyName"),
        F.coalesce(F.col("voter_precinct"), F.col("precinct")).alias("PrecinctName"),
        F.when(F.col("county").isNotNull(), F.lit("voter"))
        .when(F.col("_map_county").isNotNull(), F.lit("crosswalk"))
        .alias("county_source"),
        F.when(F.col("voter_precinct").isNotNull(), F.lit("voter"))
        .when(F.col("precinct").isNotNull(), F.lit("ballot"))
        .alias("precinct_source"),
    )


def resolve_geography(geo: DataFrame) -> DataFrame:
    """The geography columns of ``with_geography`` rows."""
    return geo.select("voter_id", "CountyName", "PrecinctName", "county_source", "precinct_source")


def classify_ballots(attached: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel, returned and outstanding flags and party of each attached row."""
    return attached.select(
        "voter_id",
        "status",
        channel("status", rules).alias("channel"),
        is_returned("receipt_ts", "status", rules).alias("returned"),
        is_outstanding("receipt_ts", "ongoing", rules).alias("outstanding"),
        "party",
    )


# Reference SQL (DuckDB dialect). RESOLVED_CTE follows the active election and
# live-ballot expressions; ATTACHED_CTE and GEO_CTE build on it.
RESOLVED_CTE = """
ranked AS (
    SELECT *,
           CASE status WHEN 'Marked' THEN 1 WHEN 'Pre-Processed' THEN 2
                       WHEN 'On Machine' THEN 3 WHEN 'Unmarked' THEN 4 ELSE 5 END AS status_rank
    FROM live
),
resolved AS (
    SELECT voter_id, election, status, receipt_ts, ongoing, locality, precinct, status_rank
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY voter_id
            ORDER BY status_rank ASC, receipt_ts DESC NULLS LAST, ongoing DESC NULLS LAST,
                     locality ASC NULLS LAST, precinct ASC NULLS LAST, status ASC NULLS LAST
        ) AS pick
        FROM ranked
    ) t
    WHERE pick = 1
)"""

VOTERS_CTE = """
voters AS (
    SELECT voter_id, voter_file_id, county, precinct AS voter_precinct, party_code,
           CASE WHEN isnan(support_score) THEN NULL ELSE support_score END AS support_score
    FROM voter_file
),
voters_party AS (
    SELECT *,
           CASE WHEN party_code IN ('sd', 'ld') THEN 'Dem'
                WHEN party_code IN ('sr', 'lr') THEN 'Rep'
                WHEN party_code IN ('nd', 'U', 'I') AND support_score >= 50 THEN 'Dem'
                WHEN party_code IN ('nd', 'U', 'I') AND support_score < 50 THEN 'Rep'
                ELSE 'Unknown' END AS party
    FROM voters
)"""

ATTACHED_CTE = """
attached AS (
    SELECT r.voter_id, r.status, r.receipt_ts, r.ongoing, r.locality, r.precinct,
           v.voter_file_id, v.county, v.voter_precinct, v.party_code, v.support_score,
           coalesce(v.party, 'Unknown') AS party
    FROM resolved r LEFT JOIN voters_party v ON r.voter_id = v.voter_id
)"""

GEO_CTE = """
geo AS (
    SELECT a.*,
           coalesce(a.county, m.county) AS CountyName,
           coalesce(a.voter_precinct, a.precinct) AS PrecinctName,
           CASE WHEN a.county IS NOT NULL THEN 'voter'
                WHEN m.county IS NOT NULL THEN 'crosswalk' END AS county_source,
           CASE WHEN a.voter_precinct IS NOT NULL THEN 'voter'
                WHEN a.precinct IS NOT NULL THEN 'ballot' END AS precinct_source,
           CASE WHEN a.status = 'On Machine' THEN 'InPerson'
                WHEN a.status IN ('Marked', 'Pre-Processed') THEN 'Mail' END AS channel,
           (a.receipt_ts IS NOT NULL AND a.status IN ('Marked', 'Pre-Processed', 'On Machine')) AS returned,
           (a.receipt_ts IS NULL AND a.ongoing IS NOT DISTINCT FROM 'True') AS outstanding
    FROM attached a LEFT JOIN locality_map m ON a.locality = m.locality
)"""

REPORT_CTES = (
    "WITH"
    + ACTIVE_ELECTION_CTE
    + ","
    + LIVE_BALLOTS_CTE
    + ","
    + RESOLVED_CTE
    + ","
    + VOTERS_CTE
    + ","
    + ATTACHED_CTE
    + ","
    + GEO_CTE
)

DEDUPE_BALLOTS_SQL = (
    REPORT_CTES
    + """
SELECT voter_id, election, status, receipt_ts, ongoing, locality, precinct, status_rank FROM resolved"""
)

ATTACH_VOTERS_SQL = (
    REPORT_CTES
    + """
SELECT voter_id, status, receipt_ts, ongoing, locality, precinct, voter_file_id, county,
       voter_precinct, party_code, support_score, party
FROM attached"""
)

VOTER_PARTY_SQL = (
    "WITH"
    + VOTERS_CTE
    + """
SELECT voter_id, voter_file_id, party_code, support_score, party FROM voters_party"""
)

RESOLVE_GEOGRAPHY_SQL = (
    REPORT_CTES
    + """
SELECT voter_id, CountyName, PrecinctName, county_source, precinct_source FROM geo"""
)

CLASSIFY_BALLOTS_SQL = (
    REPORT_CTES
    + """
SELECT voter_id, status,
       CASE WHEN status = 'On Machine' THEN 'InPerson'
            WHEN status IN ('Marked', 'Pre-Processed') THEN 'Mail' END AS channel,
       (receipt_ts IS NOT NULL AND status IN ('Marked', 'Pre-Processed', 'On Machine')) AS returned,
       (receipt_ts IS NULL AND ongoing IS NOT DISTINCT FROM 'True') AS outstanding,
       party
FROM attached"""
)
