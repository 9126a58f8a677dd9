"""Voter-level analyses: turnout, outreach pool, channel changes, ballot checks."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions import channel, is_outstanding, is_returned
from ballotlens.operators.daily import DateLike, date_column
from ballotlens.operators.election import ACTIVE_ELECTION_CTE, LIVE_BALLOTS_CTE
from ballotlens.operators.resolve import REPORT_CTES, RESOLVED_CTE, VOTERS_CTE
from ballotlens.operators.summaries import PRECINCTS_CTE
from ballotlens.rules import DEFAULT_RULES, Rules


def outstanding_ballots(attached: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attached rows not received and flagged live, whatever their status."""
    return attached.filter(is_outstanding("receipt_ts", "ongoing", rules)).select(
        "voter_id", "status", "locality", "county", "party"
    )


AGE_BUCKETS = ((6, "0-6"), (13, "7-13"), (27, "14-27"))


def outstanding_aging(attached: DataFrame, as_of: DateLike = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Outstanding ballots per voter county and age bucket of their load date.

    ``attached`` must carry the winning record's ``loaded_at``. Age is
    ``as_of`` (default today) minus the load date; negative ages fall in '0-6'.
    """
    cutoff = date_column(as_of)
    if cutoff is None:
        cutoff = F.current_date()
    age = F.date_diff(cutoff, F.col("loaded_at").cast("date"))
    bucket = F.when(age <= AGE_BUCKETS[0][0], F.lit(AGE_BUCKETS[0][1]))
    for limit, label in AGE_BUCKETS[1:]:
        bucket = bucket.when(age <= limit, F.lit(label))
    bucket = bucket.otherwise(F.lit("28+"))
    return (
        attached.filter(is_outstanding("receipt_ts", "ongoing", rules))
        .groupBy("county", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("ballots"))
    )


def voters_without_ballot(voters_with_party: DataFrame, live: DataFrame) -> DataFrame:
    """Voter-file rows with no live record in the election, per county and party."""
    has_ballot = live.select("voter_id").filter(F.col("voter_id").isNotNull()).distinct()
    return (
        voters_with_party.join(has_ballot, "voter_id", "left_anti")
        .groupBy("county", "party")
        .agg(F.count(F.lit(1)).alias("voters"))
    )


def multi_record_voters(live: DataFrame, resolved: DataFrame) -> DataFrame:
    """Voters with two or more live records: the sorted statuses and the winner's."""
    grouped = (
        live.filter(F.col("voter_id").isNotNull())
        .groupBy("voter_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .filter(F.col("records") >= 2)
    )
    winners = resolved.select("voter_id", F.col("status").alias("winning_status"))
    return grouped.join(winners, "voter_id", "left").select("voter_id", "records", "statuses", "winning_status")


def status_conflicts(live: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Voters with both a received in-person and a received mail record."""
    received = F.col("receipt_ts").isNotNull()
    ch = channel("status", rules)
    return (
        live.filter(F.col("voter_id").isNotNull() & received & ch.isNotNull())
        .groupBy("voter_id")
        .agg(
            F.max(F.when(ch == "InPerson", F.col("receipt_ts"))).alias("in_person_receipt"),
            F.max(F.when(ch == "Mail", F.col("receipt_ts"))).alias("mail_receipt"),
        )
        .filter(F.col("in_person_receipt").isNotNull() & F.col("mail_receipt").isNotNull())
    )


def returned_channel(resolved: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per non-NULL voter id: the channel of a returned winning record, else NULL."""
    return resolved.filter(F.col("voter_id").isNotNull()).select(
        "voter_id",
        F.when(is_returned("receipt_ts", "status", rules), channel("status", rules)).alias("channel"),
    )


def channel_switching(
    prior_resolved: DataFrame, current_resolved: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Voters per (prior_channel, current_channel), pairing voters of either election."""
    prior = returned_channel(prior_resolved, rules).withColumnRenamed("channel", "prior_channel")
    current = returned_channel(current_resolved, rules).withColumnRenamed("channel", "current_channel")
    return (
        prior.join(current, "voter_id", "full")
        .groupBy("prior_channel", "current_channel")
        .agg(F.count(F.lit(1)).alias("voters"))
    )


def precinct_turnout(voters: DataFrame, resolved: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share of each voter-file (county, precinct)'s rows whose voter has returned a ballot."""
    voted_ids = returned_channel(resolved, rules).filter(F.col("channel").isNotNull()).select(
        "voter_id", F.lit(True).alias("_voted")
    )
    return (
        voters.select("voter_id", "county", "precinct")
        .join(voted_ids, "voter_id", "left")
        .groupBy("county", "precinct")
        .agg(F.count(F.lit(1)).alias("registered"), F.count("_voted").alias("voted"))
        .withColumn("rate", F.col("voted") / F.col("registered"))
    )


def county_turnout_rank(turnout: DataFrame, k: int = 10) -> DataFrame:
    """The k counties with the highest turnout rate; boundary ties all kept.

    The ranking window runs over one row per county, a small table.
    """
    per_county = (
        turnout.filter(F.col("county").isNotNull())
        .groupBy("county")
        .agg(F.sum("registered").alias("registered"), F.sum("voted").alias("voted"))
        .withColumn("rate", F.col("voted") / F.col("registered"))
    )
    ranked = per_county.withColumn("rank", F.rank().over(Window.orderBy(F.col("rate").desc())))
    return ranked.filter(F.col("rank") <= k).select("county", "registered", "voted", "rate", "rank")


def top_precincts_by_returns(precincts: DataFrame, k: int = 10) -> DataFrame:
    """Per county, the precinct rows ranked within the top k by VotedCount (ties kept)."""
    w = Window.partitionBy("CountyName").orderBy(F.col("VotedCount").desc())
    return (
        precincts.filter(F.col("CountyName").isNotNull())
        .select("CountyName", "PrecinctName", "VotedCount", F.rank().over(w).alias("rank"))
        .filter(F.col("rank") <= k)
    )


def county_party_share(counties: DataFrame) -> DataFrame:
    """Each party's share of a county's returned ballots; NULL when none returned."""
    voted = F.col("VotedCount")

    def share(c: str):
        return F.when(voted != 0, F.col(c) / voted).cast("double")

    return counties.select(
        "CountyName",
        "VotedCount",
        share("DemVotedCount").alias("dem_share"),
        share("RepVotedCount").alias("rep_share"),
        share("UnknownVotedCount").alias("unknown_share"),
    )


# Reference SQL (DuckDB dialect).
OUTSTANDING_BALLOTS_SQL = (
    REPORT_CTES
    + """
SELECT voter_id, status, locality, county, party
FROM attached WHERE receipt_ts IS NULL AND ongoing IS NOT DISTINCT FROM 'True'"""
)

# Outstanding aging uses the resolved record with its latest tied load time.
_RESOLVED_LOADED_CTE = """,
resolved_loaded AS (
    SELECT voter_id, status, receipt_ts, ongoing, locality, precinct, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY voter_id
            ORDER BY status_rank ASC, receipt_ts DESC NULLS LAST, ongoing DESC NULLS LAST,
                     locality ASC NULLS LAST, precinct ASC NULLS LAST, status ASC NULLS LAST,
                     loaded_at DESC NULLS LAST
        ) AS pick
        FROM ranked
    ) t WHERE pick = 1
)"""

OUTSTANDING_AGING_SQL = (
    REPORT_CTES
    + _RESOLVED_LOADED_CTE
    + """,
aged AS (
    SELECT v.county, current_date - r.loaded_at::DATE AS age
    FROM resolved_loaded r LEFT JOIN voters_party v ON r.voter_id = v.voter_id
    WHERE r.receipt_ts IS NULL AND r.ongoing IS NOT DISTINCT FROM 'True'
)
SELECT county,
       CASE WHEN age <= 6 THEN '0-6' WHEN age <= 13 THEN '7-13' WHEN age <= 27 THEN '14-27' ELSE '28+' END AS bucket,
       count(*) AS ballots
FROM aged GROUP BY 1, 2"""
)

VOTERS_WITHOUT_BALLOT_SQL = (
    "WITH"
    + ACTIVE_ELECTION_CTE
    + ","
    + LIVE_BALLOTS_CTE
    + ","
    + VOTERS_CTE
    + """
SELECT county, party, count(*) AS voters
FROM voters_party v
WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.voter_id = v.voter_id)
GROUP BY county, party"""
)

MULTI_RECORD_VOTERS_SQL = (
    "WITH"
    + ACTIVE_ELECTION_CTE
    + ","
    + LIVE_BALLOTS_CTE
    + ","
    + RESOLVED_CTE
    + """
SELECT l.voter_id, count(*) AS records, list_sort(list(DISTINCT l.status)) AS statuses,
       any_value(r.status) AS winning_status
FROM live l LEFT JOIN resolved r ON r.voter_id = l.voter_id
WHERE l.voter_id IS NOT NULL
GROUP BY l.voter_id HAVING count(*) >= 2"""
)

STATUS_CONFLICTS_SQL = (
    "WITH"
    + ACTIVE_ELECTION_CTE
    + ","
    + LIVE_BALLOTS_CTE
    + """
SELECT voter_id,
       max(receipt_ts) FILTER (WHERE status = 'On Machine') AS in_person_receipt,
       max(receipt_ts) FILTER (WHERE status IN ('Marked', 'Pre-Processed')) AS mail_receipt
FROM live
WHERE voter_id IS NOT NULL AND receipt_ts IS NOT NULL
GROUP BY voter_id
HAVING max(receipt_ts) FILTER (WHERE status = 'On Machine') IS NOT NULL
   AND max(receipt_ts) FILTER (WHERE status IN ('Marked', 'Pre-Processed')) IS NOT NULL"""
)

_RESOLVE_FOR = """
{name}_live AS (
    SELECT * FROM ballot_records
    WHERE election = (SELECT election FROM {pick}) AND status IS NOT NULL
      AND status NOT IN ('Deleted', 'Not Issued')
),
{name}_resolved AS (
    SELECT voter_id, status, receipt_ts FROM (
        SELECT *, row_number() OVER (
            PARTITION BY voter_id
            ORDER BY CASE status WHEN 'Marked' THEN 1 WHEN 'Pre-Processed' THEN 2
                                 WHEN 'On Machine' THEN 3 WHEN 'Unmarked' THEN 4 ELSE 5 END,
                     receipt_ts DESC NULLS LAST, ongoing DESC NULLS LAST, locality ASC NULLS LAST,
                     precinct ASC NULLS LAST, status ASC NULLS LAST
        ) AS pick FROM {name}_live
    ) t WHERE pick = 1 AND voter_id IS NOT NULL
),
{name}_channel AS (
    SELECT voter_id,
           CASE WHEN receipt_ts IS NOT NULL AND status = 'On Machine' THEN 'InPerson'
                WHEN receipt_ts IS NOT NULL AND status IN ('Marked', 'Pre-Processed') THEN 'Mail' END AS channel
    FROM {name}_resolved
)"""

CHANNEL_SWITCHING_SQL = (
    "WITH"
    + ACTIVE_ELECTION_CTE
    + """,
prior_pick AS (
    SELECT election FROM activity WHERE election <> (SELECT election FROM active)
    ORDER BY latest_receipt DESC NULLS LAST, election ASC LIMIT 1
),"""
    + _RESOLVE_FOR.format(name="cur", pick="active")
    + ","
    + _RESOLVE_FOR.format(name="pri", pick="prior_pick")
    + """
SELECT p.channel AS prior_channel, c.channel AS current_channel, count(*) AS voters
FROM pri_channel p FULL OUTER JOIN cur_channel c ON p.voter_id = c.voter_id
GROUP BY 1, 2"""
)

_VOTED_CTE = (
    "WITH"
    + ACTIVE_ELECTION_CTE
    + ","
    + LIVE_BALLOTS_CTE
    + ","
    + RESOLVED_CTE
    + """,
voted AS (
    SELECT DISTINCT voter_id FROM resolved
    WHERE voter_id IS NOT NULL AND receipt_ts IS NOT NULL
      AND status IN ('Marked', 'Pre-Processed', 'On Machine')
),
flagged AS (
    SELECT v.county, v.precinct, (v.voter_id IN (SELECT voter_id FROM voted)) AS has_voted
    FROM voter_file v
)"""
)

PRECINCT_TURNOUT_SQL = (
    _VOTED_CTE
    + """
SELECT county, precinct, count(*) AS registered, count(*) FILTER (WHERE has_voted) AS voted,
       (count(*) FILTER (WHERE has_voted))::DOUBLE / count(*) AS rate
FROM flagged GROUP BY county, precinct"""
)

COUNTY_TURNOUT_RANK_SQL = (
    _VOTED_CTE
    + """,
per_county AS (
    SELECT county, count(*) AS registered, count(*) FILTER (WHERE has_voted) AS voted,
           (count(*) FILTER (WHERE has_voted))::DOUBLE / count(*) AS rate
    FROM flagged WHERE county IS NOT NULL GROUP BY county
),
county_ranks AS (
    SELECT county, registered, voted, rate, CAST(rank() OVER (ORDER BY rate DESC) AS INTEGER) AS rank
    FROM per_county
)
SELECT county, registered, voted, rate, rank FROM county_ranks WHERE rank <= 10"""
)

TOP_PRECINCTS_BY_RETURNS_SQL = (
    REPORT_CTES
    + PRECINCTS_CTE
    + """,
precinct_ranks AS (
    SELECT CountyName, PrecinctName, VotedCount,
           CAST(rank() OVER (PARTITION BY CountyName ORDER BY VotedCount DESC) AS INTEGER) AS rank
    FROM precincts WHERE CountyName IS NOT NULL
)
SELECT * FROM precinct_ranks WHERE rank <= 10"""
)

COUNTY_PARTY_SHARE_SQL = (
    REPORT_CTES
    + PRECINCTS_CTE
    + """,
counties AS (
    SELECT CountyName, sum(VotedCount) AS v, sum(DemVotedCount) AS d, sum(RepVotedCount) AS r,
           sum(UnknownVotedCount) AS u
    FROM precincts WHERE CountyName IS NOT NULL GROUP BY CountyName
)
SELECT CountyName, CAST(v AS BIGINT) AS VotedCount,
       CASE WHEN v <> 0 THEN d::DOUBLE / v END AS dem_share,
       CASE WHEN v <> 0 THEN r::DOUBLE / v END AS rep_share,
       CASE WHEN v <> 0 THEN u::DOUBLE / v END AS unknown_share
FROM counties"""
)
