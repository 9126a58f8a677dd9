"""Profiles of the inputs that explain or warn about report numbers.

Each is one aggregation (or filter) over a table, with partial aggregation
before the shuffle, so hot values such as the biggest locality stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions import channel, is_void, score_or_null, status_rank
from ballotlens.operators.election import ACTIVE_ELECTION_CTE, LIVE_BALLOTS_CTE
from ballotlens.operators.resolve import REPORT_CTES, RESOLVED_CTE
from ballotlens.operators.summaries import PRECINCTS_CTE
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.schemas import BALLOT_RECORDS


def party_code_profile(voters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every party code (exact; NULL and '' are their own rows) with counts and treatment."""
    code = F.col("party_code")
    treatment = (
        F.when(code.isin(*rules.dem_codes), F.lit("Dem"))
        .when(code.isin(*rules.rep_codes), F.lit("Rep"))
        .when(code.isin(*rules.scored_codes), F.lit("score"))
        .otherwise(F.lit("Unknown"))
    )
    return (
        voters.groupBy("party_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(score_or_null("support_score")).alias("scored"),
        )
        .withColumn("treatment", treatment)
    )


def support_score_histogram(voters: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ten-point score bins for score-decided codes; 100 falls in bin 90."""
    score = score_or_null("support_score")
    # least() skips NULLs, so a missing score is kept NULL explicitly.
    bin_low = F.when(score.isNotNull(), F.least(F.floor(score / 10) * 10, F.lit(90))).cast("int")
    return (
        voters.filter(F.col("party_code").isin(*rules.scored_codes))
        .groupBy("party_code", bin_low.alias("bin_low"))
        .agg(F.count(F.lit(1)).alias("voters"))
    )


def late_record_profile(ballots: DataFrame) -> DataFrame:
    """Records per election and whole days from receipt date to load date."""
    lag = F.date_diff(F.col("loaded_at").cast("date"), F.col("receipt_ts").cast("date"))
    return (
        ballots.filter(F.col("receipt_ts").isNotNull())
        .groupBy("election", lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def column_null_profile(ballots: DataFrame) -> DataFrame:
    """NULL count of each ballot column, with the table's row count, in one pass."""
    names = BALLOT_RECORDS.fieldNames()
    counts = ballots.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in names],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in names])
    return counts.select(F.inline(pairs), F.col("_rows").alias("rows"))


def future_dated_receipts(ballots: DataFrame) -> DataFrame:
    """Records received later than they were loaded: keying errors."""
    return ballots.filter(F.col("receipt_ts") > F.col("loaded_at")).select(
        "voter_id", "election", "status", "receipt_ts", "loaded_at"
    )


def election_calendar_check(ballots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Election names of the ballot list and the calendar, matched both ways."""
    counts = ballots.filter(F.col("election").isNotNull()).groupBy("election").agg(
        F.count(F.lit(1)).alias("records")
    )
    listed = calendar.filter(F.col("election").isNotNull()).select(
        "election", "election_day", F.lit(True).alias("_listed")
    )
    return counts.join(listed, "election", "full").select(
        "election",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("_listed", F.lit(False)).alias("in_calendar"),
        "election_day",
    )


def status_value_profile(ballots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every status string (exact; NULL one row) with counts and treatment."""
    return (
        ballots.groupBy("status")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "status",
            "records",
            status_rank("status", rules).alias("status_rank"),
            is_void("status", rules).alias("void"),
            channel("status", rules).alias("channel"),
        )
    )


def duplicate_voter_keys(voters: DataFrame) -> DataFrame:
    """Voter ids listed more than once, with distinct file ids and whether all rows agree.

    Rows agree when they are one distinct row; NaN scores are made equal
    to each other first (``count_distinct`` of a struct compares NULLs equal).
    Most voters have one row, so those leave before distinct rows are held in memory.
    """
    listed = F.count(F.lit(1)).over(Window.partitionBy("voter_id"))
    repeated = voters.withColumn("_listed", listed).filter(F.col("_listed") >= 2)
    row = F.struct(
        "voter_file_id",
        "county",
        "precinct",
        "party_code",
        F.when(F.isnan("support_score"), F.lit("NaN"))
        .otherwise(F.col("support_score").cast("string"))
        .alias("support_score"),
        "updated_at",
    )
    return (
        repeated.groupBy("voter_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("voter_file_id").alias("file_ids"),
            F.count_distinct(row).alias("_variants"),
        )
        .select("voter_id", "rows", "file_ids", (F.col("_variants") == 1).alias("identical"))
    )


def duplicate_locality_keys(localities: DataFrame) -> DataFrame:
    """Localities listed more than once in the crosswalk."""
    return (
        localities.groupBy("locality")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("county").alias("counties"))
        .filter(F.col("rows") >= 2)
    )


def unmapped_localities(ballots: DataFrame, localities: DataFrame) -> DataFrame:
    """Ballot localities with no exact crosswalk entry, with record and voter counts.

    Aggregates per locality first (partial aggregation absorbs the hot
    locality), then anti-joins the few aggregated rows with the crosswalk.
    """
    per_locality = (
        ballots.filter(F.col("locality").isNotNull())
        .groupBy("locality")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("voter_id").alias("voters"))
    )
    known = localities.select("locality").filter(F.col("locality").isNotNull()).distinct()
    return per_locality.join(known, "locality", "left_anti")


def unmatched_ballots_by_locality(resolved: DataFrame, voters: DataFrame) -> DataFrame:
    """Per ballot locality: resolved ballots, those without a voter row, and the share."""
    known = voters.select("voter_id").distinct().withColumn("_known", F.lit(True))
    flagged = resolved.select("voter_id", "locality").join(known, "voter_id", "left")
    return (
        flagged.groupBy("locality")
        .agg(
            F.count(F.lit(1)).alias("resolved"),
            F.count_if(F.col("_known").isNull()).alias("unmatched"),
        )
        .withColumn("share", F.col("unmatched") / F.col("resolved"))
    )


def geography_fallback_profile(geo: DataFrame) -> DataFrame:
    """Rows per (county_source, precinct_source) pair of the report geography."""
    return geo.groupBy("county_source", "precinct_source").agg(F.count(F.lit(1)).alias("rows"))


def precinct_name_conflicts(precincts: DataFrame) -> DataFrame:
    """Precinct names reported under two or more counties."""
    named = precincts.filter(F.col("CountyName").isNotNull() & F.col("PrecinctName").isNotNull())
    return (
        named.groupBy("PrecinctName")
        .agg(F.array_sort(F.collect_set("CountyName")).alias("county_names"))
        .withColumn("counties", F.size("county_names").cast("bigint"))
        .filter(F.col("counties") >= 2)
        .select("PrecinctName", "counties", "county_names")
    )


# Reference SQL (DuckDB dialect).
PARTY_CODE_PROFILE_SQL = """
SELECT party_code, count(*) AS rows,
       count(*) FILTER (WHERE support_score IS NOT NULL AND NOT isnan(support_score)) AS scored,
       CASE WHEN party_code IN ('sd', 'ld') THEN 'Dem' WHEN party_code IN ('sr', 'lr') THEN 'Rep'
            WHEN party_code IN ('nd', 'U', 'I') THEN 'score' ELSE 'Unknown' END AS treatment
FROM voter_file GROUP BY party_code"""

SUPPORT_SCORE_HISTOGRAM_SQL = """
SELECT party_code,
       CASE WHEN support_score IS NULL OR isnan(support_score) THEN NULL
            ELSE CAST(least(floor(support_score / 10) * 10, 90) AS INTEGER) END AS bin_low,
       count(*) AS voters
FROM voter_file WHERE party_code IN ('nd', 'U', 'I')
GROUP BY 1, 2"""

LATE_RECORD_PROFILE_SQL = """
SELECT election, CAST(loaded_at::DATE - receipt_ts::DATE AS INTEGER) AS lag_days, count(*) AS records
FROM ballot_records WHERE receipt_ts IS NOT NULL GROUP BY 1, 2"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS rows FROM ballot_records"
    for c in BALLOT_RECORDS.fieldNames()
)

FUTURE_DATED_RECEIPTS_SQL = """
SELECT voter_id, election, status, receipt_ts, loaded_at
FROM ballot_records WHERE receipt_ts > loaded_at"""

ELECTION_CALENDAR_CHECK_SQL = """
WITH names AS (
    SELECT election FROM ballot_records WHERE election IS NOT NULL
    UNION SELECT election FROM election_calendar WHERE election IS NOT NULL
)
SELECT n.election,
       (SELECT count(*) FROM ballot_records b WHERE b.election = n.election) AS records,
       EXISTS (SELECT 1 FROM election_calendar c WHERE c.election = n.election) AS in_calendar,
       (SELECT min(c.election_day) FROM election_calendar c WHERE c.election = n.election) AS election_day
FROM names n"""

STATUS_VALUE_PROFILE_SQL = """
SELECT status, count(*) AS records,
       CASE WHEN status IS NULL THEN NULL WHEN status = 'Marked' THEN 1 WHEN status = 'Pre-Processed' THEN 2
            WHEN status = 'On Machine' THEN 3 WHEN status = 'Unmarked' THEN 4 ELSE 5 END AS status_rank,
       (status IS NULL OR status IN ('Deleted', 'Not Issued')) AS void,
       CASE WHEN status = 'On Machine' THEN 'InPerson'
            WHEN status IN ('Marked', 'Pre-Processed') THEN 'Mail' END AS channel
FROM ballot_records GROUP BY status"""

DUPLICATE_VOTER_KEYS_SQL = """
SELECT voter_id, count(*) AS rows, count(DISTINCT voter_file_id) AS file_ids,
       count(DISTINCT (voter_file_id, county, precinct, party_code,
                       CASE WHEN isnan(support_score) THEN 'NaN' ELSE CAST(support_score AS VARCHAR) END,
                       updated_at)) = 1 AS identical
FROM voter_file GROUP BY voter_id HAVING count(*) >= 2"""

DUPLICATE_LOCALITY_KEYS_SQL = """
SELECT locality, count(*) AS rows, count(DISTINCT county) AS counties
FROM locality_map GROUP BY locality HAVING count(*) >= 2"""

UNMAPPED_LOCALITIES_SQL = """
SELECT locality, count(*) AS records, count(DISTINCT voter_id) AS voters
FROM ballot_records b
WHERE locality IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM locality_map m WHERE m.locality = b.locality)
GROUP BY locality"""

UNMATCHED_BALLOTS_BY_LOCALITY_SQL = (
    "WITH"
    + ACTIVE_ELECTION_CTE
    + ","
    + LIVE_BALLOTS_CTE
    + ","
    + RESOLVED_CTE
    + """
SELECT locality, count(*) AS resolved,
       count(*) FILTER (WHERE voter_id IS NULL
                        OR NOT EXISTS (SELECT 1 FROM voter_file v WHERE v.voter_id = r.voter_id)) AS unmatched,
       (count(*) FILTER (WHERE voter_id IS NULL
                         OR NOT EXISTS (SELECT 1 FROM voter_file v WHERE v.voter_id = r.voter_id)))::DOUBLE
         / count(*) AS share
FROM resolved r GROUP BY locality"""
)

GEOGRAPHY_FALLBACK_PROFILE_SQL = (
    REPORT_CTES
    + """
SELECT county_source, precinct_source, count(*) AS rows FROM geo GROUP BY 1, 2"""
)

PRECINCT_NAME_CONFLICTS_SQL = (
    REPORT_CTES
    + PRECINCTS_CTE
    + """
SELECT PrecinctName, count(DISTINCT CountyName) AS counties,
       list_sort(list(DISTINCT CountyName)) AS county_names
FROM precincts WHERE CountyName IS NOT NULL AND PrecinctName IS NOT NULL
GROUP BY PrecinctName HAVING count(DISTINCT CountyName) >= 2"""
)
