"""Return pace: this election's returns against a prior election's, day by day.

Days are counted from each election's own election day (negative before it),
so elections on different dates line up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions import is_outstanding
from ballotlens.operators.resolve import REPORT_CTES
from ballotlens.rules import DEFAULT_RULES, Rules


def return_pace(returned: DataFrame, current: str, prior: str | None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per day offset (and ``keys``): returns and running totals of the current and prior election.

    ``returned`` holds returned-ballot rows of both elections with columns
    election, ReturnDate and election_day. The running totals run over one
    row per day offset within each key, a table bounded by the calendar.
    """
    offset = F.date_diff("ReturnDate", "election_day")
    names = [current] + ([prior] if prior is not None else [])
    per_day = (
        returned.filter(F.col("election").isin(*names))
        .groupBy(*keys, offset.alias("days_from_election_day"))
        .agg(
            F.count_if(F.col("election") == F.lit(current)).alias("current_returned"),
            F.count_if(F.col("election") == F.lit(prior)).alias("prior_returned")
            if prior is not None
            else F.lit(0).cast("bigint").alias("prior_returned"),
        )
    )
    w = (
        Window.partitionBy(*keys)
        .orderBy("days_from_election_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.select(
        *keys,
        "days_from_election_day",
        "current_returned",
        F.sum("current_returned").over(w).alias("current_cumulative"),
        "prior_returned",
        F.sum("prior_returned").over(w).alias("prior_cumulative"),
    )


def precinct_outstanding_rate(geo: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per reporting county and precinct: resolved ballots, outstanding ones and their share."""
    out = is_outstanding("receipt_ts", "ongoing", rules)
    return (
        geo.groupBy("CountyName", "PrecinctName")
        .agg(F.count(F.lit(1)).alias("ballots"), F.count_if(out).alias("outstanding"))
        .withColumn("outstanding_rate", F.col("outstanding") / F.col("ballots"))
    )


# Reference SQL (DuckDB dialect).
PRECINCT_OUTSTANDING_RATE_SQL = (
    REPORT_CTES
    + """
SELECT CountyName, PrecinctName, count(*) AS ballots, count(*) FILTER (WHERE outstanding) AS outstanding,
       (count(*) FILTER (WHERE outstanding))::DOUBLE / count(*) AS outstanding_rate
FROM geo GROUP BY CountyName, PrecinctName"""
)

# Active election, the most recent other election in the calendar, and the
# winning record per (election, voter) of both.
_PACE_CTES = """
WITH activity AS (
    SELECT election, max(receipt_ts) AS latest_receipt FROM ballot_records
    WHERE election IS NOT NULL GROUP BY election
),
current_pick AS (
    SELECT election FROM activity ORDER BY latest_receipt DESC NULLS LAST, election ASC LIMIT 1
),
prior_pick AS (
    SELECT election FROM activity
    WHERE election <> (SELECT election FROM current_pick)
      AND election IN (SELECT election FROM election_calendar)
    ORDER BY latest_receipt DESC NULLS LAST, election ASC LIMIT 1
),
pair AS (
    SELECT (SELECT election FROM current_pick) AS cur, (SELECT election FROM prior_pick) AS pri
),
live AS (
    SELECT * FROM ballot_records
    WHERE election IN ((SELECT cur FROM pair), (SELECT pri FROM pair))
      AND status IS NOT NULL AND status NOT IN ('Deleted', 'Not Issued')
),
resolved AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY election, voter_id
            ORDER BY CASE status WHEN 'Marked' THEN 1 WHEN 'Pre-Processed' THEN 2
                                 WHEN 'On Machine' THEN 3 WHEN 'Unmarked' THEN 4 ELSE 5 END,
                     receipt_ts DESC NULLS LAST, ongoing DESC NULLS LAST, locality ASC NULLS LAST,
                     precinct ASC NULLS LAST, status ASC NULLS LAST
        ) AS pick FROM live
    ) t WHERE pick = 1
),
returned AS (
    SELECT r.*, c.election_day,
           CASE WHEN r.receipt_ts::DATE < c.early_start THEN c.early_start ELSE r.receipt_ts::DATE END AS ReturnDate
    FROM resolved r JOIN election_calendar c ON c.election = r.election
    WHERE r.receipt_ts IS NOT NULL AND r.status IN ('Marked', 'Pre-Processed', 'On Machine')
      AND r.receipt_ts::DATE < current_date
)"""

_PACE_COUNTS = """
           count(*) FILTER (WHERE election = (SELECT cur FROM pair)) AS current_returned,
           count(*) FILTER (WHERE election = (SELECT pri FROM pair)) AS prior_returned"""

RETURN_PACE_SQL = (
    _PACE_CTES
    + """,
per_day AS (
    SELECT CAST(x.ReturnDate - x.election_day AS INTEGER) AS days_from_election_day,"""
    + _PACE_COUNTS
    + """
    FROM returned x LEFT JOIN voter_file v ON v.voter_id = x.voter_id
    GROUP BY 1
)
SELECT days_from_election_day, current_returned,
       CAST(sum(current_returned) OVER (ORDER BY days_from_election_day) AS BIGINT) AS current_cumulative,
       prior_returned,
       CAST(sum(prior_returned) OVER (ORDER BY days_from_election_day) AS BIGINT) AS prior_cumulative
FROM per_day ORDER BY days_from_election_day"""
)

COUNTY_RETURN_PACE_SQL = (
    _PACE_CTES
    + """,
per_day AS (
    SELECT coalesce(v.county, m.county) AS CountyName,
           CAST(x.ReturnDate - x.election_day AS INTEGER) AS days_from_election_day,"""
    + _PACE_COUNTS
    + """
    FROM returned x
    LEFT JOIN voter_file v ON v.voter_id = x.voter_id
    LEFT JOIN locality_map m ON m.locality = x.locality
    GROUP BY 1, 2
)
SELECT CountyName, days_from_election_day, current_returned,
       CAST(sum(current_returned) OVER (PARTITION BY CountyName ORDER BY days_from_election_day) AS BIGINT)
         AS current_cumulative,
       prior_returned,
       CAST(sum(prior_returned) OVER (PARTITION BY CountyName ORDER BY days_from_election_day) AS BIGINT)
         AS prior_cumulative
FROM per_day ORDER BY CountyName ASC NULLS FIRST, days_from_election_day"""
)
