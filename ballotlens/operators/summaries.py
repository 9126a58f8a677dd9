"""Precinct, county and statewide ballot summaries.

The precinct table is the one aggregation over ballots; county and statewide
totals are sums over its (small) rows, so the voter-level data is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotlens.functions import channel, is_outstanding, is_returned
from ballotlens.operators.resolve import REPORT_CTES
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.schemas import SUMMARY_MEASURES

PARTIES = ("Dem", "Rep", "Unknown")


def counter(weight: str | None):
    """Counts rows that meet a condition; with ``weight`` each row stands for that many."""
    if weight is None:
        return F.count_if
    return lambda condition: F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))


def _measure_aggs(weight: str | None = None) -> list[Column]:
    n = counter(weight)
    voted = F.col("_returned")
    out = F.col("_outstanding")
    ch = F.col("_channel")
    p = F.col("party")
    return [
        n(F.col("_matched")).alias("TotalMatchedVoters"),
        n(voted & (p == "Dem")).alias("DemVotedCount"),
        n(voted & (p == "Rep")).alias("RepVotedCount"),
        n(voted & (p == "Unknown")).alias("UnknownVotedCount"),
        n(ch == "InPerson").alias("InPersonCount"),
        n(ch == "Mail").alias("MailCount"),
        n((ch == "InPerson") & (p == "Dem")).alias("InPersonDem"),
        n((ch == "InPerson") & (p == "Rep")).alias("InPersonRep"),
        n((ch == "Mail") & (p == "Dem")).alias("MailDem"),
        n((ch == "Mail") & (p == "Rep")).alias("MailRep"),
        n(out & (p == "Dem")).alias("DemOutCount"),
        n(out & (p == "Rep")).alias("RepOutCount"),
        n(out & (p == "Unknown")).alias("UnknownOutCount"),
    ]


def with_totals(df: DataFrame) -> DataFrame:
    """Add VotedCount and OutCount, each the sum of its three party counts."""
    return df.withColumns(
        {
            "VotedCount": F.col("DemVotedCount") + F.col("RepVotedCount") + F.col("UnknownVotedCount"),
            "OutCount": F.col("DemOutCount") + F.col("RepOutCount") + F.col("UnknownOutCount"),
        }
    )


def precinct_summary(
    geo: DataFrame,
    rules: Rules = DEFAULT_RULES,
    keys: tuple[str, ...] = ("CountyName", "PrecinctName"),
    row_count: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """The fifteen measures per reporting county and precinct (NULL is a group).

    ``row_count`` names an extra column counting the group's rows. With
    ``weight``, the rows are ``ballot_counts`` and stand for that many ballots.

    Channel counts need no receipt, voted counts do, so channels need not add
    up to VotedCount; a ballot can be neither voted nor outstanding. One hash
    aggregation with a map-side partial step: the shuffle carries one row per
    group per task, whatever the skew of counties.
    """
    rows = geo.select(
        *keys,
        "party",
        *([weight] if weight else []),
        (F.col("matched") if weight else F.col("voter_file_id").isNotNull()).alias("_matched"),
        channel("status", rules).alias("_channel"),
        is_returned("receipt_ts", "status", rules).alias("_returned"),
        is_outstanding("receipt_ts", "ongoing", rules).alias("_outstanding"),
    )
    extra = [F.count(F.lit(1)).alias(row_count)] if row_count else []
    agg = rows.groupBy(*keys).agg(*_measure_aggs(weight), *extra)
    return with_totals(agg).select(*keys, *SUMMARY_MEASURES, *([row_count] if row_count else []))


def ballot_counts(attached: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Number of ``ballots`` per place, receipt day, status, party and voter-file match.

    Everything the published reports need, without any voter: its size follows
    geography and days. Statuses and flags that no report tells apart are merged.
    """
    return attached.groupBy(
        "county",
        "voter_precinct",
        "locality",
        "precinct",
        "party",
        F.col("voter_file_id").isNotNull().alias("matched"),
        F.when(F.col("status").isin(*rules.returned_statuses), F.col("status")).alias("status"),
        F.col("receipt_ts").cast("date").cast("timestamp_ntz").alias("receipt_ts"),
        F.when(F.col("ongoing") == rules.ongoing_true, F.col("ongoing")).alias("ongoing"),
    ).agg(F.count(F.lit(1)).alias("ballots"))


def sort_geography(df: DataFrame) -> DataFrame:
    """Order by county then precinct (when present), NULLs first."""
    order = [F.col("CountyName").asc_nulls_first()]
    if "PrecinctName" in df.columns:
        order.append(F.col("PrecinctName").asc_nulls_first())
    return df.orderBy(*order)


def county_summary(precincts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sums of the fifteen measures per non-NULL county.

    Precinct rows without a county are left out here but stay in the
    statewide totals, so never derive one from the other.
    """
    return (
        precincts.filter(F.col("CountyName").isNotNull())
        .groupBy(*keys, "CountyName")
        .agg(*[F.sum(m).alias(m) for m in SUMMARY_MEASURES])
        .select(*keys, "CountyName", *SUMMARY_MEASURES)
    )


def statewide_summary(precincts: DataFrame) -> DataFrame:
    """One row: the fifteen measures over every precinct row, plus coverage.

    NULL-county rows count. Sums over no rows are 0, never NULL.
    CountyCount is the exact number of distinct non-NULL counties and
    PrecinctCount the number of precinct rows.
    """
    return precincts.agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in SUMMARY_MEASURES],
        F.count_distinct("CountyName").alias("CountyCount"),
        F.count(F.lit(1)).alias("PrecinctCount"),
    )


def coverage_counts(precincts: DataFrame) -> DataFrame:
    """Distinct non-NULL counties and number of precinct rows (one row)."""
    return precincts.agg(
        F.count_distinct("CountyName").alias("CountyCount"),
        F.count(F.lit(1)).alias("PrecinctCount"),
    )


_MEASURES_SQL = """
    count(voter_file_id) AS TotalMatchedVoters,
    count(*) FILTER (WHERE returned AND party = 'Dem') AS DemVotedCount,
    count(*) FILTER (WHERE returned AND party = 'Rep') AS RepVotedCount,
    count(*) FILTER (WHERE returned AND party = 'Unknown') AS UnknownVotedCount,
    count(*) FILTER (WHERE channel = 'InPerson') AS InPersonCount,
    count(*) FILTER (WHERE channel = 'Mail') AS MailCount,
    count(*) FILTER (WHERE channel = 'InPerson' AND party = 'Dem') AS InPersonDem,
    count(*) FILTER (WHERE channel = 'InPerson' AND party = 'Rep') AS InPersonRep,
    count(*) FILTER (WHERE channel = 'Mail' AND party = 'Dem') AS MailDem,
    count(*) FILTER (WHERE channel = 'Mail' AND party = 'Rep') AS MailRep,
    count(*) FILTER (WHERE outstanding AND party = 'Dem') AS DemOutCount,
    count(*) FILTER (WHERE outstanding AND party = 'Rep') AS RepOutCount,
    count(*) FILTER (WHERE outstanding AND party = 'Unknown') AS UnknownOutCount,
    count(*) FILTER (WHERE returned) AS VotedCount,
    count(*) FILTER (WHERE outstanding) AS OutCount"""

_MEASURE_LIST = ", ".join(SUMMARY_MEASURES)
_SUM_LIST = ", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}" for m in SUMMARY_MEASURES)

# Reference SQL (DuckDB dialect) over the input tables.
PRECINCTS_CTE = (
    ",\nprecincts AS (\n    SELECT CountyName, PrecinctName,"
    + _MEASURES_SQL
    + "\n    FROM geo GROUP BY CountyName, PrecinctName\n)"
)

PRECINCT_SUMMARY_SQL = (
    REPORT_CTES
    + PRECINCTS_CTE
    + f"""
SELECT CountyName, PrecinctName, {_MEASURE_LIST}
FROM precincts
ORDER BY CountyName ASC NULLS FIRST, PrecinctName ASC NULLS FIRST"""
)

COUNTY_SUMMARY_SQL = (
    REPORT_CTES
    + PRECINCTS_CTE
    + f"""
SELECT CountyName, {_SUM_LIST}
FROM precincts WHERE CountyName IS NOT NULL
GROUP BY CountyName ORDER BY CountyName"""
)

STATEWIDE_SUMMARY_SQL = (
    REPORT_CTES
    + PRECINCTS_CTE
    + f"""
SELECT {_SUM_LIST}, count(DISTINCT CountyName) AS CountyCount, count(*) AS PrecinctCount
FROM precincts"""
)

COVERAGE_COUNTS_SQL = (
    REPORT_CTES
    + PRECINCTS_CTE
    + """
SELECT count(DISTINCT CountyName) AS CountyCount, count(*) AS PrecinctCount FROM precincts"""
)
