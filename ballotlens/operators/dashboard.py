"""Table operators behind the dashboard: county selection, search, total rows.

They work on the small published report tables (counties and precincts), never
on voter-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlens.operators.summaries import PRECINCTS_CTE
from ballotlens.operators.resolve import REPORT_CTES
from ballotlens.schemas import SUMMARY_MEASURES

PARTY_MEASURES = [
    ("Dem", "DemVotedCount", "DemOutCount"),
    ("Rep", "RepVotedCount", "RepOutCount"),
    ("Unknown", "UnknownVotedCount", "UnknownOutCount"),
]


def party_progress(statewide: DataFrame, counties: DataFrame, county: str | None = None) -> DataFrame:
    """Returned and outstanding ballots per party, statewide or for one county.

    Three rows (Dem, Rep, Unknown); a county absent from the county table
    gives no rows.
    """
    source = statewide if county is None else counties.filter(F.col("CountyName") == F.lit(county))
    pairs = F.array(
        *[
            F.struct(F.lit(p).alias("party"), F.col(v).alias("returned"), F.col(o).alias("outstanding"))
            for p, v, o in PARTY_MEASURES
        ]
    )
    return source.select(F.inline(pairs))


def select_county(precincts: DataFrame, county: str | None) -> DataFrame:
    """Precinct rows of one county, matched exactly; None matches nothing."""
    return precincts.filter(F.col("CountyName") == F.lit(county).cast("string"))


def _contains_ci(column: str, text: str) -> F.Column:
    # Lower-case both sides and test a plain substring: no pattern characters.
    return F.lower(F.col(column)).contains(F.lower(F.lit(text)))


def search_counties(counties: DataFrame, text: str) -> DataFrame:
    """County rows whose name contains ``text``, ignoring case; '' keeps all."""
    if text == "":
        return counties
    return counties.filter(_contains_ci("CountyName", text))


def search_precincts(precincts: DataFrame, county: str | None, text: str) -> DataFrame:
    """One county's precinct rows whose name contains ``text``, ignoring case.

    Empty text keeps every row of the county, NULL precinct included;
    other text never matches a NULL precinct.
    """
    rows = select_county(precincts, county)
    if text == "":
        return rows
    return rows.filter(_contains_ci("PrecinctName", text))


def with_total_row(rows: DataFrame, county: str | None) -> DataFrame:
    """The rows shown with a pinned total row on top.

    The total row has ``is_total`` true, the county as CountyName, NULL
    precinct and the sums of the rows passed in (0 when there are none).
    Detail rows follow in precinct order.
    """
    total = rows.agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in SUMMARY_MEASURES])
    total = total.select(
        F.lit(True).alias("is_total"),
        F.lit(county).cast("string").alias("CountyName"),
        F.lit(None).cast("string").alias("PrecinctName"),
        *SUMMARY_MEASURES,
    )
    detail = rows.select(F.lit(False).alias("is_total"), "CountyName", "PrecinctName", *SUMMARY_MEASURES)
    return total.unionByName(detail).orderBy(
        F.col("is_total").desc(), F.col("PrecinctName").asc_nulls_first()
    )


def busiest_county(counties: DataFrame) -> str | None:
    """The county with the most returned ballots (ties: smallest name)."""
    row = counties.orderBy(F.col("VotedCount").desc(), F.col("CountyName").asc()).select("CountyName").first()
    return None if row is None else row["CountyName"]


# Reference SQL (DuckDB dialect) with the dashboard defaults: statewide party
# progress, the busiest county, 'city' as county search text and 'creek' as
# precinct search text.
_COUNTIES_CTE = (
    PRECINCTS_CTE
    + ",\ncounties AS (\n    SELECT CountyName, "
    + ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in SUMMARY_MEASURES)
    + "\n    FROM precincts WHERE CountyName IS NOT NULL GROUP BY CountyName\n),"
    + "\nbusiest AS (\n    SELECT CountyName FROM counties ORDER BY VotedCount DESC, CountyName ASC LIMIT 1\n)"
)
_MEASURES = ", ".join(SUMMARY_MEASURES)

PARTY_PROGRESS_SQL = (
    REPORT_CTES
    + PRECINCTS_CTE
    + """,
state AS (
    SELECT sum(DemVotedCount) AS dv, sum(RepVotedCount) AS rv, sum(UnknownVotedCount) AS uv,
           sum(DemOutCount) AS do_, sum(RepOutCount) AS ro, sum(UnknownOutCount) AS uo
    FROM precincts
)
SELECT 'Dem' AS party, CAST(coalesce(dv, 0) AS BIGINT) AS returned,
       CAST(coalesce(do_, 0) AS BIGINT) AS outstanding
FROM state
UNION ALL
SELECT 'Rep', CAST(coalesce(rv, 0) AS BIGINT), CAST(coalesce(ro, 0) AS BIGINT) FROM state
UNION ALL
SELECT 'Unknown', CAST(coalesce(uv, 0) AS BIGINT), CAST(coalesce(uo, 0) AS BIGINT) FROM state"""
)

SELECT_COUNTY_SQL = (
    REPORT_CTES
    + _COUNTIES_CTE
    + f"""
SELECT CountyName, PrecinctName, {_MEASURES}
FROM precincts WHERE CountyName = (SELECT CountyName FROM busiest)
ORDER BY CountyName ASC NULLS FIRST, PrecinctName ASC NULLS FIRST"""
)

SEARCH_COUNTIES_SQL = (
    REPORT_CTES
    + _COUNTIES_CTE
    + f"""
SELECT CountyName, {_MEASURES}
FROM counties WHERE contains(lower(CountyName), lower('city'))
ORDER BY CountyName"""
)

SEARCH_PRECINCTS_SQL = (
    REPORT_CTES
    + _COUNTIES_CTE
    + f"""
SELECT CountyName, PrecinctName, {_MEASURES}
FROM precincts
WHERE CountyName = (SELECT CountyName FROM busiest)
  AND contains(lower(PrecinctName), lower('creek'))
ORDER BY CountyName ASC NULLS FIRST, PrecinctName ASC NULLS FIRST"""
)

WITH_TOTAL_ROW_SQL = (
    REPORT_CTES
    + _COUNTIES_CTE
    + """,
shown AS (
    SELECT * FROM precincts WHERE CountyName = (SELECT CountyName FROM busiest)
)
SELECT true AS is_total, (SELECT CountyName FROM busiest) AS CountyName, NULL::VARCHAR AS PrecinctName, """
    + ", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}" for m in SUMMARY_MEASURES)
    + f"""
FROM shown
UNION ALL
SELECT false, CountyName, PrecinctName, {_MEASURES} FROM shown
ORDER BY is_total DESC, PrecinctName ASC NULLS FIRST"""
)
