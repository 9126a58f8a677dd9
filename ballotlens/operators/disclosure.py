"""Merge small precincts, so that no published row shows how single voters behave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.operators.resolve import REPORT_CTES
from ballotlens.operators.summaries import PRECINCTS_CTE
from ballotlens.schemas import SUMMARY_MEASURES

OTHER = "OTHER"
MIN_VOTERS = 10
SAFE_PRECINCT_COLUMNS = ["CountyName", "PrecinctName", "merged_rows", *SUMMARY_MEASURES]
SAFE_COUNTY_COLUMNS = ["CountyName", "merged_rows", *SUMMARY_MEASURES]


def mark_small(groups: DataFrame, size: str, name: str, mark: str, min_voters: int, within: tuple[str, ...] = ()) -> DataFrame:
    """Mark the groups to merge, so that no group smaller than ``min_voters`` is left.

    If any group is smaller, the smallest ones go together (ties by name, NULL first)
    until they hold ``min_voters`` and no small group is outside; all of them if they
    never do. ``within`` gives the columns whose values make separate lists. Groups are
    places of a report, so a list always fits one task.
    """
    everyone = Window.partitionBy(*within)
    smaller = everyone.orderBy(F.col(size), F.asc_nulls_first(name)).rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum(size).over(smaller), F.lit(0))
    needed = F.min(size).over(everyone) < min_voters
    return groups.withColumn(mark, needed & ((F.col(size) < min_voters) | (held < min_voters)))


def safe_precincts(precincts: DataFrame, min_voters: int = MIN_VOTERS) -> DataFrame:
    """The precinct summary with small counties and then small precincts merged into 'OTHER' rows.

    ``merged_rows`` counts the rows of the summary in each row. ``merged_county`` and
    ``merged`` tell merged rows from places that are really called 'OTHER'.
    """
    size = "TotalMatchedVoters"
    counties = precincts.groupBy("CountyName").agg(F.sum(size).alias("_size"))
    small = mark_small(counties, "_size", "CountyName", "merged_county", min_voters)
    small = small.select(F.col("CountyName").alias("_county"), "merged_county")
    rows = precincts.join(small, F.col("CountyName").eqNullSafe(F.col("_county")))
    marked = mark_small(rows, size, "PrecinctName", "_small", min_voters, ("merged_county", "CountyName"))
    merged = F.col("merged_county") | F.col("_small")
    return (
        marked.groupBy(
            F.when(F.col("merged_county"), OTHER).otherwise(F.col("CountyName")).alias("CountyName"),
            F.when(merged, OTHER).otherwise(F.col("PrecinctName")).alias("PrecinctName"),
            "merged_county",
            merged.alias("merged"),
        )
        .agg(F.count(F.lit(1)).alias("merged_rows"), *[F.sum(m).alias(m) for m in SUMMARY_MEASURES])
        .select(*SAFE_PRECINCT_COLUMNS, "merged_county", "merged")
    )


def safe_counties(safe: DataFrame) -> DataFrame:
    """County totals of ``safe_precincts`` rows."""
    totals = [F.sum(c).alias(c) for c in SAFE_COUNTY_COLUMNS[1:]]
    return safe.groupBy("CountyName", "merged_county").agg(*totals).select(*SAFE_COUNTY_COLUMNS)


# Reference SQL (DuckDB dialect).
_SUMS = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in SUMMARY_MEASURES)
SAFE_PRECINCTS_SQL = (
    REPORT_CTES
    + PRECINCTS_CTE
    + f""",
county_sizes AS (SELECT CountyName AS county, sum(TotalMatchedVoters) AS size FROM precincts GROUP BY 1),
county_runs AS (
    SELECT *, min(size) OVER () AS least,
           coalesce(sum(size) OVER (ORDER BY size, county NULLS FIRST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
    FROM county_sizes
),
placed AS (
    SELECT p.*, c.least < {MIN_VOTERS} AND (c.size < {MIN_VOTERS} OR c.held < {MIN_VOTERS}) AS far
    FROM precincts p JOIN county_runs c ON p.CountyName IS NOT DISTINCT FROM c.county
),
precinct_runs AS (
    SELECT *, min(TotalMatchedVoters) OVER (PARTITION BY far, CountyName) AS least,
           coalesce(sum(TotalMatchedVoters) OVER (
               PARTITION BY far, CountyName ORDER BY TotalMatchedVoters, PrecinctName NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
    FROM placed
),
marked AS (
    SELECT *, far OR (least < {MIN_VOTERS} AND (TotalMatchedVoters < {MIN_VOTERS} OR held < {MIN_VOTERS})) AS near
    FROM precinct_runs
)
SELECT CASE WHEN far THEN '{OTHER}' ELSE CountyName END AS CountyName,
       CASE WHEN near THEN '{OTHER}' ELSE PrecinctName END AS PrecinctName,
       count(*) AS merged_rows, {_SUMS}
FROM marked
GROUP BY CASE WHEN far THEN '{OTHER}' ELSE CountyName END, CASE WHEN near THEN '{OTHER}' ELSE PrecinctName END, far, near"""
)
