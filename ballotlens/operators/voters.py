"""One row per voter from a voter file that repeats some."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions import score_or_null
from ballotlens.schemas import VOTER_FILE


def current_voter_file(voters: DataFrame) -> DataFrame:
    """The newest row of each voter id, whole and unchanged but for NaN scores, which become NULL.

    Ties on the update time go to the greatest voter-file id, then the greatest
    score, then the smallest county, precinct and party code; NULLs rank last. The
    limit to one row also applies before the shuffle, so a frequent id costs one row per task.
    """
    newest = Window.partitionBy("voter_id").orderBy(
        F.desc_nulls_last("updated_at"),
        F.desc_nulls_last("voter_file_id"),
        F.desc_nulls_last("support_score"),
        F.asc_nulls_last("county"),
        F.asc_nulls_last("precinct"),
        F.asc_nulls_last("party_code"),
    )
    rows = voters.withColumn("support_score", score_or_null("support_score"))
    return rows.withColumn("_pick", F.row_number().over(newest)).filter("_pick = 1").select(*VOTER_FILE.fieldNames())


# Reference SQL (DuckDB dialect).
CURRENT_VOTER_FILE_SQL = """
WITH voters AS (
    SELECT * REPLACE (CASE WHEN isnan(support_score) THEN NULL ELSE support_score END AS support_score)
    FROM voter_file
)
SELECT voter_id, voter_file_id, county, precinct, party_code, support_score, updated_at
FROM voters
QUALIFY row_number() OVER (
    PARTITION BY voter_id
    ORDER BY updated_at DESC NULLS LAST, voter_file_id DESC NULLS LAST, support_score DESC NULLS LAST,
             county ASC NULLS LAST, precinct ASC NULLS LAST, party_code ASC NULLS LAST) = 1"""
