"""Match the precinct names on ballots to those of the voter file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All Unicode white space, no-break spaces included.
WHITE_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def plain_name(name: Column | str) -> Column:
    """A name for comparing: lower case, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), WHITE_SPACE, " "))


def _name_part(precinct: str) -> Column:
    """What follows the first hyphen, as in '214 - CEDAR HILL'; NULL without one."""
    hyphen = F.instr(precinct, "-")
    return F.when(hyphen > 0, F.substr(F.col(precinct), hyphen + 1))


def reconcile_precincts(ballots: DataFrame, voters: DataFrame, localities: DataFrame) -> DataFrame:
    """One row per locality and precinct as spelled on ballots, with the voter file's precinct.

    The locality gives the county, unless the crosswalk knows several or none. Within
    it, ``match`` tells how the precinct was found: 'same' (equal), 'spelling' (equal
    but for case and spaces), 'name' (equal to the part after the number), or 'none'.
    If several precincts fit, none is taken. Every step joins distinct names, never ballots.
    """
    spellings = (
        ballots.filter(F.col("precinct").isNotNull()).groupBy("locality", "precinct").agg(F.count(F.lit(1)).alias("records"))
    )
    counties = (
        localities.groupBy(plain_name("locality").alias("_locality"))
        .agg(F.count_distinct("county").alias("_n"), F.min("county").alias("county"))
        .filter("_n = 1")
        .drop("_n")
    )
    placed = spellings.join(counties, plain_name(F.col("locality")) == F.col("_locality"), "left")
    official = voters.select("county", "precinct").dropna().distinct()
    steps = [("same", F.col("precinct"), F.col("precinct")), ("spelling", plain_name("precinct"), plain_name("precinct"))]
    steps.append(("name", plain_name(_name_part("precinct")), plain_name("precinct")))

    def look_up(rows: DataFrame, step: tuple[str, Column, Column]) -> DataFrame:
        name, theirs, ours = step
        known = (
            official.groupBy(F.col("county").alias("_county"), theirs.alias("_key"))
            .agg(F.count(F.lit(1)).alias("_n"), F.min("precinct").alias(f"_{name}"))
            .filter("_n = 1")
        )
        joined = rows.join(known, (F.col("county") == F.col("_county")) & (ours == F.col("_key")), "left")
        return joined.drop("_county", "_key", "_n")

    found = reduce(look_up, steps, placed)
    match = F.coalesce(*[F.when(F.col(f"_{name}").isNotNull(), name) for name, _, _ in steps], F.lit("none"))
    return found.select(
        "locality",
        "precinct",
        "county",
        F.coalesce(*[f"_{name}" for name, _, _ in steps]).alias("official_precinct"),
        match.alias("match"),
        "records",
    )


# Reference SQL (DuckDB dialect).
def _plain(name: str) -> str:
    return f"trim(regexp_replace(lower({name}), '{WHITE_SPACE}', ' ', 'g'))"


RECONCILE_PRECINCTS_SQL = f"""
WITH pairs AS (
    SELECT locality, precinct, count(*) AS records FROM ballot_records WHERE precinct IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT *, (SELECT CASE WHEN count(DISTINCT county) = 1 THEN min(county) END FROM locality_map m
               WHERE {_plain('m.locality')} = {_plain('p.locality')}) AS county
    FROM pairs p
),
candidates AS (SELECT DISTINCT county, precinct AS official FROM voter_file WHERE precinct IS NOT NULL AND county IS NOT NULL),
compared AS (
    SELECT p.locality, p.precinct, p.county, p.records, c.official,
           c.official = p.precinct AS same,
           {_plain('c.official')} = {_plain('p.precinct')} AS spelling,
           strpos(c.official, '-') > 0
               AND {_plain("substr(c.official, strpos(c.official, '-') + 1)")} = {_plain('p.precinct')} AS name
    FROM placed p LEFT JOIN candidates c ON p.county = c.county
),
counted AS (
    SELECT locality, precinct, county, records,
           count(*) FILTER (WHERE same) AS n_same, count(*) FILTER (WHERE spelling) AS n_spelling,
           count(*) FILTER (WHERE name) AS n_name, min(official) FILTER (WHERE spelling) AS by_spelling,
           min(official) FILTER (WHERE name) AS by_name
    FROM compared GROUP BY ALL
)
SELECT locality, precinct, county,
       CASE WHEN n_same > 0 THEN precinct WHEN n_spelling = 1 THEN by_spelling WHEN n_name = 1 THEN by_name END
           AS official_precinct,
       CASE WHEN n_same > 0 THEN 'same' WHEN n_spelling = 1 THEN 'spelling' WHEN n_name = 1 THEN 'name' ELSE 'none' END
           AS match,
       records
FROM counted"""
