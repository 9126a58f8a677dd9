"""Reports over every election at once, and reports as of past load times.

All elections are handled in one plan by adding ``election`` to every key
(dedupe, aggregation, running totals), rather than by looping over elections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions import is_outstanding, is_returned, is_void
from ballotlens.operators import daily as daily_ops
from ballotlens.operators import summaries
from ballotlens.operators.daily import DateLike
from ballotlens.operators.election import live_ballots
from ballotlens.operators.resolve import (
    attach_voters,
    dedupe_ballots,
    join_voter_rows,
    winner_order,
    with_geography,
)
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.schemas import STATEWIDE_COLUMNS, SUMMARY_MEASURES
from ballotlens.session import bounded_broadcast, ntz_literal
from ballotlens.sources.tables import Tables


def all_live_ballots(ballots: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Non-void records of every named election."""
    return ballots.filter(F.col("election").isNotNull() & ~is_void("status", rules))


def attached_all_elections(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One winner per (election, voter), with voter rows attached.

    A voter's records in different elections never compete. The voter id
    stays the join key, so the attach reuses the dedupe's shuffle only when
    partitioned by voter; the extra election key is small.
    """
    resolved = dedupe_ballots(all_live_ballots(tables.ballots, rules), rules, keys=("election", "voter_id"))
    ballots = resolved.select("election", "voter_id", "status", "receipt_ts", "ongoing", "locality", "precinct")
    return join_voter_rows(ballots, tables.voters, rules)


def precinct_summary_all_elections(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Precinct summaries keyed by (election, CountyName, PrecinctName)."""
    geo = with_geography(attached_all_elections(tables, rules), tables.localities)
    return summaries.precinct_summary(geo, rules, keys=("election", "CountyName", "PrecinctName"))


def election_history_summary(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Statewide totals per named election, all-void elections as zero rows."""
    precincts = precinct_summary_all_elections(tables, rules)
    per_election = precincts.groupBy("election").agg(
        *[F.sum(m).alias(m) for m in SUMMARY_MEASURES],
        F.count_distinct("CountyName").alias("CountyCount"),
        F.count(F.lit(1)).alias("PrecinctCount"),
    )
    names = tables.ballots.filter(F.col("election").isNotNull()).select("election").distinct()
    out = names.join(per_election, "election", "left")
    return out.select(
        "election",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in STATEWIDE_COLUMNS],
    )


def daily_returns_all_elections(
    tables: Tables, as_of: DateLike = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Daily series per election, each floored at its own early-voting start.

    The calendar (a few rows, size-checked) is broadcast to give each row its
    floor; elections without a calendar row get no floor. Running totals
    restart for each election.
    """
    attached = attached_all_elections(tables, rules)
    floors = bounded_broadcast(
        tables.calendar.select("election", F.col("early_start").alias("_floor")).filter(F.col("election").isNotNull())
    )
    rows = attached.join(floors, "election", "left")
    returned = daily_ops.returned_ballots(rows, as_of, F.col("_floor"), rules, keep=("election",))
    return daily_ops.daily_returns(returned, keys=("election",))


def loaded_by(ballots: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Ballot records loaded at or before ``cutoff``."""
    return ballots.filter(F.col("loaded_at") <= ntz_literal(cutoff))


def daily_revision_report(
    tables: Tables,
    election: str,
    cutoff_a: dt.datetime,
    cutoff_b: dt.datetime,
    as_of: DateLike = None,
    floor_date: DateLike = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Days whose TotalReturned differs between two load cut-offs."""

    def series(cutoff):
        live = live_ballots(loaded_by(tables.ballots, cutoff), election, rules)
        attached = attach_voters(dedupe_ballots(live, rules), tables.voters, rules)
        returned = daily_ops.returned_ballots(attached, as_of, floor_date, rules)
        return returned.groupBy("ReturnDate").agg(F.count(F.lit(1)).alias("n"))

    before = series(cutoff_a).withColumnRenamed("n", "before")
    after = series(cutoff_b).withColumnRenamed("n", "after")
    joined = before.join(after, "ReturnDate", "full").select(
        "ReturnDate",
        F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
    )
    return joined.withColumn("diff", F.col("after") - F.col("before")).filter(F.col("diff") != 0)


def winner_changes(live: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each voter, the load dates on which the winning record changed.

    Each row is a record that became its voter's winner on ``load_date`` and
    stayed so until ``valid_to`` (exclusive; NULL when still winning). First
    one winner per voter and load date is picked (a partial group limit thins
    hot voters before the shuffle), so the per-voter windows see at most one
    row per load day.
    """
    dated = live.withColumn("load_date", F.col("loaded_at").cast("date"))
    keep = ["voter_id", "status", "receipt_ts", "ongoing", "locality", "precinct", "loaded_at", "load_date"]
    day_winners = dedupe_ballots(dated, rules, keys=("voter_id", "load_date"), keep=keep)
    by_pref = Window.partitionBy("voter_id").orderBy(*winner_order())
    by_day = Window.partitionBy("voter_id").orderBy("load_date")
    ranked = day_winners.withColumn("_pref", F.row_number().over(by_pref)).withColumn(
        "_best_before", F.min("_pref").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    )
    changes = ranked.filter(F.col("_best_before").isNull() | (F.col("_pref") < F.col("_best_before")))
    return changes.withColumn("valid_to", F.lead("load_date").over(by_day)).drop("_pref", "_best_before")


def day_events(flags: DataFrame, measures: list[str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Per day (and ``keys``), the summed +1/-1 changes of ``measures``.

    Each row holds a winner's ``load_date`` (it starts counting) and
    ``valid_to`` (it stops, NULL while still winning); both events come out
    of one pass over the rows.
    """
    events = F.array(
        F.struct(F.col("load_date").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("valid_to").alias("day"), F.lit(-1).alias("sign")),
    )
    exploded = flags.select(*keys, F.explode(events).alias("_e"), *measures).filter(F.col("_e.day").isNotNull())
    return exploded.groupBy(*keys, F.col("_e.day").alias("day")).agg(
        *[F.sum(F.col(m) * F.col("_e.sign")).alias(m) for m in measures]
    )


def snapshot_as_loaded(tables: Tables, election: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Statewide headline numbers as each load date's refresh would have shown.

    Instead of re-running the report once per day, each winner contributes
    +1 on the day it starts winning and -1 on the day it is replaced; a
    running sum over the load dates gives every day's numbers in one plan.
    """
    records = tables.ballots.filter(F.col("election") == F.lit(election))
    changes = winner_changes(live_ballots(records, election, rules), rules)
    attached = join_voter_rows(
        changes.select("voter_id", "status", "receipt_ts", "ongoing", "locality", "precinct", "load_date", "valid_to"),
        tables.voters,
        rules,
    )
    geo = with_geography(attached, tables.localities)
    flags = geo.select(
        "load_date",
        "valid_to",
        F.col("voter_file_id").isNotNull().cast("bigint").alias("m"),
        is_returned("receipt_ts", "status", rules).cast("bigint").alias("v"),
        is_outstanding("receipt_ts", "ongoing", rules).cast("bigint").alias("o"),
    )
    deltas = day_events(flags, ["m", "v", "o"])
    days = records.select(F.col("loaded_at").cast("date").alias("day")).distinct()
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(deltas, "day", "left").na.fill(0, ["m", "v", "o"])
    return filled.select(
        F.col("day").alias("load_date"),
        F.sum("m").over(w).cast("bigint").alias("TotalMatchedVoters"),
        F.sum("v").over(w).cast("bigint").alias("VotedCount"),
        F.sum("o").over(w).cast("bigint").alias("OutCount"),
    )


def ballot_status_funnel(tables: Tables, election: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per load date: voters whose winning record, as loaded by then, is returned, outstanding or neither.

    Counts voters (NULL voter ids as one group), not voter-file rows. Like
    ``snapshot_as_loaded``, each winner adds 1 to its state on the day it
    starts winning and takes it away on the day it is replaced, and a
    running sum over the load dates gives every day.
    """
    records = tables.ballots.filter(F.col("election") == F.lit(election))
    changes = winner_changes(live_ballots(records, election, rules), rules)
    returned = is_returned("receipt_ts", "status", rules)
    outstanding = is_outstanding("receipt_ts", "ongoing", rules)
    flags = changes.select(
        "load_date",
        "valid_to",
        returned.cast("bigint").alias("r"),
        (outstanding & ~returned).cast("bigint").alias("o"),
        (~returned & ~outstanding).cast("bigint").alias("n"),
    )
    deltas = day_events(flags, ["r", "o", "n"])
    days = records.select(F.col("loaded_at").cast("date").alias("day")).distinct()
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(deltas, "day", "left").na.fill(0, ["r", "o", "n"])
    return filled.select(
        F.col("day").alias("load_date"),
        F.sum("r").over(w).cast("bigint").alias("returned"),
        F.sum("o").over(w).cast("bigint").alias("outstanding"),
        F.sum("n").over(w).cast("bigint").alias("neither"),
    )


def county_status_funnel(tables: Tables, election: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per reporting county, the load dates on which its returned, outstanding or neither counts change.

    Counts are report rows (voter-file and crosswalk repeats multiply, as in
    the summaries) whose winning record, as loaded by then, is in each
    state. Only dates where a county's numbers differ from its previous
    ones are listed; between them the numbers carry forward. Every window
    runs per county over its change days.
    """
    records = tables.ballots.filter(F.col("election") == F.lit(election))
    changes = winner_changes(live_ballots(records, election, rules), rules)
    attached = join_voter_rows(
        changes.select("voter_id", "status", "receipt_ts", "ongoing", "locality", "precinct", "load_date", "valid_to"),
        tables.voters,
        rules,
    )
    geo = with_geography(attached, tables.localities)
    returned = is_returned("receipt_ts", "status", rules)
    outstanding = is_outstanding("receipt_ts", "ongoing", rules)
    flags = geo.select(
        "CountyName",
        "load_date",
        "valid_to",
        returned.cast("bigint").alias("r"),
        outstanding.cast("bigint").alias("o"),
        (~returned & ~outstanding).cast("bigint").alias("n"),
    )
    deltas = day_events(flags, ["r", "o", "n"], keys=("CountyName",))
    by_day = Window.partitionBy("CountyName").orderBy("day")
    running = deltas.select(
        "CountyName",
        "day",
        *[F.sum(m).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(m) for m in "ron"],
    )
    prev = [F.coalesce(F.lag(m).over(by_day), F.lit(0)) for m in "ron"]
    changed = (F.col("r") != prev[0]) | (F.col("o") != prev[1]) | (F.col("n") != prev[2])
    return running.withColumn("_changed", changed).filter("_changed").select(
        "CountyName",
        F.col("day").alias("load_date"),
        F.col("r").cast("bigint").alias("returned"),
        F.col("o").cast("bigint").alias("outstanding"),
        F.col("n").cast("bigint").alias("neither"),
    )


# Reference SQL (DuckDB dialect). The all-elections chain partitions the dedupe
# by election and voter.
_ALL_ELECTIONS_CTES = """
WITH live_all AS (
    SELECT * FROM ballot_records
    WHERE election IS NOT NULL AND status IS NOT NULL AND status NOT IN ('Deleted', 'Not Issued')
),
resolved_all AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY election, voter_id
            ORDER BY CASE status WHEN 'Marked' THEN 1 WHEN 'Pre-Processed' THEN 2
                                 WHEN 'On Machine' THEN 3 WHEN 'Unmarked' THEN 4 ELSE 5 END,
                     receipt_ts DESC NULLS LAST, ongoing DESC NULLS LAST, locality ASC NULLS LAST,
                     precinct ASC NULLS LAST, status ASC NULLS LAST
        ) AS pick FROM live_all
    ) t WHERE pick = 1
),
voters AS (
    SELECT voter_id, voter_file_id, county, precinct AS voter_precinct, party_code,
           CASE WHEN isnan(support_score) THEN NULL ELSE support_score END AS support_score
    FROM voter_file
),
attached_all AS (
    SELECT r.election, r.voter_id, r.status, r.receipt_ts, r.ongoing, r.locality, r.precinct,
           v.voter_file_id, v.county, v.voter_precinct,
           CASE WHEN v.party_code IN ('sd', 'ld') THEN 'Dem'
                WHEN v.party_code IN ('sr', 'lr') THEN 'Rep'
                WHEN v.party_code IN ('nd', 'U', 'I') AND v.support_score >= 50 THEN 'Dem'
                WHEN v.party_code IN ('nd', 'U', 'I') AND v.support_score < 50 THEN 'Rep'
                ELSE 'Unknown' END AS party
    FROM resolved_all r LEFT JOIN voters v ON r.voter_id = v.voter_id
),
geo AS (
    SELECT a.*, coalesce(a.county, m.county) AS CountyName,
           coalesce(a.voter_precinct, a.precinct) AS PrecinctName,
           CASE WHEN a.status = 'On Machine' THEN 'InPerson'
                WHEN a.status IN ('Marked', 'Pre-Processed') THEN 'Mail' END AS channel,
           (a.receipt_ts IS NOT NULL AND a.status IN ('Marked', 'Pre-Processed', 'On Machine')) AS returned,
           (a.receipt_ts IS NULL AND a.ongoing IS NOT DISTINCT FROM 'True') AS outstanding
    FROM attached_all a LEFT JOIN locality_map m ON a.locality = m.locality
),
precincts AS (
    SELECT election, CountyName, PrecinctName,""" + summaries._MEASURES_SQL + """
    FROM geo GROUP BY election, CountyName, PrecinctName
)"""

PRECINCT_SUMMARY_ALL_ELECTIONS_SQL = (
    _ALL_ELECTIONS_CTES
    + "\nSELECT election, CountyName, PrecinctName, "
    + ", ".join(SUMMARY_MEASURES)
    + " FROM precincts"
)

ELECTION_HISTORY_SUMMARY_SQL = (
    _ALL_ELECTIONS_CTES
    + """,
per_election AS (
    SELECT election, """
    + ", ".join(f"sum({m}) AS {m}" for m in SUMMARY_MEASURES)
    + """, count(DISTINCT CountyName) AS CountyCount, count(*) AS PrecinctCount
    FROM precincts GROUP BY election
)
SELECT n.election, """
    + ", ".join(f"CAST(coalesce(p.{m}, 0) AS BIGINT) AS {m}" for m in STATEWIDE_COLUMNS)
    + """
FROM (SELECT DISTINCT election FROM ballot_records WHERE election IS NOT NULL) n
LEFT JOIN per_election p ON p.election = n.election"""
)

DAILY_RETURNS_ALL_ELECTIONS_SQL = (
    _ALL_ELECTIONS_CTES
    + """,
returned_list AS (
    SELECT a.election,
           CASE WHEN c.early_start IS NOT NULL AND a.receipt_ts::DATE < c.early_start THEN c.early_start
                ELSE a.receipt_ts::DATE END AS ReturnDate,
           CASE WHEN a.status = 'On Machine' THEN 'InPerson' ELSE 'Mail' END AS channel,
           a.party
    FROM attached_all a LEFT JOIN election_calendar c ON c.election = a.election
    WHERE a.receipt_ts IS NOT NULL AND a.status IN ('Marked', 'Pre-Processed', 'On Machine')
      AND a.receipt_ts::DATE < current_date
),
daily AS (
    SELECT election, ReturnDate,"""
    + daily_ops._DAILY_COUNTS_SQL
    + """
    FROM returned_list GROUP BY election, ReturnDate
)
SELECT election, ReturnDate, dayname(ReturnDate) AS DayOfWeek,
       TotalReturned, InPersonTotal, InPersonDem, InPersonRep, InPersonUnknown,
       MailTotal, MailDem, MailRep, MailUnknown,
"""
    + daily_ops._CUM_SQL.replace("OVER (ORDER BY", "OVER (PARTITION BY election ORDER BY")
    + "\nFROM daily ORDER BY election, ReturnDate"
)

# Brute force: every load date re-runs the dedupe over the records loaded by then.
SNAPSHOT_AS_LOADED_SQL = """
WITH activity AS (
    SELECT election, max(receipt_ts) AS latest_receipt FROM ballot_records
    WHERE election IS NOT NULL GROUP BY election
),
active AS (
    SELECT election FROM activity ORDER BY latest_receipt DESC NULLS LAST, election ASC LIMIT 1
),
recs AS (SELECT * FROM ballot_records WHERE election = (SELECT election FROM active)),
days AS (SELECT DISTINCT loaded_at::DATE AS load_date FROM recs),
live AS (
    SELECT d.load_date, r.* FROM days d JOIN recs r ON r.loaded_at::DATE <= d.load_date
    WHERE r.status IS NOT NULL AND r.status NOT IN ('Deleted', 'Not Issued')
),
resolved AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY load_date, voter_id
            ORDER BY CASE status WHEN 'Marked' THEN 1 WHEN 'Pre-Processed' THEN 2
                                 WHEN 'On Machine' THEN 3 WHEN 'Unmarked' THEN 4 ELSE 5 END,
                     receipt_ts DESC NULLS LAST, ongoing DESC NULLS LAST, locality ASC NULLS LAST,
                     precinct ASC NULLS LAST, status ASC NULLS LAST
        ) AS pick FROM live
    ) t WHERE pick = 1
),
rows_ AS (
    SELECT r.load_date, v.voter_file_id, r.status, r.receipt_ts, r.ongoing
    FROM resolved r
    LEFT JOIN voter_file v ON v.voter_id = r.voter_id
    LEFT JOIN locality_map m ON m.locality = r.locality
)
SELECT d.load_date,
       CAST(count(x.voter_file_id) AS BIGINT) AS TotalMatchedVoters,
       count(x.load_date) FILTER (WHERE x.receipt_ts IS NOT NULL
                                  AND x.status IN ('Marked', 'Pre-Processed', 'On Machine')) AS VotedCount,
       count(x.load_date) FILTER (WHERE x.receipt_ts IS NULL AND x.ongoing IS NOT DISTINCT FROM 'True') AS OutCount
FROM days d LEFT JOIN rows_ x ON x.load_date = d.load_date
GROUP BY d.load_date ORDER BY d.load_date"""

# Default cut-offs: the latest load time and one week before it.
DAILY_REVISION_REPORT_SQL = """
WITH activity AS (
    SELECT election, max(receipt_ts) AS latest_receipt FROM ballot_records
    WHERE election IS NOT NULL GROUP BY election
),
active AS (
    SELECT election FROM activity ORDER BY latest_receipt DESC NULLS LAST, election ASC LIMIT 1
),
cutoffs AS (
    SELECT 'a' AS side, max(loaded_at) - INTERVAL 7 DAY AS cutoff FROM ballot_records
    UNION ALL SELECT 'b', max(loaded_at) FROM ballot_records
),
live AS (
    SELECT c.side, r.* FROM cutoffs c JOIN ballot_records r ON r.loaded_at <= c.cutoff
    WHERE r.election = (SELECT election FROM active)
      AND r.status IS NOT NULL AND r.status NOT IN ('Deleted', 'Not Issued')
),
resolved AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY side, voter_id
            ORDER BY CASE status WHEN 'Marked' THEN 1 WHEN 'Pre-Processed' THEN 2
                                 WHEN 'On Machine' THEN 3 WHEN 'Unmarked' THEN 4 ELSE 5 END,
                     receipt_ts DESC NULLS LAST, ongoing DESC NULLS LAST, locality ASC NULLS LAST,
                     precinct ASC NULLS LAST, status ASC NULLS LAST
        ) AS pick FROM live
    ) t WHERE pick = 1
),
returned_list AS (
    SELECT r.side,
           CASE WHEN r.receipt_ts::DATE < (SELECT early_start FROM election_calendar
                                           WHERE election = (SELECT election FROM active))
                THEN (SELECT early_start FROM election_calendar WHERE election = (SELECT election FROM active))
                ELSE r.receipt_ts::DATE END AS ReturnDate
    FROM resolved r LEFT JOIN voter_file v ON v.voter_id = r.voter_id
    WHERE r.receipt_ts IS NOT NULL AND r.status IN ('Marked', 'Pre-Processed', 'On Machine')
      AND r.receipt_ts::DATE < current_date
),
counts AS (
    SELECT ReturnDate,
           count(*) FILTER (WHERE side = 'a') AS before,
           count(*) FILTER (WHERE side = 'b') AS after
    FROM returned_list GROUP BY ReturnDate
)
SELECT ReturnDate, before, after, after - before AS diff FROM counts WHERE after <> before
ORDER BY ReturnDate"""

# Brute force: every load date re-runs the dedupe over the records loaded by then.
BALLOT_STATUS_FUNNEL_SQL = (
    SNAPSHOT_AS_LOADED_SQL.split("rows_ AS (")[0]
    + """flags AS (
    SELECT load_date,
           (receipt_ts IS NOT NULL AND status IN ('Marked', 'Pre-Processed', 'On Machine')) AS is_returned,
           (receipt_ts IS NULL AND ongoing IS NOT DISTINCT FROM 'True') AS is_out
    FROM resolved
)
SELECT d.load_date,
       count(f.load_date) FILTER (WHERE f.is_returned) AS returned,
       count(f.load_date) FILTER (WHERE f.is_out AND NOT f.is_returned) AS outstanding,
       count(f.load_date) FILTER (WHERE NOT f.is_returned AND NOT f.is_out) AS neither
FROM days d LEFT JOIN flags f ON f.load_date = d.load_date
GROUP BY d.load_date ORDER BY d.load_date"""
)

# Brute force over every (county, load date) pair, keeping the dates where a
# county's counts differ from the previous date's.
COUNTY_STATUS_FUNNEL_SQL = (
    SNAPSHOT_AS_LOADED_SQL.split("rows_ AS (")[0]
    + """geo_rows AS (
    SELECT r.load_date, coalesce(v.county, m.county) AS CountyName,
           (r.receipt_ts IS NOT NULL AND r.status IN ('Marked', 'Pre-Processed', 'On Machine')) AS is_returned,
           (r.receipt_ts IS NULL AND r.ongoing IS NOT DISTINCT FROM 'True') AS is_out
    FROM resolved r
    LEFT JOIN voter_file v ON v.voter_id = r.voter_id
    LEFT JOIN locality_map m ON m.locality = r.locality
),
counts AS (
    SELECT CountyName, load_date,
           count(*) FILTER (WHERE is_returned) AS returned,
           count(*) FILTER (WHERE is_out) AS outstanding,
           count(*) FILTER (WHERE NOT is_returned AND NOT is_out) AS neither
    FROM geo_rows GROUP BY CountyName, load_date
),
grid AS (
    SELECT c.CountyName, d.load_date
    FROM (SELECT DISTINCT CountyName FROM counts) c CROSS JOIN days d
),
filled AS (
    SELECT g.CountyName, g.load_date,
           coalesce(x.returned, 0) AS returned, coalesce(x.outstanding, 0) AS outstanding,
           coalesce(x.neither, 0) AS neither
    FROM grid g LEFT JOIN counts x
      ON x.CountyName IS NOT DISTINCT FROM g.CountyName AND x.load_date = g.load_date
),
compared AS (
    SELECT *,
           coalesce(lag(returned) OVER w, 0) AS p_r, coalesce(lag(outstanding) OVER w, 0) AS p_o,
           coalesce(lag(neither) OVER w, 0) AS p_n
    FROM filled WINDOW w AS (PARTITION BY CountyName ORDER BY load_date)
)
SELECT CountyName, load_date, CAST(returned AS BIGINT) AS returned, CAST(outstanding AS BIGINT) AS outstanding,
       CAST(neither AS BIGINT) AS neither
FROM compared
WHERE returned <> p_r OR outstanding <> p_o OR neither <> p_n
ORDER BY CountyName ASC NULLS FIRST, load_date"""
)

