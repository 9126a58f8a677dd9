"""Returned ballots by day, with running totals, and views derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlens.functions import channel, is_returned, return_date, weekday_name
from ballotlens.operators.resolve import REPORT_CTES
from ballotlens.operators.summaries import counter
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.schemas import DAILY_COLUMNS, DAILY_MEASURES

DateLike = dt.date | str | Column | None


def date_column(value: DateLike) -> Column | None:
    """A date column from a date, an ISO string or a column; None stays None."""
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def returned_ballots(
    attached: DataFrame,
    as_of: DateLike = None,
    floor_date: DateLike = None,
    rules: Rules = DEFAULT_RULES,
    keep: tuple[str, ...] = (),
    id_column: str = "voter_id",
) -> DataFrame:
    """Resolved ballots returned before ``as_of``, with their floored return date.

    ``as_of`` defaults to today; the cut-off tests the receipt date before
    flooring. ``floor_date`` (a value or a per-row column) moves earlier
    receipts up to it; None means no floor. ``id_column`` is kept as it is.
    """
    cutoff = date_column(as_of)
    if cutoff is None:
        cutoff = F.current_date()
    floor = date_column(floor_date)
    kept = attached.filter(
        is_returned("receipt_ts", "status", rules) & (F.col("receipt_ts").cast("date") < cutoff)
    )
    day = return_date("receipt_ts", floor)
    return kept.select(
        *keep,
        id_column,
        day.alias("ReturnDate"),
        weekday_name(day).alias("DayOfWeek"),
        channel("status", rules).alias("channel"),
        "party",
    )


def _daily_aggs(weight: str | None = None) -> list[Column]:
    n = counter(weight)
    ch = F.col("channel")
    p = F.col("party")
    return [
        n(F.lit(True)).alias("TotalReturned"),
        n(ch == "InPerson").alias("InPersonTotal"),
        n((ch == "InPerson") & (p == "Dem")).alias("InPersonDem"),
        n((ch == "InPerson") & (p == "Rep")).alias("InPersonRep"),
        n((ch == "InPerson") & (p == "Unknown")).alias("InPersonUnknown"),
        n(ch == "Mail").alias("MailTotal"),
        n((ch == "Mail") & (p == "Dem")).alias("MailDem"),
        n((ch == "Mail") & (p == "Rep")).alias("MailRep"),
        n((ch == "Mail") & (p == "Unknown")).alias("MailUnknown"),
    ]


def with_running_totals(daily: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add the nine ``Cum`` running totals over ReturnDate ascending.

    The window runs over the aggregated days (one row per date and key), whose
    number is bounded by the calendar, not by the ballots.
    """
    w = (
        Window.partitionBy(*keys)
        .orderBy("ReturnDate")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumns({"Cum" + m: F.sum(m).over(w) for m in DAILY_MEASURES})


def daily_returns(returned: DataFrame, keys: tuple[str, ...] = (), weight: str | None = None) -> DataFrame:
    """One row per ReturnDate with returns: nine counts and their running totals.

    Days without returns get no row. Partial aggregation per task first, then
    a running-total window over the small per-day result.
    """
    per_day = returned.groupBy(*keys, "ReturnDate").agg(*_daily_aggs(weight))
    out = with_running_totals(per_day, keys).withColumn("DayOfWeek", weekday_name("ReturnDate"))
    return out.select(*keys, *DAILY_COLUMNS)


def weekly_returns(daily: DataFrame) -> DataFrame:
    """Returned ballots per week (starting Monday) by channel, from daily rows."""
    week = F.date_trunc("week", F.col("ReturnDate")).cast("date")
    return (
        daily.groupBy(week.alias("week_start"))
        .agg(
            F.sum("TotalReturned").alias("TotalReturned"),
            F.sum("InPersonTotal").alias("InPersonTotal"),
            F.sum("MailTotal").alias("MailTotal"),
            F.count(F.lit(1)).alias("days"),
        )
        .orderBy("week_start")
    )


def daily_change(daily: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last ReturnDate, gaps as 0.

    ``change`` is the difference from the previous calendar day (0 before the
    first) and ``avg_7d`` the trailing seven-day sum divided by 7. The day
    range comes from ``sequence`` over the series bounds, so it is bounded by
    the calendar span.
    """
    bounds = daily.agg(F.min("ReturnDate").alias("lo"), F.max("ReturnDate").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    filled = days.join(
        daily.select(F.col("ReturnDate").alias("day"), "TotalReturned"), "day", "left"
    ).select("day", F.coalesce("TotalReturned", F.lit(0)).cast("bigint").alias("TotalReturned"))
    w = Window.orderBy("day")
    week = w.rowsBetween(-6, Window.currentRow)
    return filled.select(
        "day",
        "TotalReturned",
        (F.col("TotalReturned") - F.coalesce(F.lag("TotalReturned").over(w), F.lit(0))).alias("change"),
        (F.sum("TotalReturned").over(week) / F.lit(7.0)).alias("avg_7d"),
    ).orderBy("day")


def channel_mix_by_weekday(returned: DataFrame) -> DataFrame:
    """Returned ballots per weekday name and channel, with distinct days counted."""
    return returned.groupBy("DayOfWeek").agg(
        F.count_if(F.col("channel") == "InPerson").alias("in_person"),
        F.count_if(F.col("channel") == "Mail").alias("mail"),
        F.count_distinct("ReturnDate").alias("days"),
    )


def returns_after_election_day(returned: DataFrame, election_day: DateLike) -> DataFrame:
    """Returned ballots with ReturnDate after election day, per channel and party."""
    day = date_column(election_day)
    if day is None:
        return returned.limit(0).groupBy("channel", "party").agg(F.count(F.lit(1)).alias("ballots"))
    return (
        returned.filter(F.col("ReturnDate") > day)
        .groupBy("channel", "party")
        .agg(F.count(F.lit(1)).alias("ballots"))
    )


def daily_returns_by_county(returned_geo: DataFrame) -> DataFrame:
    """Per county and day: returned ballots by channel and a running total per county."""
    per_day = returned_geo.groupBy("CountyName", "ReturnDate").agg(
        F.count(F.lit(1)).alias("TotalReturned"),
        F.count_if(F.col("channel") == "InPerson").alias("InPersonTotal"),
        F.count_if(F.col("channel") == "Mail").alias("MailTotal"),
    )
    w = (
        Window.partitionBy("CountyName")
        .orderBy("ReturnDate")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.withColumn("CumTotalReturned", F.sum("TotalReturned").over(w))


# Reference SQL (DuckDB dialect). as_of is the current date and the floor is the
# active election's early-voting start from the calendar.
RETURNED_CTE = """,
returned_rows AS (
    SELECT g.*, receipt_ts::DATE AS receipt_day,
           (SELECT c.early_start FROM election_calendar c
             WHERE c.election = (SELECT election FROM active)) AS floor_day
    FROM geo g
    WHERE returned AND receipt_ts::DATE < current_date
),
returned_list AS (
    SELECT voter_id, CountyName,
           CASE WHEN floor_day IS NOT NULL AND receipt_day < floor_day THEN floor_day
                ELSE receipt_day END AS ReturnDate,
           channel, party
    FROM returned_rows
)"""

# The crosswalk join in GEO_CTE may repeat rows; the daily series does not use
# the crosswalk, so it reads from the attached rows instead.
RETURNED_NO_CROSSWALK_CTE = """,
returned_rows AS (
    SELECT a.*, receipt_ts::DATE AS receipt_day,
           CASE WHEN status = 'On Machine' THEN 'InPerson' ELSE 'Mail' END AS channel,
           (SELECT c.early_start FROM election_calendar c
             WHERE c.election = (SELECT election FROM active)) AS floor_day
    FROM attached a
    WHERE receipt_ts IS NOT NULL AND status IN ('Marked', 'Pre-Processed', 'On Machine')
      AND receipt_ts::DATE < current_date
),
returned_list AS (
    SELECT voter_id,
           CASE WHEN floor_day IS NOT NULL AND receipt_day < floor_day THEN floor_day
                ELSE receipt_day END AS ReturnDate,
           channel, party
    FROM returned_rows
)"""

_DAILY_COUNTS_SQL = """
    count(*) AS TotalReturned,
    count(*) FILTER (WHERE channel = 'InPerson') AS InPersonTotal,
    count(*) FILTER (WHERE channel = 'InPerson' AND party = 'Dem') AS InPersonDem,
    count(*) FILTER (WHERE channel = 'InPerson' AND party = 'Rep') AS InPersonRep,
    count(*) FILTER (WHERE channel = 'InPerson' AND party = 'Unknown') AS InPersonUnknown,
    count(*) FILTER (WHERE channel = 'Mail') AS MailTotal,
    count(*) FILTER (WHERE channel = 'Mail' AND party = 'Dem') AS MailDem,
    count(*) FILTER (WHERE channel = 'Mail' AND party = 'Rep') AS MailRep,
    count(*) FILTER (WHERE channel = 'Mail' AND party = 'Unknown') AS MailUnknown"""

_CUM_SQL = ",\n".join(
    f"    CAST(sum({m}) OVER (ORDER BY ReturnDate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    f" AS BIGINT) AS Cum{m}"
    for m in ["TotalReturned", "InPersonTotal", "MailTotal", "InPersonDem", "InPersonRep",
              "InPersonUnknown", "MailDem", "MailRep", "MailUnknown"]
)

DAILY_CTE = (
    ",\ndaily AS (\n    SELECT ReturnDate,"
    + _DAILY_COUNTS_SQL
    + "\n    FROM returned_list GROUP BY ReturnDate\n)"
)

RETURNED_BALLOTS_SQL = (
    REPORT_CTES
    + RETURNED_NO_CROSSWALK_CTE
    + """
SELECT voter_id, ReturnDate, dayname(ReturnDate) AS DayOfWeek, channel, party FROM returned_list"""
)

DAILY_RETURNS_SQL = (
    REPORT_CTES
    + RETURNED_NO_CROSSWALK_CTE
    + DAILY_CTE
    + f"""
SELECT ReturnDate, dayname(ReturnDate) AS DayOfWeek,
       TotalReturned, InPersonTotal, InPersonDem, InPersonRep, InPersonUnknown,
       MailTotal, MailDem, MailRep, MailUnknown,
{_CUM_SQL}
FROM daily ORDER BY ReturnDate"""
)

WEEKLY_RETURNS_SQL = (
    REPORT_CTES
    + RETURNED_NO_CROSSWALK_CTE
    + DAILY_CTE
    + """
SELECT date_trunc('week', ReturnDate)::DATE AS week_start,
       CAST(sum(TotalReturned) AS BIGINT) AS TotalReturned,
       CAST(sum(InPersonTotal) AS BIGINT) AS InPersonTotal,
       CAST(sum(MailTotal) AS BIGINT) AS MailTotal,
       count(*) AS days
FROM daily GROUP BY 1 ORDER BY 1"""
)

DAILY_CHANGE_SQL = (
    REPORT_CTES
    + RETURNED_NO_CROSSWALK_CTE
    + DAILY_CTE
    + """,
days AS (
    SELECT unnest(generate_series(min(ReturnDate), max(ReturnDate), INTERVAL 1 DAY))::DATE AS day
    FROM daily HAVING min(ReturnDate) IS NOT NULL
),
filled AS (
    SELECT d.day, coalesce(x.TotalReturned, 0) AS TotalReturned
    FROM days d LEFT JOIN daily x ON x.ReturnDate = d.day
)
SELECT day, CAST(TotalReturned AS BIGINT) AS TotalReturned,
       CAST(TotalReturned - coalesce(lag(TotalReturned) OVER (ORDER BY day), 0) AS BIGINT) AS change,
       sum(TotalReturned) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM filled ORDER BY day"""
)

CHANNEL_MIX_BY_WEEKDAY_SQL = (
    REPORT_CTES
    + RETURNED_NO_CROSSWALK_CTE
    + """
SELECT dayname(ReturnDate) AS DayOfWeek,
       count(*) FILTER (WHERE channel = 'InPerson') AS in_person,
       count(*) FILTER (WHERE channel = 'Mail') AS mail,
       count(DISTINCT ReturnDate) AS days
FROM returned_list GROUP BY 1"""
)

RETURNS_AFTER_ELECTION_DAY_SQL = (
    REPORT_CTES
    + RETURNED_NO_CROSSWALK_CTE
    + """
SELECT channel, party, count(*) AS ballots
FROM returned_list
WHERE ReturnDate > (SELECT c.election_day FROM election_calendar c
                    WHERE c.election = (SELECT election FROM active))
GROUP BY channel, party"""
)

DAILY_RETURNS_BY_COUNTY_SQL = (
    REPORT_CTES
    + RETURNED_CTE
    + """,
per_day AS (
    SELECT CountyName, ReturnDate, count(*) AS TotalReturned,
           count(*) FILTER (WHERE channel = 'InPerson') AS InPersonTotal,
           count(*) FILTER (WHERE channel = 'Mail') AS MailTotal
    FROM returned_list GROUP BY CountyName, ReturnDate
)
SELECT CountyName, ReturnDate, TotalReturned, InPersonTotal, MailTotal,
       CAST(sum(TotalReturned) OVER (PARTITION BY CountyName ORDER BY ReturnDate
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS CumTotalReturned
FROM per_day"""
)
