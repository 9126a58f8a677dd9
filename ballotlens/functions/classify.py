"""Column-level classification rules.

Each function takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotlens.rules import DEFAULT_RULES, Rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_rank(status: Column | str = "status", rules: Rules = DEFAULT_RULES) -> Column:
    """Rank of a status in the dedupe order: 1 is the most resolved.

    Listed statuses rank 1 to 4 by exact match, every other status ranks 5,
    and a NULL status has no rank.
    """
    s = _col(status)
    expr = F.when(s.isNull(), F.lit(None).cast("int"))
    for i, name in enumerate(rules.status_order, start=1):
        expr = expr.when(s == F.lit(name), F.lit(i))
    return expr.otherwise(F.lit(rules.other_rank))


def is_void(status: Column | str = "status", rules: Rules = DEFAULT_RULES) -> Column:
    """True for a NULL status and for the void statuses, compared exactly."""
    s = _col(status)
    return s.isNull() | s.isin(*rules.void_statuses)


def score_or_null(score: Column | str = "support_score") -> Column:
    """The support score with NaN turned into NULL."""
    s = _col(score)
    return F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s)


def party(
    party_code: Column | str = "party_code",
    support_score: Column | str = "support_score",
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """'Dem', 'Rep' or 'Unknown' from the likely-party code and support score.

    Fixed codes ignore the score; score-decided codes split at the threshold
    (the threshold itself is Dem); a NULL or NaN score, a NULL code, any other
    code, or a missing voter row give 'Unknown'. Codes compare exactly.
    """
    code = _col(party_code)
    score = score_or_null(support_score)
    scored = code.isin(*rules.scored_codes)
    return (
        F.when(code.isin(*rules.dem_codes), F.lit("Dem"))
        .when(code.isin(*rules.rep_codes), F.lit("Rep"))
        .when(scored & (score >= F.lit(rules.score_threshold)), F.lit("Dem"))
        .when(scored & (score < F.lit(rules.score_threshold)), F.lit("Rep"))
        .otherwise(F.lit("Unknown"))
    )


def channel(status: Column | str = "status", rules: Rules = DEFAULT_RULES) -> Column:
    """'InPerson', 'Mail' or NULL from the ballot status."""
    s = _col(status)
    return F.when(s.isin(*rules.in_person_statuses), F.lit("InPerson")).when(
        s.isin(*rules.mail_statuses), F.lit("Mail")
    )


def is_returned(
    receipt_ts: Column | str = "receipt_ts",
    status: Column | str = "status",
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Received, with a mail or in-person status. Never NULL."""
    return _col(receipt_ts).isNotNull() & F.coalesce(
        _col(status).isin(*rules.returned_statuses), F.lit(False)
    )


def is_outstanding(
    receipt_ts: Column | str = "receipt_ts",
    ongoing: Column | str = "ongoing",
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Not received and flagged as live; the status is not tested. Never NULL."""
    return _col(receipt_ts).isNull() & _col(ongoing).eqNullSafe(F.lit(rules.ongoing_true))


def return_date(receipt_ts: Column | str = "receipt_ts", floor_date: Column | None = None) -> Column:
    """Receipt date, moved up to ``floor_date`` when earlier.

    A NULL receipt stays NULL, and a NULL floor leaves the date unchanged.
    """
    day = _col(receipt_ts).cast("date")
    if floor_date is None:
        return day
    return F.when(floor_date.isNotNull() & (day < floor_date), floor_date).otherwise(day)


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name, e.g. 'Friday'."""
    return F.date_format(_col(day), "EEEE")
