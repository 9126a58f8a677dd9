"""Column expressions that classify ballots and voters."""

from ballotlens.functions.classify import (
    channel,
    is_outstanding,
    is_returned,
    is_void,
    party,
    return_date,
    score_or_null,
    status_rank,
    weekday_name,
)

__all__ = [
    "channel",
    "is_outstanding",
    "is_returned",
    "is_void",
    "party",
    "return_date",
    "score_or_null",
    "status_rank",
    "weekday_name",
]
