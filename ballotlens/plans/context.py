"""The shared chain of every report for one election.

ballots -> live records -> one winner per voter -> voter rows attached
        -> reporting geography -> precinct, county and statewide summaries
                               '-> returned ballots -> daily series

Each stage is a lazy DataFrame built once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from ballotlens.operators import daily as daily_ops
from ballotlens.operators import summaries
from ballotlens.operators.election import active_election_name, election_dates, live_ballots
from ballotlens.operators.resolve import attach_voters, dedupe_ballots, with_geography
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.sources.tables import Tables

# Marker for "take the floor date from the election calendar".
FROM_CALENDAR = "calendar"


@dataclass
class ReportContext:
    tables: Tables
    election: str
    as_of: daily_ops.DateLike = None
    floor_date: daily_ops.DateLike | str = FROM_CALENDAR
    rules: Rules = field(default=DEFAULT_RULES)

    @cached_property
    def calendar_dates(self) -> tuple[dt.date | None, dt.date | None]:
        return election_dates(self.tables.calendar, self.election)

    @property
    def election_day(self) -> dt.date | None:
        return self.calendar_dates[0]

    @property
    def floor(self) -> daily_ops.DateLike:
        if isinstance(self.floor_date, str) and self.floor_date == FROM_CALENDAR:
            return self.calendar_dates[1]
        return self.floor_date

    @cached_property
    def live(self) -> DataFrame:
        return live_ballots(self.tables.ballots, self.election, self.rules)

    @cached_property
    def resolved(self) -> DataFrame:
        return dedupe_ballots(self.live, self.rules)

    @cached_property
    def attached(self) -> DataFrame:
        return attach_voters(self.resolved, self.tables.voters, self.rules)

    @cached_property
    def geo(self) -> DataFrame:
        return with_geography(self.attached, self.tables.localities)

    @cached_property
    def precincts(self) -> DataFrame:
        return summaries.precinct_summary(self.geo, self.rules)

    def counties(self) -> DataFrame:
        return summaries.county_summary(self.precincts)

    def statewide(self) -> DataFrame:
        return summaries.statewide_summary(self.precincts)

    @cached_property
    def returned(self) -> DataFrame:
        return daily_ops.returned_ballots(self.attached, self.as_of, self.floor, self.rules)

    def daily(self) -> DataFrame:
        return daily_ops.daily_returns(self.returned)


def report_context(
    tables: Tables,
    election: str | None = None,
    as_of: daily_ops.DateLike = None,
    floor_date: daily_ops.DateLike | str = FROM_CALENDAR,
    rules: Rules = DEFAULT_RULES,
) -> ReportContext:
    """Context for ``election``, or for the active election when None."""
    name = election if election is not None else active_election_name(tables.ballots)
    return ReportContext(tables, name, as_of, floor_date, rules)
