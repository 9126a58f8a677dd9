"""A small invented election with known results.

Every row is made up for the tests. The active election is SPRING; the floor
date is 2026-03-06 and as_of is 2026-03-11.
"""

from __future__ import annotations

import datetime as dt

from ballotlens.schemas import BALLOT_RECORDS, ELECTION_CALENDAR, LOCALITY_MAP, VOTER_FILE
from ballotlens.sources.tables import Tables

FLOOR = dt.date(2026, 3, 6)
AS_OF = dt.date(2026, 3, 11)
LOADED = dt.datetime(2026, 3, 12, 6, 0)


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


# voter_id, election, status, receipt_ts, ongoing, locality, precinct
BALLOTS = [
    (1, "SPRING", "Marked", "2026-03-07 10:00:00", "False", "ALPHA CO", "001"),
    (1, "SPRING", "On Machine", "2026-03-09 09:00:00", "False", "ALPHA CO", "001"),
    (1, "AUTUMN", "Marked", "2025-11-01 09:00:00", "False", "ALPHA CO", "001"),
    (2, "SPRING", "On Machine", "2026-03-02 08:00:00", "False", "ALPHA CO", "001"),
    (3, "SPRING", "Pre-Processed", "2026-03-07 12:00:00", "False", "ALPHA CO", "001"),
    (3, "SPRING", "Pre-Processed", "2026-03-09 23:59:59", "False", "ALPHA CO", "001"),
    (3, "SPRING", "Pre-Processed", None, "True", "ALPHA CO", "001"),
    (4, "SPRING", "On Machine", None, "False", "ALPHA CO", "002"),
    (5, "SPRING", "Issued", None, "True", "ALPHA CO", "002"),
    (6, "SPRING", "Issued", None, "False", "ALPHA CO", "002"),
    (7, "SPRING", "Deleted", "2026-03-08 09:00:00", "False", "ALPHA CO", "002"),
    (8, "SPRING", None, "2026-03-08 09:00:00", "False", "ALPHA CO", "002"),
    (9, "SPRING", "Marked", "2026-03-09 09:00:00", "False", "BETA CITY", "007"),
    (10, "SPRING", "Marked", "2026-03-09 09:00:00", "False", "NOWHERE", "009"),
    (11, "SPRING", "Marked", "2026-03-11 08:00:00", "False", "BETA CITY", "007"),
    (11, "SPRING", "On Machine", "2026-03-07 08:00:00", "False", "BETA CITY", "007"),
    (12, "SPRING", "Marked", None, "True", "BETA CITY", "007"),
    (13, "SPRING", "Unmarked", "2026-03-08 09:00:00", "True", "BETA CITY", "007"),
    (13, "SPRING", "Issued", None, "True", "BETA CITY", "007"),
    (14, "SPRING", "Not Issued", None, "True", "BETA CITY", "007"),
    (15, None, "Marked", "2026-03-12 09:00:00", "False", "BETA CITY", "007"),
    (16, "SPRING", "On Machine", "2026-03-06 00:00:00", "False", "BETA CITY", "007"),
    (17, "SPRING", "Issued", None, "True", "BETA CITY", "007"),
]

# voter_id, voter_file_id, county, precinct, party_code, support_score
VOTERS = [
    (1, 101, "Alpha", "A1", "sd", 10.0),
    (2, 102, "Alpha", "A1", "sr", 90.0),
    (3, 103, "Alpha", "A1", "U", 50.0),
    (4, 104, "Alpha", "A2", "ld", None),
    (5, 105, "Alpha", "A2", "I", 49.9),
    (6, 106, "Alpha", "A2", "lr", 20.0),
    (7, 107, "Alpha", "A2", "sd", 80.0),
    (11, 111, "Beta", "A1", "lr", None),
    (12, 112, "Beta", "A1", "nd", 75.0),
    (13, 113, "Beta", "A1", "sd", 99.0),
    (16, 116, "Beta", None, "nd", None),
    (17, 117, "Beta", "A1", "xx", 60.0),
    (99, 199, "Gamma", "G1", "sd", 70.0),
]

LOCALITIES = [("ALPHA CO", "Alpha"), ("BETA CITY", "Beta")]

CALENDAR = [("SPRING", dt.date(2026, 3, 31), FLOOR)]

PRECINCTS = {
    (None, "009"): (0, 0, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0),
    ("Alpha", "A1"): (3, 2, 1, 0, 1, 2, 0, 1, 2, 0, 0, 0, 0, 3, 0),
    ("Alpha", "A2"): (3, 0, 0, 0, 1, 0, 1, 0, 0, 0, 0, 1, 0, 0, 1),
    ("Beta", "007"): (1, 0, 0, 2, 1, 1, 0, 0, 0, 0, 0, 0, 0, 2, 0),
    ("Beta", "A1"): (4, 0, 1, 0, 0, 2, 0, 0, 1, 1, 1, 0, 1, 1, 2),
}
COUNTIES = {
    "Alpha": (6, 2, 1, 0, 2, 2, 1, 1, 2, 0, 0, 1, 0, 3, 1),
    "Beta": (5, 0, 1, 2, 1, 3, 0, 0, 1, 1, 1, 0, 1, 3, 2),
}
STATE = (11, 2, 2, 3, 3, 6, 1, 1, 3, 1, 1, 1, 1, 7, 3, 2, 5)

DAILY = [
    (dt.date(2026, 3, 6), "Friday", 2, 2, 0, 1, 1, 0, 0, 0, 0, 2, 2, 0, 0, 1, 1, 0, 0, 0),
    (dt.date(2026, 3, 7), "Saturday", 1, 0, 0, 0, 0, 1, 1, 0, 0, 3, 2, 1, 0, 1, 1, 1, 0, 0),
    (dt.date(2026, 3, 9), "Monday", 3, 0, 0, 0, 0, 3, 1, 0, 2, 6, 2, 4, 0, 1, 1, 2, 0, 2),
]


def ballot_rows(rows=BALLOTS, loaded=LOADED):
    return [(v, e, s, ts(r), o, loc, p, loaded) for v, e, s, r, o, loc, p in rows]


def tables(spark, ballots=BALLOTS, voters=VOTERS, localities=LOCALITIES, calendar=CALENDAR) -> Tables:
    return Tables(
        ballots=spark.createDataFrame(ballot_rows(ballots), BALLOT_RECORDS),
        voters=spark.createDataFrame(
            [(*v, LOADED) for v in voters], VOTER_FILE
        ),
        localities=spark.createDataFrame(localities, LOCALITY_MAP),
        calendar=spark.createDataFrame(calendar, ELECTION_CALENDAR),
    )
