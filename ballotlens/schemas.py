"""Declared schemas of the input tables and column lists of the reports."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BALLOT_RECORDS = StructType(
    [
        StructField("voter_id", LongType()),
        StructField("election", StringType()),
        StructField("status", StringType()),
        StructField("receipt_ts", TimestampNTZType()),
        StructField("ongoing", StringType()),
        StructField("locality", StringType()),
        StructField("precinct", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

VOTER_FILE = StructType(
    [
        StructField("voter_id", LongType()),
        StructField("voter_file_id", LongType()),
        StructField("county", StringType()),
        StructField("precinct", StringType()),
        StructField("party_code", StringType()),
        StructField("support_score", DoubleType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)

LOCALITY_MAP = StructType(
    [
        StructField("locality", StringType()),
        StructField("county", StringType()),
    ]
)

ELECTION_CALENDAR = StructType(
    [
        StructField("election", StringType()),
        StructField("election_day", DateType()),
        StructField("early_start", DateType()),
    ]
)

TABLE_SCHEMAS = {
    "ballot_records": BALLOT_RECORDS,
    "voter_file": VOTER_FILE,
    "locality_map": LOCALITY_MAP,
    "election_calendar": ELECTION_CALENDAR,
}

# The fifteen additive measures of the precinct, county and statewide reports,
# in published order.
SUMMARY_MEASURES = [
    "TotalMatchedVoters",
    "DemVotedCount",
    "RepVotedCount",
    "UnknownVotedCount",
    "InPersonCount",
    "MailCount",
    "InPersonDem",
    "InPersonRep",
    "MailDem",
    "MailRep",
    "DemOutCount",
    "RepOutCount",
    "UnknownOutCount",
    "VotedCount",
    "OutCount",
]

# The nine daily counts, in published order.
DAILY_MEASURES = [
    "TotalReturned",
    "InPersonTotal",
    "InPersonDem",
    "InPersonRep",
    "InPersonUnknown",
    "MailTotal",
    "MailDem",
    "MailRep",
    "MailUnknown",
]

# Their running totals, in the order the daily report publishes them.
DAILY_RUNNING = [
    "CumTotalReturned",
    "CumInPersonTotal",
    "CumMailTotal",
    "CumInPersonDem",
    "CumInPersonRep",
    "CumInPersonUnknown",
    "CumMailDem",
    "CumMailRep",
    "CumMailUnknown",
]

PRECINCT_COLUMNS = ["CountyName", "PrecinctName", *SUMMARY_MEASURES]
COUNTY_COLUMNS = ["CountyName", *SUMMARY_MEASURES]
STATEWIDE_COLUMNS = [*SUMMARY_MEASURES, "CountyCount", "PrecinctCount"]
DAILY_COLUMNS = ["ReturnDate", "DayOfWeek", *DAILY_MEASURES, *DAILY_RUNNING]
