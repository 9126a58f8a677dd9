"""Every report by name: its job and, where one states it, its reference SQL.

Used by the command line (``python -m ballotlens``) and by the tests.
"""

from __future__ import annotations

from ballotlens.operators import (
    daily,
    dashboard,
    disclosure,
    election,
    pace,
    participation,
    quality,
    reconcile,
    resolve,
    summaries,
    turnout,
    voters,
    winners,
)
from ballotlens.plans import history, jobs, snapshot
from ballotlens.sources import loaders
from ballotlens.streaming import monitor

JOBS = {
    "active_election": jobs.active_election,
    "live_ballots": jobs.live_ballots,
    "dedupe_ballots": jobs.dedupe_ballots,
    "attach_voters": jobs.attach_voters,
    "voter_party": jobs.voter_party,
    "resolve_geography": jobs.resolve_geography,
    "classify_ballots": jobs.classify_ballots,
    "precinct_summary": jobs.precinct_summary,
    "county_summary": jobs.county_summary,
    "statewide_summary": jobs.statewide_summary,
    "coverage_counts": jobs.coverage_counts,
    "daily_returns": jobs.daily_returns,
    "returned_ballots": jobs.returned_ballots,
    "outstanding_ballots": jobs.outstanding_ballots,
    "weekly_returns": jobs.weekly_returns,
    "daily_change": jobs.daily_change,
    "channel_mix_by_weekday": jobs.channel_mix_by_weekday,
    "returns_after_election_day": jobs.returns_after_election_day,
    "daily_returns_by_county": jobs.daily_returns_by_county,
    "party_progress": jobs.party_progress,
    "select_county": jobs.select_county,
    "search_counties": jobs.search_counties,
    "search_precincts": jobs.search_precincts,
    "with_total_row": jobs.with_total_row,
    "party_code_profile": jobs.party_code_profile,
    "support_score_histogram": jobs.support_score_histogram,
    "late_record_profile": jobs.late_record_profile,
    "column_null_profile": jobs.column_null_profile,
    "future_dated_receipts": jobs.future_dated_receipts,
    "election_calendar_check": jobs.election_calendar_check,
    "status_value_profile": jobs.status_value_profile,
    "duplicate_voter_keys": jobs.duplicate_voter_keys,
    "duplicate_locality_keys": jobs.duplicate_locality_keys,
    "unmapped_localities": jobs.unmapped_localities,
    "unmatched_ballots_by_locality": jobs.unmatched_ballots_by_locality,
    "geography_fallback_profile": jobs.geography_fallback_profile,
    "precinct_name_conflicts": jobs.precinct_name_conflicts,
    "outstanding_aging": jobs.outstanding_aging,
    "voters_without_ballot": jobs.voters_without_ballot,
    "multi_record_voters": jobs.multi_record_voters,
    "status_conflicts": jobs.status_conflicts,
    "channel_switching": jobs.channel_switching,
    "precinct_turnout": jobs.precinct_turnout,
    "county_turnout_rank": jobs.county_turnout_rank,
    "top_precincts_by_returns": jobs.top_precincts_by_returns,
    "county_party_share": jobs.county_party_share,
    "election_history_summary": jobs.election_history_summary,
    "precinct_summary_all_elections": jobs.precinct_summary_all_elections,
    "daily_returns_all_elections": jobs.daily_returns_all_elections,
    "snapshot_as_loaded": jobs.snapshot_as_loaded,
    "daily_revision_report": jobs.daily_revision_report,
    "approx_distinct_voters_by_locality": jobs.approx_distinct_voters_by_locality,
    "approx_load_lag_quantiles": jobs.approx_load_lag_quantiles,
    "approx_top_precincts": jobs.approx_top_precincts,
    "impute_support_score": jobs.impute_support_score,
    "forecast_final_returns": jobs.forecast_final_returns,
    "load_ballot_records": jobs.load_ballot_records,
    "load_voter_file": jobs.load_voter_file,
    "load_locality_map": jobs.load_locality_map,
    "publish_snapshot": jobs.publish_snapshot,
    "resume_snapshot_publish": jobs.resume_snapshot_publish,
    "publish_json_dataset": jobs.publish_json_dataset,
    "read_published": jobs.read_published,
    "stream_ingest_ballots": jobs.stream_ingest_ballots,
    "stream_hourly_arrivals": jobs.stream_hourly_arrivals,
    "stream_late_records": jobs.stream_late_records,
    "stream_precinct_summary": jobs.stream_precinct_summary,
    "stream_daily_returns": jobs.stream_daily_returns,
    "return_pace": jobs.return_pace,
    "precinct_outstanding_rate": jobs.precinct_outstanding_rate,
    "county_return_pace": jobs.county_return_pace,
    "ballot_status_funnel": jobs.ballot_status_funnel,
    "county_status_funnel": jobs.county_status_funnel,
    "live_refresh": jobs.live_refresh,
    "refresh_changes": jobs.refresh_changes,
    "winner_history": jobs.winner_history,
    "current_voter_file": jobs.current_voter_file,
    "publish_safe_precincts": jobs.publish_safe_precincts,
    "reconcile_precincts": jobs.reconcile_precincts,
    "turnout_by_vote_history": jobs.turnout_by_vote_history,
    "turnout_propensity": jobs.turnout_propensity,
}

# DuckDB SQL over views named like the input tables, stating what a report
# returns with its default parameters.
REFERENCE_SQL = {
    "active_election": election.ACTIVE_ELECTION_SQL,
    "live_ballots": election.LIVE_BALLOTS_SQL,
    "dedupe_ballots": resolve.DEDUPE_BALLOTS_SQL,
    "attach_voters": resolve.ATTACH_VOTERS_SQL,
    "voter_party": resolve.VOTER_PARTY_SQL,
    "resolve_geography": resolve.RESOLVE_GEOGRAPHY_SQL,
    "classify_ballots": resolve.CLASSIFY_BALLOTS_SQL,
    "precinct_summary": summaries.PRECINCT_SUMMARY_SQL,
    "county_summary": summaries.COUNTY_SUMMARY_SQL,
    "statewide_summary": summaries.STATEWIDE_SUMMARY_SQL,
    "coverage_counts": summaries.COVERAGE_COUNTS_SQL,
    "daily_returns": daily.DAILY_RETURNS_SQL,
    "returned_ballots": daily.RETURNED_BALLOTS_SQL,
    "outstanding_ballots": turnout.OUTSTANDING_BALLOTS_SQL,
    "weekly_returns": daily.WEEKLY_RETURNS_SQL,
    "daily_change": daily.DAILY_CHANGE_SQL,
    "channel_mix_by_weekday": daily.CHANNEL_MIX_BY_WEEKDAY_SQL,
    "returns_after_election_day": daily.RETURNS_AFTER_ELECTION_DAY_SQL,
    "daily_returns_by_county": daily.DAILY_RETURNS_BY_COUNTY_SQL,
    "party_progress": dashboard.PARTY_PROGRESS_SQL,
    "select_county": dashboard.SELECT_COUNTY_SQL,
    "search_counties": dashboard.SEARCH_COUNTIES_SQL,
    "search_precincts": dashboard.SEARCH_PRECINCTS_SQL,
    "with_total_row": dashboard.WITH_TOTAL_ROW_SQL,
    "party_code_profile": quality.PARTY_CODE_PROFILE_SQL,
    "support_score_histogram": quality.SUPPORT_SCORE_HISTOGRAM_SQL,
    "late_record_profile": quality.LATE_RECORD_PROFILE_SQL,
    "column_null_profile": quality.COLUMN_NULL_PROFILE_SQL,
    "future_dated_receipts": quality.FUTURE_DATED_RECEIPTS_SQL,
    "election_calendar_check": quality.ELECTION_CALENDAR_CHECK_SQL,
    "status_value_profile": quality.STATUS_VALUE_PROFILE_SQL,
    "duplicate_voter_keys": quality.DUPLICATE_VOTER_KEYS_SQL,
    "duplicate_locality_keys": quality.DUPLICATE_LOCALITY_KEYS_SQL,
    "unmapped_localities": quality.UNMAPPED_LOCALITIES_SQL,
    "unmatched_ballots_by_locality": quality.UNMATCHED_BALLOTS_BY_LOCALITY_SQL,
    "geography_fallback_profile": quality.GEOGRAPHY_FALLBACK_PROFILE_SQL,
    "precinct_name_conflicts": quality.PRECINCT_NAME_CONFLICTS_SQL,
    "outstanding_aging": turnout.OUTSTANDING_AGING_SQL,
    "voters_without_ballot": turnout.VOTERS_WITHOUT_BALLOT_SQL,
    "multi_record_voters": turnout.MULTI_RECORD_VOTERS_SQL,
    "status_conflicts": turnout.STATUS_CONFLICTS_SQL,
    "channel_switching": turnout.CHANNEL_SWITCHING_SQL,
    "precinct_turnout": turnout.PRECINCT_TURNOUT_SQL,
    "county_turnout_rank": turnout.COUNTY_TURNOUT_RANK_SQL,
    "top_precincts_by_returns": turnout.TOP_PRECINCTS_BY_RETURNS_SQL,
    "county_party_share": turnout.COUNTY_PARTY_SHARE_SQL,
    "election_history_summary": history.ELECTION_HISTORY_SUMMARY_SQL,
    "precinct_summary_all_elections": history.PRECINCT_SUMMARY_ALL_ELECTIONS_SQL,
    "daily_returns_all_elections": history.DAILY_RETURNS_ALL_ELECTIONS_SQL,
    "snapshot_as_loaded": history.SNAPSHOT_AS_LOADED_SQL,
    "daily_revision_report": history.DAILY_REVISION_REPORT_SQL,
    "load_ballot_records": loaders.LOAD_BALLOT_RECORDS_SQL,
    "load_voter_file": loaders.LOAD_VOTER_FILE_SQL,
    "load_locality_map": loaders.LOAD_LOCALITY_MAP_SQL,
    "resume_snapshot_publish": snapshot.PUBLISHED_ROW_COUNTS_SQL,
    "publish_json_dataset": summaries.PRECINCT_SUMMARY_SQL,
    "read_published": summaries.STATEWIDE_SUMMARY_SQL,
    "stream_ingest_ballots": loaders.LOAD_BALLOT_RECORDS_SQL,
    "stream_hourly_arrivals": monitor.HOURLY_ARRIVALS_SQL,
    "stream_late_records": monitor.LATE_RECORDS_SQL,
    "stream_precinct_summary": summaries.PRECINCT_SUMMARY_SQL,
    "stream_daily_returns": daily.DAILY_RETURNS_SQL,
    "return_pace": pace.RETURN_PACE_SQL,
    "precinct_outstanding_rate": pace.PRECINCT_OUTSTANDING_RATE_SQL,
    "county_return_pace": pace.COUNTY_RETURN_PACE_SQL,
    "ballot_status_funnel": history.BALLOT_STATUS_FUNNEL_SQL,
    "county_status_funnel": history.COUNTY_STATUS_FUNNEL_SQL,
    "live_refresh": snapshot.PUBLISHED_TOTALS_SQL,
    "winner_history": winners.WINNER_HISTORY_SQL,
    "current_voter_file": voters.CURRENT_VOTER_FILE_SQL,
    "publish_safe_precincts": disclosure.SAFE_PRECINCTS_SQL,
    "reconcile_precincts": reconcile.RECONCILE_PRECINCTS_SQL,
    "turnout_by_vote_history": participation.TURNOUT_BY_VOTE_HISTORY_SQL,
}
