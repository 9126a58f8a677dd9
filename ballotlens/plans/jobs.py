"""Entry points: one function per report, taking (spark, tables_dir).

``tables_dir`` holds ``ballot_records``, ``voter_file``, ``locality_map`` and
``election_calendar`` as Parquet. Keyword parameters default to what the
dashboard shows: the active election, today as ``as_of``, and the election's
early-voting start as the floor date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.operators import approx as approx_ops
from ballotlens.operators import daily as daily_ops
from ballotlens.operators import dashboard as dashboard_ops
from ballotlens.operators import disclosure
from ballotlens.operators import election as election_ops
from ballotlens.operators import modeling as modeling_ops
from ballotlens.operators import pace as pace_ops
from ballotlens.operators import participation
from ballotlens.operators import quality as quality_ops
from ballotlens.operators import reconcile
from ballotlens.operators import resolve as resolve_ops
from ballotlens.operators import summaries
from ballotlens.operators import turnout as turnout_ops
from ballotlens.operators import voters as voter_ops
from ballotlens.operators import winners
from ballotlens.plans import history
from ballotlens.plans import snapshot as snapshot_ops
from ballotlens.plans.context import FROM_CALENDAR, report_context
from ballotlens.schemas import BALLOT_RECORDS, PRECINCT_COLUMNS, VOTER_FILE
from ballotlens.session import bounded_broadcast, ensure_checkpoint_dir, output_root, scratch_path, today
from ballotlens.sources import loaders, published
from ballotlens.sources.tables import named_elections, read_tables, table_path
from ballotlens.streaming import ingest as ingest_stream
from ballotlens.streaming import monitor as monitor_stream
from ballotlens.streaming.live import LiveRefresh
from ballotlens.streaming.reports import IncrementalReports


def _context(spark, tables_dir, election=None, as_of=None, floor_date=FROM_CALENDAR):
    return report_context(read_tables(spark, tables_dir), election, as_of, floor_date)


def active_election(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active election with its latest receipt time and record count."""
    tables = read_tables(spark, tables_dir)
    election_ops.active_election_name(tables.ballots)
    return election_ops.active_election(tables.ballots)


def live_ballots(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """The non-void records of the election: candidates for each voter's winner."""
    return _context(spark, tables_dir, election).live


def dedupe_ballots(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """One winning record per voter in the election."""
    return _context(spark, tables_dir, election).resolved.select(*resolve_ops.RESOLVED_COLUMNS)


def attach_voters(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Resolved ballots with their voter-file rows and party."""
    return _context(spark, tables_dir, election).attached


def voter_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party of every voter-file row."""
    voters = read_tables(spark, tables_dir).voters
    return resolve_ops.voter_rows(voters).select(
        "voter_id", "voter_file_id", "party_code", "support_score", "party"
    )


def resolve_geography(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Reporting county and precinct of each resolved ballot, with their sources."""
    return resolve_ops.resolve_geography(_context(spark, tables_dir, election).geo)


def classify_ballots(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Channel, returned and outstanding state, and party of each resolved ballot."""
    return resolve_ops.classify_ballots(_context(spark, tables_dir, election).attached)


def precinct_summary(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """The fifteen measures per county and precinct, ordered, NULLs first."""
    return summaries.sort_geography(_context(spark, tables_dir, election).precincts)


def county_summary(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """The fifteen measures per non-NULL county, ordered by county."""
    return summaries.sort_geography(_context(spark, tables_dir, election).counties())


def statewide_summary(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Statewide totals with county and precinct-row counts (one row)."""
    return _context(spark, tables_dir, election).statewide()


def coverage_counts(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Counties and precinct rows the report covers (one row)."""
    return summaries.coverage_counts(_context(spark, tables_dir, election).precincts)


def daily_returns(
    spark: SparkSession, tables_dir: str, election: str | None = None, as_of=None, floor_date=FROM_CALENDAR
) -> DataFrame:
    """Daily returned ballots by channel and party with running totals."""
    return _context(spark, tables_dir, election, as_of, floor_date).daily().orderBy("ReturnDate")


def returned_ballots(
    spark: SparkSession, tables_dir: str, election: str | None = None, as_of=None, floor_date=FROM_CALENDAR
) -> DataFrame:
    """Resolved ballots returned before as_of, with floored date, weekday, channel, party."""
    return _context(spark, tables_dir, election, as_of, floor_date).returned


def outstanding_ballots(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Resolved ballots not received and flagged live, with party and place."""
    return turnout_ops.outstanding_ballots(_context(spark, tables_dir, election).attached)


def weekly_returns(spark: SparkSession, tables_dir: str, election: str | None = None, as_of=None) -> DataFrame:
    """Returned ballots per week (Monday start) by channel."""
    return daily_ops.weekly_returns(_context(spark, tables_dir, election, as_of).daily())


def daily_change(spark: SparkSession, tables_dir: str, election: str | None = None, as_of=None) -> DataFrame:
    """Day-over-day change and trailing seven-day average over every calendar day."""
    return daily_ops.daily_change(_context(spark, tables_dir, election, as_of).daily())


def channel_mix_by_weekday(spark: SparkSession, tables_dir: str, election: str | None = None, as_of=None) -> DataFrame:
    """Returned ballots per weekday and channel."""
    return daily_ops.channel_mix_by_weekday(_context(spark, tables_dir, election, as_of).returned)


def returns_after_election_day(
    spark: SparkSession, tables_dir: str, election: str | None = None, as_of=None
) -> DataFrame:
    """Returned ballots received after election day, by channel and party."""
    ctx = _context(spark, tables_dir, election, as_of)
    return daily_ops.returns_after_election_day(ctx.returned, ctx.election_day)


def daily_returns_by_county(
    spark: SparkSession, tables_dir: str, election: str | None = None, as_of=None
) -> DataFrame:
    """Daily returned ballots per reporting county, with a running total per county."""
    ctx = _context(spark, tables_dir, election, as_of)
    rows = daily_ops.returned_ballots(ctx.geo, ctx.as_of, ctx.floor, ctx.rules, keep=("CountyName",))
    return daily_ops.daily_returns_by_county(rows)


# Dashboard defaults: the county with the most returned ballots, and sample
# search texts.
BUSIEST_COUNTY = object()
COUNTY_SEARCH_TEXT = "city"
PRECINCT_SEARCH_TEXT = "creek"


def _precincts_and_county(ctx, county):
    """The precinct table and the county to show; finding the busiest one reads the stored table, not the ballots."""
    if county is not BUSIEST_COUNTY:
        return ctx.precincts, county
    ensure_checkpoint_dir(ctx.tables.ballots.sparkSession)
    precincts = ctx.precincts.checkpoint(eager=True)
    return precincts, dashboard_ops.busiest_county(summaries.county_summary(precincts))


def party_progress(
    spark: SparkSession, tables_dir: str, county: str | None = None, election: str | None = None
) -> DataFrame:
    """Returned and outstanding ballots per party, statewide (None) or for a county."""
    ctx = _context(spark, tables_dir, election)
    return dashboard_ops.party_progress(ctx.statewide(), ctx.counties(), county)


def select_county(
    spark: SparkSession, tables_dir: str, county=BUSIEST_COUNTY, election: str | None = None
) -> DataFrame:
    """Precinct rows of one county (default: the busiest county)."""
    ctx = _context(spark, tables_dir, election)
    precincts, name = _precincts_and_county(ctx, county)
    return summaries.sort_geography(dashboard_ops.select_county(precincts, name))


def search_counties(
    spark: SparkSession, tables_dir: str, text: str = COUNTY_SEARCH_TEXT, election: str | None = None
) -> DataFrame:
    """County rows whose name contains the text, ignoring case."""
    ctx = _context(spark, tables_dir, election)
    return summaries.sort_geography(dashboard_ops.search_counties(ctx.counties(), text))


def search_precincts(
    spark: SparkSession,
    tables_dir: str,
    county=BUSIEST_COUNTY,
    text: str = PRECINCT_SEARCH_TEXT,
    election: str | None = None,
) -> DataFrame:
    """One county's precinct rows whose name contains the text, ignoring case."""
    ctx = _context(spark, tables_dir, election)
    precincts, name = _precincts_and_county(ctx, county)
    return summaries.sort_geography(dashboard_ops.search_precincts(precincts, name, text))


def with_total_row(
    spark: SparkSession, tables_dir: str, county=BUSIEST_COUNTY, election: str | None = None
) -> DataFrame:
    """A county's precinct table with its pinned total row on top."""
    ctx = _context(spark, tables_dir, election)
    precincts, name = _precincts_and_county(ctx, county)
    return dashboard_ops.with_total_row(dashboard_ops.select_county(precincts, name), name)


# ---------------------------------------------------------------- profiles


def party_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every likely-party code with counts, score coverage and treatment."""
    return quality_ops.party_code_profile(read_tables(spark, tables_dir).voters)


def support_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-point score bins of the score-decided codes."""
    return quality_ops.support_score_histogram(read_tables(spark, tables_dir).voters)


def late_record_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per election and days from receipt to load."""
    return quality_ops.late_record_profile(read_tables(spark, tables_dir).ballots)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of each ballot-list column."""
    return quality_ops.column_null_profile(read_tables(spark, tables_dir).ballots)


def future_dated_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received after they were loaded."""
    return quality_ops.future_dated_receipts(read_tables(spark, tables_dir).ballots)


def election_calendar_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Election names matched between the ballot list and the calendar."""
    t = read_tables(spark, tables_dir)
    return quality_ops.election_calendar_check(t.ballots, t.calendar)


def status_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status value with counts and treatment."""
    return quality_ops.status_value_profile(read_tables(spark, tables_dir).ballots)


def duplicate_voter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter ids listed more than once in the voter file."""
    return quality_ops.duplicate_voter_keys(read_tables(spark, tables_dir).voters)


def duplicate_locality_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Localities listed more than once in the crosswalk."""
    return quality_ops.duplicate_locality_keys(read_tables(spark, tables_dir).localities)


def unmapped_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ballot localities with no exact crosswalk entry."""
    t = read_tables(spark, tables_dir)
    return quality_ops.unmapped_localities(t.ballots, t.localities)


def unmatched_ballots_by_locality(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Per locality, resolved ballots without a voter-file row."""
    ctx = _context(spark, tables_dir, election)
    return quality_ops.unmatched_ballots_by_locality(ctx.resolved, ctx.tables.voters)


def geography_fallback_profile(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Rows per source of the report county and precinct."""
    return quality_ops.geography_fallback_profile(_context(spark, tables_dir, election).geo)


def precinct_name_conflicts(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Precinct names reported under more than one county."""
    return quality_ops.precinct_name_conflicts(_context(spark, tables_dir, election).precincts)


# ---------------------------------------------------------------- voters


def outstanding_aging(spark: SparkSession, tables_dir: str, election: str | None = None, as_of=None) -> DataFrame:
    """Outstanding ballots per county by age of their load date."""
    ctx = _context(spark, tables_dir, election, as_of)
    rows = resolve_ops.attach_voters(ctx.resolved, ctx.tables.voters, ctx.rules, keep_loaded_at=True)
    return turnout_ops.outstanding_aging(rows, ctx.as_of, ctx.rules)


def voters_without_ballot(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Listed voters with no live record, per county and party."""
    ctx = _context(spark, tables_dir, election)
    return turnout_ops.voters_without_ballot(resolve_ops.voter_rows(ctx.tables.voters), ctx.live)


def multi_record_voters(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Voters with several live records, their statuses and the winner."""
    ctx = _context(spark, tables_dir, election)
    return turnout_ops.multi_record_voters(ctx.live, ctx.resolved)


def status_conflicts(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Voters with both a received in-person and a received mail record."""
    return turnout_ops.status_conflicts(_context(spark, tables_dir, election).live)


def channel_switching(spark: SparkSession, tables_dir: str, prior: str | None = None) -> DataFrame:
    """Voters per pair of returned channels in a prior and the active election."""
    ctx = _context(spark, tables_dir)
    prior_name = prior if prior is not None else election_ops.prior_election_name(ctx.tables.ballots, ctx.election)
    if prior_name is None:
        prior_resolved = ctx.resolved.limit(0)
    else:
        prior_resolved = resolve_ops.dedupe_ballots(
            election_ops.live_ballots(ctx.tables.ballots, prior_name, ctx.rules), ctx.rules
        )
    return turnout_ops.channel_switching(prior_resolved, ctx.resolved, ctx.rules)


def precinct_turnout(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Share of each voter-file precinct's voters with a returned ballot."""
    ctx = _context(spark, tables_dir, election)
    return turnout_ops.precinct_turnout(ctx.tables.voters, ctx.resolved, ctx.rules)


def county_turnout_rank(spark: SparkSession, tables_dir: str, election: str | None = None, k: int = 10) -> DataFrame:
    """The k counties with the highest turnout rate."""
    ctx = _context(spark, tables_dir, election)
    return turnout_ops.county_turnout_rank(turnout_ops.precinct_turnout(ctx.tables.voters, ctx.resolved, ctx.rules), k)


def top_precincts_by_returns(
    spark: SparkSession, tables_dir: str, election: str | None = None, k: int = 10
) -> DataFrame:
    """Per county, the k precincts with the most returned ballots."""
    return turnout_ops.top_precincts_by_returns(_context(spark, tables_dir, election).precincts, k)


def county_party_share(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Party shares of each county's returned ballots."""
    return turnout_ops.county_party_share(_context(spark, tables_dir, election).counties())


# ---------------------------------------------------------------- history


def election_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statewide totals for every named election."""
    return history.election_history_summary(read_tables(spark, tables_dir))


def precinct_summary_all_elections(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Precinct summaries of every election, stored partitioned by election.

    Written to ``out_path`` (default: under the shared work folder), replacing
    the previous archive, and read back from there.
    """
    path = out_path or f"{output_root(spark, tables_dir)}/precinct_archive"
    table = history.precinct_summary_all_elections(read_tables(spark, tables_dir))
    table.write.mode("overwrite").partitionBy("election").parquet(path)
    stored = named_elections(spark.read.schema(table.schema).parquet(path))
    return stored.select("election", *PRECINCT_COLUMNS)


def daily_returns_all_elections(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily series with running totals for every named election."""
    return history.daily_returns_all_elections(read_tables(spark, tables_dir), as_of).orderBy(
        "election", "ReturnDate"
    )


def snapshot_as_loaded(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Statewide matched, voted and outstanding counts as of each load date."""
    tables = read_tables(spark, tables_dir)
    name = election if election is not None else election_ops.active_election_name(tables.ballots)
    return history.snapshot_as_loaded(tables, name).orderBy("load_date")


def ballot_status_funnel(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Per load date, voters whose winning record is returned, outstanding or neither."""
    tables = read_tables(spark, tables_dir)
    name = election if election is not None else election_ops.active_election_name(tables.ballots)
    return history.ballot_status_funnel(tables, name).orderBy("load_date")


def county_status_funnel(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Per county, the load dates on which its returned, outstanding or neither counts change."""
    tables = read_tables(spark, tables_dir)
    name = election if election is not None else election_ops.active_election_name(tables.ballots)
    return history.county_status_funnel(tables, name).orderBy(
        F.col("CountyName").asc_nulls_first(), "load_date"
    )


REVISION_WINDOW_DAYS = 7


def daily_revision_report(
    spark: SparkSession,
    tables_dir: str,
    cutoff_a=None,
    cutoff_b=None,
    election: str | None = None,
    as_of=None,
    floor_date=FROM_CALENDAR,
) -> DataFrame:
    """Days of the daily series that changed between two load cut-offs.

    By default compares the latest load time with one week before it: what
    the last week of loads revised.
    """
    ctx = _context(spark, tables_dir, election, as_of, floor_date)
    if cutoff_b is None:
        cutoff_b = ctx.tables.ballots.agg(F.max("loaded_at").alias("m")).first()["m"]
    if cutoff_a is None:
        cutoff_a = cutoff_b - dt.timedelta(days=REVISION_WINDOW_DAYS)
    return history.daily_revision_report(
        ctx.tables, ctx.election, cutoff_a, cutoff_b, ctx.as_of, ctx.floor, ctx.rules
    ).orderBy("ReturnDate")


# ---------------------------------------------------------------- approximate and modelled


def approx_distinct_voters_by_locality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct voters per ballot locality, all elections."""
    return approx_ops.approx_distinct_voters_by_locality(read_tables(spark, tables_dir).ballots)


def approx_load_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of receipt-to-load hours per election."""
    return approx_ops.approx_load_lag_quantiles(read_tables(spark, tables_dir).ballots)


def approx_top_precincts(
    spark: SparkSession, tables_dir: str, share: float = 0.005, election: str | None = None
) -> DataFrame:
    """Ballot precinct strings with at least ``share`` of the election's live records."""
    return approx_ops.top_precincts(_context(spark, tables_dir, election).live, share)


def impute_support_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted support scores for score-decided voters without a score."""
    return modeling_ops.impute_support_score(read_tables(spark, tables_dir).voters)


def forecast_final_returns(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per county: returns so far and a forecast of final returns.

    The completion curve comes from prior elections in the ballot list that
    have a calendar entry, counted in days from their election day.
    """
    cutoff = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else (as_of or today(spark))
    ctx = _context(spark, tables_dir, None, cutoff)
    rows = daily_ops.returned_ballots(ctx.geo, cutoff, ctx.floor, ctx.rules, keep=("CountyName",))
    county_daily = daily_ops.daily_returns_by_county(rows)
    others = history.attached_all_elections(ctx.tables).filter(F.col("election") != F.lit(ctx.election))
    calendar = ctx.tables.calendar.select("election", "election_day", F.col("early_start").alias("_floor"))
    if ctx.election_day is not None:
        # Learn only from elections held before this one.
        calendar = calendar.filter(F.col("election_day") < F.lit(ctx.election_day))
    dated = others.join(calendar, "election", "inner")
    prior_returned = daily_ops.returned_ballots(
        dated, None, F.col("_floor"), ctx.rules, keep=("election", "election_day")
    )
    prior_daily = prior_returned.groupBy(
        "election", F.date_diff("ReturnDate", "election_day").alias("offset")
    ).agg(F.count(F.lit(1)).alias("returned"))
    counties = ctx.geo.select("CountyName").distinct()
    return modeling_ops.forecast_final_returns(county_daily, prior_daily, ctx.election_day, cutoff, counties)


def turnout_by_vote_history(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Listed voters and returned ballots per county, party and number of past elections taken part in."""
    ctx = _context(spark, tables_dir, election)
    return participation.turnout_by_vote_history(
        ctx.tables.ballots, ctx.tables.voters, ctx.tables.calendar, ctx.election, ctx.rules
    )


def turnout_propensity(
    spark: SparkSession, tables_dir: str, election: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Probability that each voter without a returned ballot returns one, learned from the last election.

    The error on held-out voters is stored beside that of a constant guess, in ``propensity_error``.
    """
    ctx = _context(spark, tables_dir, election)
    scores, error = participation.turnout_propensity(
        ctx.tables.ballots, ctx.tables.voters, ctx.tables.calendar, ctx.election, ctx.rules
    )
    error.write.mode("overwrite").parquet(f"{out_dir or output_root(spark, tables_dir)}/propensity_error")
    return scores


# ---------------------------------------------------------------- loading and publishing


def load_ballot_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the ballot list partitioned by election; unnamed rows quarantined."""
    root = out_dir or output_root(spark, tables_dir)
    result = loaders.load_ballot_records(
        spark, table_path(tables_dir, "ballot_records"), f"{root}/ballot_records", f"{root}/ballot_quarantine"
    )
    return result.table


def load_voter_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the voter file with NaN scores as NULL, with its key report."""
    root = out_dir or output_root(spark, tables_dir)
    result = loaders.load_voter_file(
        spark, table_path(tables_dir, "voter_file"), f"{root}/voter_file", f"{root}/voter_file_keys"
    )
    return result.table


def load_locality_map(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the crosswalk unchanged, with its repeated-locality report."""
    root = out_dir or output_root(spark, tables_dir)
    result = loaders.load_locality_map(
        spark, table_path(tables_dir, "locality_map"), f"{root}/locality_map", f"{root}/locality_map_repeats"
    )
    return result.table


def current_voter_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each voter's newest voter-file row, so that reports count every ballot once."""
    path = f"{out_dir or output_root(spark, tables_dir)}/current_voter_file"
    voter_ops.current_voter_file(read_tables(spark, tables_dir).voters).write.mode("overwrite").parquet(path)
    return loaders.read_declared(spark, path, VOTER_FILE)


def winner_history(
    spark: SparkSession, tables_dir: str, election: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Store each voter's winning records with the periods in which they won."""
    path = f"{out_dir or output_root(spark, tables_dir)}/winner_history"
    winners.winner_history(_context(spark, tables_dir, election).live).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reconcile_precincts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The voter file's precinct for every precinct spelling on ballots."""
    tables = read_tables(spark, tables_dir)
    return reconcile.reconcile_precincts(tables.ballots, tables.voters, tables.localities)


def publish_safe_precincts(
    spark: SparkSession,
    tables_dir: str,
    min_voters: int = disclosure.MIN_VOTERS,
    election: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish precinct and county tables without rows that cover fewer than ``min_voters`` voters."""
    ensure_checkpoint_dir(spark)
    safe = disclosure.safe_precincts(_context(spark, tables_dir, election).precincts.checkpoint(), min_voters).checkpoint()
    out = out_dir or scratch_path(spark, "ballotlens-safe")
    order = [F.asc_nulls_first("CountyName"), F.asc_nulls_first("PrecinctName"), F.col("merged_rows")]
    columns = disclosure.SAFE_PRECINCT_COLUMNS
    published.write_json_array(safe.select(columns), f"{out}/precincts", order)
    published.write_json_array(disclosure.safe_counties(safe), f"{out}/counties", [order[0], order[2]])
    return published.read_json_records(spark, f"{out}/precincts", safe.select(columns).schema)


def publish_snapshot(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None, run_ts=None
) -> DataFrame:
    """Publish precincts, counties, summary and daily JSON, then the manifest row."""
    out = out_dir or f"{output_root(spark, tables_dir)}/published"
    return snapshot_ops.publish_snapshot(read_tables(spark, tables_dir), out, as_of, run_ts, source=tables_dir)


def resume_snapshot_publish(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None, run_ts=None
) -> DataFrame:
    """Restartable publish with pinned parameters; rows per published dataset.

    ``as_of`` defaults to today and ``run_ts`` to its midnight, so starting
    again on the same day resumes the same run.
    """
    as_of = as_of or today(spark)
    run_ts = run_ts or dt.datetime.combine(as_of, dt.time())
    out = out_dir or f"{output_root(spark, tables_dir)}/published_runs"
    folder = snapshot_ops.publish_snapshot_run(read_tables(spark, tables_dir), out, as_of, run_ts, source=tables_dir)
    return snapshot_ops.published_row_counts(spark, folder)


def refresh_changes(
    spark: SparkSession, tables_dir: str, cutoff=None, election: str | None = None, out_dir: str | None = None,
    as_of=None, run_ts=None,
) -> DataFrame:
    """Publish a refresh without and one with the latest loads; every published figure that changed.

    The first one reads records loaded before ``cutoff`` (default: the start of election day).
    """
    as_of = as_of or today(spark)
    return snapshot_ops.publish_and_compare(
        read_tables(spark, tables_dir),
        out_dir or scratch_path(spark, "ballotlens-refreshes"),
        as_of,
        run_ts or dt.datetime.combine(as_of, dt.time()),
        cutoff,
        election,
        source=tables_dir,
    )


def publish_json_dataset(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Publish the precinct summary as one JSON array file and read it back."""
    path = out_path or f"{output_root(spark, tables_dir)}/precincts_json"
    precincts = _context(spark, tables_dir).precincts
    order = [F.col("CountyName").asc_nulls_first(), F.col("PrecinctName").asc_nulls_first()]
    published.write_json_array(precincts, path, order)
    return published.read_json_records(spark, path, precincts.schema)


def read_published(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish a snapshot, then load its statewide summary back strictly."""
    out = out_dir or f"{output_root(spark, tables_dir)}/published_for_read"
    snapshot_ops.publish_snapshot(read_tables(spark, tables_dir), out, source=tables_dir)
    return published.read_published_summary(spark, f"{out}/summary")


# ---------------------------------------------------------------- streaming


def _stream_source(spark: SparkSession, tables_dir: str) -> str:
    """The ballot table's path. Streams read folders; a single file is given as a pattern that fits only it."""
    path = table_path(tables_dir, "ballot_records")
    files = spark.read.schema(BALLOT_RECORDS).parquet(path).inputFiles()
    return f"{path[:-1]}[{path[-1]}]" if len(files) == 1 and files[0].endswith("/ballot_records.parquet") else path


def _stream_dir(spark: SparkSession, tables_dir: str, name: str, state_dir: str | None) -> str:
    return state_dir or scratch_path(spark, f"ballotlens-stream-{name}")


def stream_ingest_ballots(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the ballot list into the election-partitioned table; return the table.

    Pass the same ``state_dir`` to resume a stopped run; by default each call
    starts a fresh run under the shared work folder.
    """
    root = _stream_dir(spark, tables_dir, "ingest", state_dir)
    return ingest_stream.stream_ingest_ballots(
        spark, _stream_source(spark, tables_dir), f"{root}/ballot_records", f"{root}/quarantine", f"{root}/_progress"
    )


def stream_hourly_arrivals(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Arriving records per load hour and election, kept current by a stream."""
    root = _stream_dir(spark, tables_dir, "hourly", state_dir)
    return monitor_stream.stream_hourly_arrivals(
        spark, _stream_source(spark, tables_dir), f"{root}/hourly", f"{root}/_progress"
    )


def stream_late_records(
    spark: SparkSession, tables_dir: str, lag_hours: float = 48.0, state_dir: str | None = None
) -> DataFrame:
    """Records loaded more than ``lag_hours`` after receipt, flagged as they stream in."""
    root = _stream_dir(spark, tables_dir, "late", state_dir)
    return monitor_stream.stream_late_records(
        spark, _stream_source(spark, tables_dir), f"{root}/late", f"{root}/_progress", lag_hours
    )


def _incremental(spark, tables_dir, state_dir, as_of, report):
    tables = read_tables(spark, tables_dir)
    cutoff = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else (as_of or today(spark))
    root = _stream_dir(spark, tables_dir, "reports", state_dir)
    reports = IncrementalReports(
        spark, f"{root}/state", tables.voters, tables.localities, tables.calendar, cutoff, reports=(report,)
    )
    reports.run(_stream_source(spark, tables_dir), f"{root}/_progress")
    return reports


def stream_precinct_summary(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, as_of=None
) -> DataFrame:
    """Precinct summary of the active election, maintained while records stream in."""
    return _incremental(spark, tables_dir, state_dir, as_of, "precincts").precinct_summary()


def stream_daily_returns(spark: SparkSession, tables_dir: str, state_dir: str | None = None, as_of=None) -> DataFrame:
    """Daily returns of the active election, corrected as winners change in the stream."""
    return _incremental(spark, tables_dir, state_dir, as_of, "daily").daily_returns()


def live_refresh(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None = None,
    as_of=None,
    run_ts=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Store arriving ballot records and republish the dashboard's datasets; totals of the published set.

    Pass the same ``state_dir`` to go on after a stop; by default each call starts afresh.
    """
    root = _stream_dir(spark, tables_dir, "live", state_dir)
    as_of = as_of or today(spark)
    live = LiveRefresh(
        read_tables(spark, tables_dir),
        root,
        f"{root}/published",
        as_of,
        run_ts or dt.datetime.combine(as_of, dt.time()),
        source=tables_dir,
    )
    folder = live.run(spark, _stream_source(spark, tables_dir), max_files_per_trigger)
    return snapshot_ops.published_totals(spark, folder)


# ---------------------------------------------------------------- pace and chase


def _pace_rows(spark: SparkSession, tables_dir: str, prior: str | None, as_of, with_county: bool):
    ctx = _context(spark, tables_dir, None, as_of)
    prior_name = prior
    if prior_name is None:
        listed = ctx.tables.calendar.select("election")
        prior_name = election_ops.prior_election_name(
            ctx.tables.ballots.join(listed, "election", "left_semi"), ctx.election
        )
    names = [ctx.election] + ([prior_name] if prior_name is not None else [])
    attached = history.attached_all_elections(ctx.tables, ctx.rules).filter(F.col("election").isin(*names))
    keep = ("election", "election_day")
    if with_county:
        attached = resolve_ops.with_geography(attached, ctx.tables.localities)
        keep = (*keep, "CountyName")
    calendar = ctx.tables.calendar.select("election", "election_day", F.col("early_start").alias("_floor"))
    dated = attached.join(bounded_broadcast(calendar.filter(F.col("election").isin(*names))), "election", "inner")
    returned = daily_ops.returned_ballots(dated, ctx.as_of, F.col("_floor"), ctx.rules, keep=keep)
    return returned, ctx.election, prior_name


def return_pace(spark: SparkSession, tables_dir: str, prior: str | None = None, as_of=None) -> DataFrame:
    """Returned ballots by days from election day, the active election against a prior one.

    The prior election defaults to the most recently active other election
    listed in the calendar. Both are counted with their own early-voting
    floor; an election without a calendar entry has no election day and so
    no rows.
    """
    returned, current, prior_name = _pace_rows(spark, tables_dir, prior, as_of, with_county=False)
    return pace_ops.return_pace(returned, current, prior_name).orderBy("days_from_election_day")


def county_return_pace(spark: SparkSession, tables_dir: str, prior: str | None = None, as_of=None) -> DataFrame:
    """Return pace per reporting county, the active election against a prior one."""
    returned, current, prior_name = _pace_rows(spark, tables_dir, prior, as_of, with_county=True)
    return pace_ops.return_pace(returned, current, prior_name, keys=("CountyName",)).orderBy(
        F.col("CountyName").asc_nulls_first(), "days_from_election_day"
    )


def precinct_outstanding_rate(spark: SparkSession, tables_dir: str, election: str | None = None) -> DataFrame:
    """Share of each precinct's resolved ballots still outstanding."""
    return pace_ops.precinct_outstanding_rate(_context(spark, tables_dir, election).geo)

