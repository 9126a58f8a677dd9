"""Full refresh of the published datasets.

``publish_snapshot`` writes precincts, counties, summary and daily from one
checkpointed read of the inputs, then the manifest as completion marker.
``publish_snapshot_run`` does the same into a folder of its own and then adds a
numbered release that points to it. Readers take the newest release, so they
always find one complete set, also while the next one is being written, and a
stopped run can simply be started again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ballotlens.operators.daily import DAILY_CTE, RETURNED_NO_CROSSWALK_CTE, daily_returns, returned_ballots
from ballotlens.operators.election import active_election_name, election_dates
from ballotlens.operators.resolve import REPORT_CTES, with_geography
from ballotlens.operators.summaries import (
    PRECINCTS_CTE,
    ballot_counts,
    county_summary,
    precinct_summary,
    statewide_summary,
)
from ballotlens.plans.context import FROM_CALENDAR, ReportContext, report_context
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.schemas import COUNTY_COLUMNS, DAILY_COLUMNS, PRECINCT_COLUMNS, STATEWIDE_COLUMNS
from ballotlens.session import ensure_checkpoint_dir, ntz_literal
from ballotlens.sources.published import (
    STATEWIDE_SCHEMA,
    read_json_records,
    write_json_array,
    write_json_object,
)
from ballotlens.sources.tables import Tables, read_or_empty

DATASETS = ("precincts", "counties", "summary", "daily")
MANIFEST = "metadata"
RELEASES = "current"

MANIFEST_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("last_updated", "source", "election_day", "election")]
)
# ``batch`` is the last batch of a stream that the release covers, if one fed it.
RELEASE_SCHEMA = StructType(
    [StructField("run_id", StringType()), StructField("path", StringType()), StructField("batch", LongType())]
)


def _write_reports(ctx: ReportContext, folder: str) -> None:
    """Write the four datasets from one checkpointed read of the inputs.

    Only counts are checkpointed, no voter-level rows. The four writes are then
    independent, so they run as concurrent Spark jobs; this returns only when
    all of them have succeeded (an error in any is raised).
    """
    ensure_checkpoint_dir(ctx.tables.ballots.sparkSession)
    counts = ballot_counts(ctx.attached, ctx.rules).checkpoint(eager=True)
    places = with_geography(counts, ctx.tables.localities)
    precincts = precinct_summary(places, ctx.rules, weight="ballots").checkpoint(eager=True)
    returned = returned_ballots(counts, ctx.as_of, ctx.floor, ctx.rules, id_column="ballots")
    order_geo = [F.col("CountyName").asc_nulls_first(), F.col("PrecinctName").asc_nulls_first()]
    daily = daily_returns(returned, weight="ballots").withColumn("ReturnDate", F.date_format("ReturnDate", "yyyy-MM-dd"))
    writes = [
        lambda: write_json_array(precincts.select(*PRECINCT_COLUMNS), f"{folder}/precincts", order_geo),
        lambda: write_json_array(
            county_summary(precincts).select(*COUNTY_COLUMNS), f"{folder}/counties", [F.col("CountyName")]
        ),
        lambda: write_json_object(statewide_summary(precincts).select(*STATEWIDE_COLUMNS), f"{folder}/summary"),
        lambda: write_json_array(daily.select(*DAILY_COLUMNS), f"{folder}/daily", [F.col("ReturnDate")]),
    ]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def _manifest(spark: SparkSession, ctx: ReportContext, run_ts: dt.datetime, source: str) -> DataFrame:
    day = ctx.election_day.isoformat() if ctx.election_day is not None else None
    return spark.createDataFrame(
        [(run_ts.strftime("%Y-%m-%d %H:%M"), source, day, ctx.election)], MANIFEST_SCHEMA
    )


def publish_snapshot(
    tables: Tables,
    out_dir: str,
    as_of: dt.date | None = None,
    run_ts: dt.datetime | None = None,
    source: str = "ballot_records",
    election: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the four datasets under ``out_dir``, then the manifest; return the manifest.

    The active election is detected once and its ballots are counted once, so
    every dataset comes from the same read. Each
    dataset replaces the previous run's; the manifest is emptied first, so it
    never stands beside a half-replaced set.
    """
    run_ts = run_ts or dt.datetime.now()
    as_of = as_of or run_ts.date()
    ctx = report_context(tables, election, as_of, FROM_CALENDAR, rules)
    manifest = _manifest(tables.ballots.sparkSession, ctx, run_ts, source)
    write_json_object(manifest.limit(0), f"{out_dir}/{MANIFEST}")
    _write_reports(ctx, out_dir)
    write_json_object(manifest, f"{out_dir}/{MANIFEST}")
    return manifest


def run_id(election: str, as_of: dt.date, run_ts: dt.datetime, source: str) -> str:
    """Stable name of a run: the same pinned parameters give the same folder."""
    key = f"{election}\x1f{as_of.isoformat()}\x1f{run_ts.isoformat()}\x1f{source}"
    return hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]


def publish_snapshot_run(
    tables: Tables,
    out_dir: str,
    as_of: dt.date,
    run_ts: dt.datetime,
    source: str = "ballot_records",
    election: str | None = None,
    rules: Rules = DEFAULT_RULES,
    batch: int | None = None,
) -> str:
    """Restartable publish; returns the folder of the completed run.

    Every attempt writes to a new folder, ``{out_dir}/runs/{run_id}-{attempt}``,
    its manifest last, and only then becomes the newest release. So a stopped or
    repeated run never changes files that readers can see. One publisher at a
    time: of two that finish together, the second fails and can be run again.
    """
    spark = tables.ballots.sparkSession
    ctx = report_context(tables, election, as_of, FROM_CALENDAR, rules)
    rid = run_id(ctx.election, as_of, run_ts, source)
    folder = f"{out_dir}/runs/{rid}-{uuid.uuid4().hex[:8]}"
    _write_reports(ctx, folder)
    write_json_object(_manifest(spark, ctx, run_ts, source), f"{folder}/{MANIFEST}")
    last = current_release(spark, out_dir)
    number = 1 if last is None else last["number"] + 1
    release = spark.createDataFrame([(rid, folder, batch)], RELEASE_SCHEMA).coalesce(1)
    release.write.mode("error").json(f"{out_dir}/{RELEASES}/number={number}")
    return folder


def current_release(spark: SparkSession, out_dir: str) -> Row | None:
    """The newest release (number, run_id, path, batch); None before any."""
    schema = StructType([*RELEASE_SCHEMA, StructField("number", LongType())])
    return read_or_empty(spark, f"{out_dir}/{RELEASES}", schema, "json").orderBy(F.desc("number")).first()


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the last completed run; None before any."""
    release = current_release(spark, out_dir)
    return None if release is None else release["path"]


PUBLISHED_SCHEMAS = {
    "precincts": StructType(
        [StructField(c, StringType()) for c in PRECINCT_COLUMNS[:2]]
        + [StructField(c, LongType()) for c in PRECINCT_COLUMNS[2:]]
    ),
    "counties": StructType(
        [StructField(c, StringType()) for c in COUNTY_COLUMNS[:1]]
        + [StructField(c, LongType()) for c in COUNTY_COLUMNS[1:]]
    ),
    "summary": STATEWIDE_SCHEMA,
    "daily": StructType(
        [StructField("ReturnDate", DateType()), StructField("DayOfWeek", StringType())]
        + [StructField(c, LongType()) for c in DAILY_COLUMNS[2:]]
    ),
}


def read_published_set(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four datasets of a run folder as tables."""
    return {
        name: read_json_records(spark, f"{folder}/{name}", schema) for name, schema in PUBLISHED_SCHEMAS.items()
    }


def published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per published dataset: its records, returned ballots and outstanding ones (NULL for daily)."""
    parts = []
    for name, table in read_published_set(spark, folder).items():
        total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
        returned, outstanding = (
            (total("TotalReturned"), F.lit(None).cast("bigint"))
            if name == "daily"
            else (total("VotedCount"), total("OutCount"))
        )
        parts.append(
            table.agg(
                F.lit(name).alias("dataset"),
                F.count(F.lit(1)).alias("records"),
                returned.alias("returned"),
                outstanding.alias("outstanding"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def published_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Every published figure that differs between two run folders.

    Records pair up by their place or day, NULL equal to NULL. A record that one
    set lacks has NULL there, which counts as a difference even from 0.
    """
    names = {"CountyName": StringType(), "PrecinctName": StringType(), "ReturnDate": DateType()}
    figures = []
    for side, folder in (("before", before), ("after", after)):
        for name, table in read_published_set(spark, folder).items():
            measures = [f.name for f in table.schema if isinstance(f.dataType, LongType)]
            values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])
            keys = [
                (F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in names.items()
            ]
            figures.append(
                table.select(F.lit(name).alias("dataset"), *keys, F.lit(side).alias("side"), F.inline(values))
            )
    value = lambda side: F.max(F.when(F.col("side") == side, F.col("value"))).alias(side)
    paired = (
        reduce(DataFrame.unionByName, figures)
        .groupBy("dataset", *names, "measure")
        .agg(value("before"), value("after"))
    )
    return paired.filter(~F.col("before").eqNullSafe(F.col("after")))


def publish_and_compare(
    tables: Tables,
    out_dir: str,
    as_of: dt.date,
    run_ts: dt.datetime,
    cutoff: dt.datetime | str | None = None,
    election: str | None = None,
    source: str = "ballot_records",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the records loaded before ``cutoff``, then all of them; return the figures that changed.

    ``cutoff`` defaults to the start of the election's day. Both sets go to the
    same place; readers keep the first one until the second is complete.
    """
    name = election if election is not None else active_election_name(tables.ballots)
    if cutoff is None:
        day = election_dates(tables.calendar, name)[0]
        if day is None:
            raise ValueError(f"election {name!r} has no day in the calendar; give a cutoff")
        cutoff = dt.datetime.combine(day, dt.time())
    earlier = replace(tables, ballots=tables.ballots.filter(F.col("loaded_at") < ntz_literal(cutoff)))
    first, second = (
        publish_snapshot_run(t, out_dir, as_of, run_ts, source, name, rules) for t in (earlier, tables)
    )
    return published_changes(tables.ballots.sparkSession, first, second)


def published_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records held by each published dataset of a run folder, the manifest included."""
    manifest = read_json_records(spark, f"{folder}/{MANIFEST}", MANIFEST_SCHEMA)
    tables = read_published_set(spark, folder) | {MANIFEST: manifest}
    parts = [table.select(F.lit(name).alias("dataset")) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB dialect): records per published dataset.
PUBLISHED_ROW_COUNTS_SQL = (
        REPORT_CTES
        + PRECINCTS_CTE
        + RETURNED_NO_CROSSWALK_CTE
        + DAILY_CTE
        + """
SELECT 'precincts' AS dataset, count(*) AS rows FROM precincts
UNION ALL SELECT 'counties', count(DISTINCT CountyName) FROM precincts
UNION ALL SELECT 'summary', 1
UNION ALL SELECT 'daily', count(*) FROM daily
UNION ALL SELECT 'metadata', 1"""
)

# Reference SQL: records, returned and outstanding ballots per published dataset.
PUBLISHED_TOTALS_SQL = (
    REPORT_CTES
    + PRECINCTS_CTE
    + RETURNED_NO_CROSSWALK_CTE
    + DAILY_CTE
    + """
SELECT 'precincts' AS dataset, count(*) AS records, CAST(coalesce(sum(VotedCount), 0) AS BIGINT) AS returned,
       CAST(coalesce(sum(OutCount), 0) AS BIGINT) AS outstanding FROM precincts
UNION ALL SELECT 'counties', count(DISTINCT CountyName), coalesce(sum(VotedCount), 0), coalesce(sum(OutCount), 0)
          FROM precincts WHERE CountyName IS NOT NULL
UNION ALL SELECT 'summary', 1, coalesce(sum(VotedCount), 0), coalesce(sum(OutCount), 0) FROM precincts
UNION ALL SELECT 'daily', count(*), coalesce(sum(TotalReturned), 0), NULL FROM daily"""
)
