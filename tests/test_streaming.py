"""Streams read in several batches, stopped and restarted, end where batch reports are."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ballotlens.operators.summaries import sort_geography
from ballotlens.plans.context import report_context
from ballotlens.schemas import BALLOT_RECORDS
from ballotlens.sources.loaders import split_ballots
from ballotlens.sources.tables import read_tables
from ballotlens.streaming.ingest import stream_ingest_ballots
from ballotlens.streaming.monitor import hourly_arrivals, late_records, stream_hourly_arrivals, stream_late_records
from ballotlens.streaming.reports import IncrementalReports

AS_OF = dt.date(2026, 6, 30)
PIECES = 6


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def cut_in_pieces(spark, tables_dir):
    """The ballot list cut into files in load order, the way an extract arrives."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-")
    ballots = read_tables(spark, tables_dir).ballots
    ranked = ballots.withColumn("_piece", F.ntile(PIECES).over(Window.orderBy("loaded_at")))
    paths = []
    for i in range(1, PIECES + 1):
        path = f"{folder}/piece-{i}"
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    # Repeat the first piece's rows later in the stream: repeats across batches.
    repeat = f"{folder}/piece-repeat"
    ranked.filter(F.col("_piece") == 1).drop("_piece").limit(50).coalesce(1).write.parquet(repeat)
    paths.insert(4, repeat)
    return paths


@pytest.fixture(scope="module")
def pieces(spark, small_tables):
    return cut_in_pieces(spark, small_tables)


def _feed(spark, paths, target):
    """Make ``paths`` visible under ``target``; files already delivered stay as they are."""
    for i, p in enumerate(paths):
        folder = f"{target}/part-{i:03d}"
        if not os.path.exists(folder):
            spark.read.schema(BALLOT_RECORDS).parquet(p).coalesce(1).write.parquet(folder)


def test_ingest_survives_a_stop_and_stores_each_row_once(spark, small_tables, pieces, scratch):
    source = f"{scratch}/incoming"
    args = (f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/progress")
    _feed(spark, pieces[:3], source)
    stream_ingest_ballots(spark, source + "/*", *args, max_files_per_trigger=1)
    _feed(spark, pieces, source)
    stored = stream_ingest_ballots(spark, source + "/*", *args, max_files_per_trigger=1)
    raw = read_tables(spark, small_tables).ballots
    expected = split_ballots(raw)[0]
    assert _rows(stored) == _rows(expected)
    # Running again with nothing new changes nothing.
    again = stream_ingest_ballots(spark, source + "/*", *args, max_files_per_trigger=1)
    assert _rows(again) == _rows(expected)
    fed = spark.read.schema(BALLOT_RECORDS).parquet(*pieces)
    stored_quarantine = spark.read.parquet(f"{scratch}/quarantine").drop("batch")
    assert _rows(stored_quarantine) == _rows(split_ballots(fed)[1])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_reports_match_batch_after_restart(spark, data_root, folder, scratch):
    tables_dir = os.path.join(data_root, folder)
    tables = read_tables(spark, tables_dir)
    no_repeat = [p for p in cut_in_pieces(spark, tables_dir) if not p.endswith("repeat")]
    source = f"{scratch}/incoming"

    def reports():
        return IncrementalReports(
            spark, f"{scratch}/state", tables.voters, tables.localities, tables.calendar, AS_OF, compact_every=2
        )

    _feed(spark, no_repeat[:2], source)
    reports().run(source + "/*", f"{scratch}/progress", max_files_per_trigger=1)
    _feed(spark, no_repeat, source)
    final = reports()
    final.run(source + "/*", f"{scratch}/progress", max_files_per_trigger=1)

    ctx = report_context(tables, None, AS_OF)
    assert final.active_election() == ctx.election
    assert _rows(final.precinct_summary()) == _rows(sort_geography(ctx.precincts))
    assert [tuple(r) for r in final.daily_returns().collect()] == [
        tuple(r) for r in ctx.daily().orderBy("ReturnDate").collect()
    ]
    # Winners did change across batches, so deltas were exercised, and the log was compacted.
    log = spark.read.parquet(f"{scratch}/state/winners")
    assert log.groupBy("election", "voter_id").count().filter("count > 1").count() > 0
    assert os.path.exists(f"{scratch}/state/base/batch=4")


def test_replayed_batch_gives_the_same_state(spark, small_tables, pieces, scratch):
    tables = read_tables(spark, small_tables)
    reports = IncrementalReports(spark, f"{scratch}/state", tables.voters, tables.localities, tables.calendar, AS_OF)
    batch0 = spark.read.schema(BALLOT_RECORDS).parquet(pieces[0])
    batch1 = spark.read.schema(BALLOT_RECORDS).parquet(pieces[1])
    reports.process(batch0, 0)
    reports.process(batch1, 1)
    first = _rows(reports.precinct_summary())
    reports.process(batch1, 1)
    assert _rows(reports.precinct_summary()) == first


def test_hourly_and_late_streams_cover_every_record(spark, small_tables, pieces, scratch):
    source = f"{scratch}/incoming"
    # A first run over part of the feed, stopped; the second run resumes from the saved progress.
    _feed(spark, pieces[:3], source)
    stream_hourly_arrivals(spark, source + "/*", f"{scratch}/hourly", f"{scratch}/p1", max_files_per_trigger=2)
    stream_late_records(spark, source + "/*", f"{scratch}/late", f"{scratch}/p2", max_files_per_trigger=2)
    _feed(spark, pieces, source)
    ballots = spark.read.schema(BALLOT_RECORDS).parquet(*pieces)
    hourly = stream_hourly_arrivals(spark, source + "/*", f"{scratch}/hourly", f"{scratch}/p1", max_files_per_trigger=2)
    assert _rows(hourly) == _rows(hourly_arrivals(ballots))
    assert hourly.agg(F.sum("records")).first()[0] == ballots.count()
    late = stream_late_records(spark, source + "/*", f"{scratch}/late", f"{scratch}/p2", max_files_per_trigger=2)
    assert _rows(late) == _rows(late_records(ballots))
    assert late.filter("receipt_ts > loaded_at").count() == 0
