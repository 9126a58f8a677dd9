"""Loaders keep values unchanged, quarantine, dedupe and replace on re-run."""

import os
from collections import Counter

from pyspark.sql import functions as F

from ballotlens.sources import loaders
from ballotlens.sources.tables import table_path


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ballot_loader_quarantines_and_keeps_one_copy(spark, odd_tables, scratch):
    source = table_path(odd_tables, "ballot_records")
    raw = spark.read.parquet(source)
    args = (f"{scratch}/ballots", f"{scratch}/quarantine")
    first_count = loaders.load_ballot_records(spark, source, *args).table.count()
    second = loaders.load_ballot_records(spark, source, *args)
    expected = raw.filter(F.col("election").isNotNull()).distinct()
    assert _rows(second.table) == _rows(expected)
    assert first_count == second.table.count()
    quarantined = second.quarantine
    assert quarantined.count() == raw.filter(F.col("election").isNull()).count()
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {"missing election"}
    folders = {p for p in os.listdir(f"{scratch}/ballots") if p.startswith("election=")}
    assert len(folders) == expected.select("election").distinct().count()
    # Values pass unchanged, odd statuses included.
    statuses = {r.status for r in second.table.select("status").distinct().collect()}
    assert {r.status for r in expected.select("status").distinct().collect()} == statuses


def test_voter_loader_turns_nan_into_null_and_reports_keys(spark, odd_tables, scratch):
    source = table_path(odd_tables, "voter_file")
    raw = spark.read.parquet(source)
    result = loaders.load_voter_file(spark, source, f"{scratch}/voters", f"{scratch}/keys")
    assert result.table.count() == raw.count()
    assert result.table.filter(F.isnan("support_score")).count() == 0
    nan_rows = raw.filter(F.isnan("support_score")).count()
    assert result.table.filter(F.col("support_score").isNull()).count() == raw.filter(
        F.col("support_score").isNull()
    ).count() + nan_rows
    report = result.report.collect()[0]
    per_id = raw.groupBy("voter_id").count()
    assert report.rows == raw.count()
    assert report.distinct_voter_ids == per_id.count()
    assert report.repeated_voter_ids == per_id.filter("count > 1").count()


def test_locality_loader_reports_repeats(spark, odd_tables, scratch):
    source = table_path(odd_tables, "locality_map")
    raw = spark.read.parquet(source)
    result = loaders.load_locality_map(spark, source, f"{scratch}/map", f"{scratch}/repeats")
    assert _rows(result.table) == _rows(raw)
    repeated = {r.locality for r in raw.groupBy("locality").count().filter("count > 1").collect()}
    assert {r.locality for r in result.report.collect()} == repeated
