"""Published JSON: format, nulls, round trips, restartable runs, strict reads."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ballotlens.plans import snapshot
from ballotlens.plans.context import report_context
from ballotlens.schemas import COUNTY_COLUMNS, DAILY_COLUMNS, PRECINCT_COLUMNS, STATEWIDE_COLUMNS
from ballotlens.sources.published import read_json_records, read_published_summary, write_json_array, write_json_object

from tests import fixture_data as fx

RUN_TS = dt.datetime(2026, 3, 11, 7, 0)


def _document(folder):
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1, parts
    with open(parts[0], "rb") as fh:
        return fh.read()


def test_snapshot_writes_every_dataset_and_manifest(spark, scratch):
    tables = fx.tables(spark)
    manifest = snapshot.publish_snapshot(tables, scratch, fx.AS_OF, RUN_TS, source="fixture").collect()[0]
    assert manifest.asDict() == {
        "last_updated": "2026-03-11 07:00",
        "source": "fixture",
        "election_day": "2026-03-31",
        "election": "SPRING",
    }
    precincts = json.loads(_document(f"{scratch}/precincts"))
    assert [list(r) for r in precincts][0] == PRECINCT_COLUMNS
    assert precincts[0]["CountyName"] is None and precincts[0]["PrecinctName"] == "009"
    counties = json.loads(_document(f"{scratch}/counties"))
    assert [r["CountyName"] for r in counties] == ["Alpha", "Beta"]
    assert list(counties[0]) == COUNTY_COLUMNS
    summary = json.loads(_document(f"{scratch}/summary"))
    assert list(summary) == STATEWIDE_COLUMNS and tuple(summary.values()) == fx.STATE
    daily = json.loads(_document(f"{scratch}/daily"))
    assert list(daily[0]) == DAILY_COLUMNS
    assert [d["ReturnDate"] for d in daily] == ["2026-03-06", "2026-03-07", "2026-03-09"]
    for dataset in ("precincts", "counties", "summary", "daily"):
        assert b"voter_id" not in _document(f"{scratch}/{dataset}")


def test_array_round_trip_keeps_order_and_nulls(spark, scratch):
    ctx = report_context(fx.tables(spark), None, fx.AS_OF, fx.FLOOR)
    order = [F.col("CountyName").asc_nulls_first(), F.col("PrecinctName").asc_nulls_first()]
    path = f"{scratch}/precincts"
    write_json_array(ctx.precincts, path, order)
    text = _document(path).decode("utf-8")
    assert '"CountyName":null' in text
    back = read_json_records(spark, path, ctx.precincts.schema)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in ctx.precincts.orderBy(*order).collect()]
    write_json_array(ctx.precincts.limit(0), path, order)
    assert json.loads(_document(path)) == []


def test_restarted_run_publishes_identical_bytes(spark, scratch):
    tables = fx.tables(spark)
    first = snapshot.publish_snapshot_run(tables, f"{scratch}/a", fx.AS_OF, RUN_TS)
    # A stopped attempt, made up: one dataset left with wrong content.
    stale = spark.createDataFrame([("junk",)], "value string")
    again_dir = f"{scratch}/b"
    folder = f"{again_dir}/runs/{snapshot.run_id('SPRING', fx.AS_OF, RUN_TS, 'ballot_records')}"
    stale.write.mode("overwrite").text(f"{folder}/counties")
    # No run has completed there yet, so readers find no pointer.
    assert not os.path.exists(f"{again_dir}/current")
    second = snapshot.publish_snapshot_run(tables, again_dir, fx.AS_OF, RUN_TS)
    for dataset in (*snapshot.DATASETS, snapshot.MANIFEST):
        assert _document(f"{first}/{dataset}") == _document(f"{second}/{dataset}")
    assert snapshot.current_run(spark, again_dir) == second
    counts = {r.dataset: r.rows for r in snapshot.published_row_counts(spark, second).collect()}
    assert counts == {"precincts": 5, "counties": 2, "summary": 1, "daily": 3, "metadata": 1}


def test_strict_summary_read_fails_on_missing_or_fractional_values(spark, scratch):
    good = {c: 1 for c in STATEWIDE_COLUMNS}
    write_json_object(spark.createDataFrame([tuple(good.values())], ", ".join(f"{c} long" for c in good)), f"{scratch}/ok")
    assert read_published_summary(spark, f"{scratch}/ok").count() == 1

    # Made-up broken documents: one key left out, one count that is not an integer.
    missing = dict(good)
    missing.pop("OutCount")
    os.makedirs(f"{scratch}/missing")
    with open(f"{scratch}/missing/part-0.json", "w") as fh:
        json.dump(missing, fh)
    with pytest.raises(Exception, match="OutCount"):
        read_published_summary(spark, f"{scratch}/missing").collect()

    fractional = dict(good, VotedCount=1.5)
    os.makedirs(f"{scratch}/fractional")
    with open(f"{scratch}/fractional/part-0.json", "w") as fh:
        json.dump(fractional, fh)
    with pytest.raises(Exception):
        read_published_summary(spark, f"{scratch}/fractional").collect()
