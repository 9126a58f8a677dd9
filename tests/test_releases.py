"""Numbered releases: readers keep a complete set, live refreshes survive stops, changes are listed figure by figure."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ballotlens.plans import snapshot
from ballotlens.plans.context import report_context
from ballotlens.schemas import BALLOT_RECORDS, COUNTY_COLUMNS, DAILY_COLUMNS, PRECINCT_COLUMNS, STATEWIDE_COLUMNS
from ballotlens.streaming.live import LiveRefresh

from tests import fixture_data as fx

RUN_TS = dt.datetime(2026, 3, 11, 7, 0)


def published(spark, folder):
    return {name: sorted(map(tuple, t.collect()), key=str) for name, t in snapshot.read_published_set(spark, folder).items()}


def test_readers_keep_the_last_complete_set(spark, scratch, monkeypatch):
    tables = fx.tables(spark)
    assert snapshot.current_run(spark, scratch) is None
    first = snapshot.publish_snapshot_run(tables, scratch, fx.AS_OF, RUN_TS)
    seen = []
    write = snapshot.write_json_object

    def watched(df, path):
        seen.append(snapshot.current_run(spark, scratch))
        if path.endswith(snapshot.MANIFEST) and len(seen) > 2:
            raise OSError("made-up fault before the manifest")
        write(df, path)

    monkeypatch.setattr(snapshot, "write_json_object", watched)
    second = snapshot.publish_snapshot_run(tables, scratch, fx.AS_OF, RUN_TS)
    assert set(seen) == {first} and snapshot.current_run(spark, scratch) == second
    with pytest.raises(OSError):
        snapshot.publish_snapshot_run(tables, scratch, fx.AS_OF, RUN_TS)
    assert snapshot.current_run(spark, scratch) == second
    assert snapshot.current_release(spark, scratch)["number"] == 2


def test_published_reports_equal_the_voter_level_ones(spark, scratch):
    tables = fx.tables(spark, localities=[*fx.LOCALITIES, ("NOWHERE", "Alpha"), ("NOWHERE", "Beta")])
    ctx = report_context(tables, None, fx.AS_OF)
    found = published(spark, snapshot.publish_snapshot_run(tables, scratch, fx.AS_OF, RUN_TS))
    expected = {
        "precincts": ctx.precincts.select(PRECINCT_COLUMNS),
        "counties": ctx.counties().select(COUNTY_COLUMNS),
        "summary": ctx.statewide().select(STATEWIDE_COLUMNS),
        "daily": ctx.daily().select(DAILY_COLUMNS),
    }
    assert found == {name: sorted(map(tuple, t.collect()), key=str) for name, t in expected.items()}


def test_checkpoint_of_a_publish_holds_no_voter(spark):
    from ballotlens.operators.summaries import ballot_counts

    counts = ballot_counts(report_context(fx.tables(spark), None, fx.AS_OF).attached)
    assert not {"voter_id", "voter_file_id"} & set(counts.columns)


@pytest.mark.parametrize("files_at_once, publish_every", [(1, 1), (2, 10)])
def test_live_refresh_ends_where_one_publish_does(spark, scratch, files_at_once, publish_every):
    rows = fx.ballot_rows()
    rows.append((18, "", "Marked", dt.datetime(2026, 3, 1), "False", "ALPHA CO", "001", fx.LOADED))
    feed = lambda part, name: spark.createDataFrame(part, BALLOT_RECORDS).coalesce(1).write.parquet(f"{scratch}/feed/{name}")
    tables = fx.tables(spark)
    live = LiveRefresh(tables, f"{scratch}/state", f"{scratch}/live", fx.AS_OF, RUN_TS, publish_every=publish_every)
    for k in range(3):
        feed(rows[k::6], k)
    first = live.run(spark, f"{scratch}/feed/*", files_at_once)
    assert live.run(spark, f"{scratch}/feed/*", files_at_once) == first
    for k in range(3, 6):
        feed(rows[k::6] + rows[:4], k)
    # A made-up stop: the records are stored, but the run ends before it publishes them.
    stopped = replace(live, publish_every=10**9)
    stopped.publish = lambda *_: (_ for _ in ()).throw(OSError("made-up fault"))
    with pytest.raises(OSError):
        stopped.run(spark, f"{scratch}/feed/*", files_at_once)
    assert snapshot.current_run(spark, f"{scratch}/live") == first
    folder = live.run(spark, f"{scratch}/feed/*", files_at_once)
    whole = replace(tables, ballots=spark.createDataFrame(rows, BALLOT_RECORDS))
    assert published(spark, folder) == published(spark, snapshot.publish_snapshot_run(whole, f"{scratch}/once", fx.AS_OF, RUN_TS))
    totals = {r.dataset: (r.records, r.returned, r.outstanding) for r in snapshot.published_totals(spark, folder).collect()}
    assert totals == {"precincts": (5, 7, 3), "counties": (2, 6, 3), "summary": (1, 7, 3), "daily": (3, 6, None)}


def test_changes_between_two_refreshes(spark, scratch):
    late = [r[0] in (9, 10, 16) for r in fx.BALLOTS]
    rows = [(*r[:7], fx.LOADED + dt.timedelta(days=30 * is_late)) for r, is_late in zip(fx.ballot_rows(), late, strict=True)]
    tables = replace(fx.tables(spark), ballots=spark.createDataFrame(rows, BALLOT_RECORDS))
    found = snapshot.publish_and_compare(tables, scratch, fx.AS_OF, RUN_TS)
    assert found.columns == ["dataset", "CountyName", "PrecinctName", "ReturnDate", "measure", "before", "after"]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in found.collect()}

    early = replace(tables, ballots=tables.ballots.filter(F.col("loaded_at") < F.lit("2026-03-31").cast("timestamp_ntz")))
    figures = []
    for side in (early, tables):
        ctx, values = report_context(side, "SPRING", fx.AS_OF), {}
        for name, table in {"precincts": ctx.precincts, "counties": ctx.counties(), "summary": ctx.statewide(), "daily": ctx.daily()}.items():
            for r in table.drop("DayOfWeek").collect():
                row = r.asDict()
                keys = tuple(row.pop(k, None) for k in ("CountyName", "PrecinctName", "ReturnDate"))
                values |= {(name, *keys, measure): value for measure, value in row.items()}
        figures.append(values)
    before, after = figures
    expected = {k: (before.get(k), after.get(k)) for k in before | after if before.get(k) != after.get(k)}
    assert found == expected and ("precincts", None, "009", None, "RepOutCount") in found
    assert snapshot.current_release(spark, scratch)["number"] == 2
    assert snapshot.publish_and_compare(tables, scratch, fx.AS_OF, RUN_TS, dt.datetime(2027, 1, 1)).count() == 0
    with pytest.raises(ValueError, match="cutoff"):
        snapshot.publish_and_compare(tables, scratch, fx.AS_OF, RUN_TS, election="AUTUMN")
