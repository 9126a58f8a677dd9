"""Session helpers: the size-checked broadcast and partition sizing."""

import datetime as dt

from ballotlens.session import bounded_broadcast, scale_settings, work_dir
from ballotlens.sources.tables import read_tables


def _plan(df):
    return df._jdf.queryExecution().analyzed().toString()


def test_broadcast_only_within_the_bound(spark, small_tables):
    localities = read_tables(spark, small_tables).localities
    assert "broadcast" in _plan(bounded_broadcast(localities)).lower()
    assert "broadcast" not in _plan(bounded_broadcast(localities, max_rows=10)).lower()


def test_scale_settings_cover_the_input():
    tb100 = 100 * 1024**4
    conf = scale_settings(tb100, total_cores=8000)
    parts = int(conf["spark.sql.shuffle.partitions"])
    assert parts * int(conf["spark.sql.files.maxPartitionBytes"]) >= tb100
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(scale_settings(1024, total_cores=8)["spark.sql.shuffle.partitions"]) == 16


def test_work_dir_comes_from_the_session(spark):
    assert work_dir(spark)


def test_times_without_zone_keep_their_hour(spark):
    from ballotlens.session import ntz_literal

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for moment in (dt.datetime(2026, 3, 25, 7, 30), "2026-03-25 07:30:00"):
            row = spark.range(1).select(ntz_literal(moment).cast("string").alias("t")).first()
            assert row.t == "2026-03-25 07:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
