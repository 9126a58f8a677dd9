"""Precinct summary and daily series kept current while ballot records stream in.

A voter's winning record can change when a later record arrives, so the
reports cannot simply add new ballots: each micro-batch

1. updates the latest receipt per election (which picks the active election),
2. finds the new winner for every (election, voter) the batch touches, from
   the batch's candidates and the stored current winner,
3. turns each changed winner into contributions: -1 for the old winner's
   report rows and +1 for the new one's,
4. adds those deltas to the stored aggregates (keyed by election and
   geography, or election and day), so counts can go down as well as up.

State lives in tables under ``state_dir``. Winners form an append-only log
(one folder per batch with the winners that changed), compacted every
``compact_every`` batches into a base holding each key's current winner, so
a batch reads one base and a bounded tail of the log. Aggregates and
election activity are small and stored whole per batch. A batch writes only
folders named by its own id and then a commit mark, so a batch replayed
after a stop overwrites exactly what it wrote before, and readers use the
last committed batch. Per batch, the new records are processed once, the
stored winners are read as one compacted row per (election, voter) plus a
bounded log tail (a columnar scan semi-joined to the touched keys), and the
aggregates are small; nothing re-reads the record history.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ballotlens.operators import daily as daily_ops
from ballotlens.operators import summaries
from ballotlens.operators.election import rank_elections
from ballotlens.operators.resolve import dedupe_ballots, join_voter_rows, with_geography
from ballotlens.operators.skew import hot_keys
from ballotlens.plans.history import all_live_ballots
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.schemas import DAILY_COLUMNS, DAILY_MEASURES, PRECINCT_COLUMNS, SUMMARY_MEASURES
from ballotlens.sources.tables import read_or_empty
from ballotlens.streaming.source import (
    ballot_stream,
    commit_version,
    latest_version,
    null_safe_keys,
    run_available,
)

KEYS = ["election", "voter_id"]
WINNER_COLUMNS = ["election", "voter_id", "status", "receipt_ts", "ongoing", "locality", "precinct", "loaded_at"]
WINNER_SCHEMA = StructType(
    [
        StructField("election", StringType()),
        StructField("voter_id", LongType()),
        StructField("status", StringType()),
        StructField("receipt_ts", TimestampNTZType()),
        StructField("ongoing", StringType()),
        StructField("locality", StringType()),
        StructField("precinct", StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("batch", LongType()),
    ]
)
ACTIVITY_SCHEMA = StructType(
    [
        StructField("election", StringType()),
        StructField("latest_receipt", TimestampNTZType()),
        StructField("records", LongType()),
    ]
)
BASE_MARKS = StructType([StructField("done", BooleanType()), StructField("batch", LongType())])
PRECINCT_KEYS = ["election", "CountyName", "PrecinctName"]
PRECINCT_STATE = StructType(
    [StructField(k, StringType()) for k in PRECINCT_KEYS]
    + [StructField(m, LongType()) for m in [*SUMMARY_MEASURES, "_rows"]]
)
DAILY_KEYS = ["election", "ReturnDate"]
LAST_DAY = dt.date(9999, 12, 31)
DAILY_STATE = StructType(
    [StructField("election", StringType()), StructField("ReturnDate", DateType())]
    + [StructField(m, LongType()) for m in DAILY_MEASURES]
)


@dataclass
class IncrementalReports:
    """Winner tracking and report aggregates for a ballot stream."""

    spark: SparkSession
    state_dir: str
    voters: DataFrame
    localities: DataFrame
    calendar: DataFrame
    as_of: dt.date
    rules: Rules = field(default=DEFAULT_RULES)
    reports: tuple[str, ...] = ("precincts", "daily")
    compact_every: int = 16

    # ---- storage layout
    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.state_dir}/{name}"
        return base if batch_id is None else f"{base}/batch={batch_id}"

    def _committed_before(self, batch_id: int) -> int | None:
        """The last batch before ``batch_id`` whose outputs are all committed."""
        marks = read_or_empty(self.spark, self._path("commits"), BASE_MARKS)
        return marks.filter(F.col("batch") < batch_id).agg(F.max("batch").alias("b")).first()["b"]

    def _version(self, name: str, schema: StructType, batch_id: int | None) -> DataFrame:
        """A stored table as of a committed batch (empty before the first)."""
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return read_or_empty(self.spark, self._path(name, batch_id), schema)

    # ---- contributions of winner rows to each report
    @cached_property
    def _hot_voters(self) -> list:
        # The voter file is fixed for the run, so its hot ids are found once.
        return hot_keys(self.voters, "voter_id")

    def _attached(self, winners: DataFrame) -> DataFrame:
        return join_voter_rows(winners, self.voters, self.rules, self._hot_voters)

    def _precinct_rows(self, winners: DataFrame, sign: int) -> DataFrame:
        geo = with_geography(self._attached(winners), self.localities)
        agg = summaries.precinct_summary(geo, self.rules, keys=tuple(PRECINCT_KEYS), row_count="_rows")
        return agg.select(*PRECINCT_KEYS, *[(F.col(m) * sign).alias(m) for m in [*SUMMARY_MEASURES, "_rows"]])

    def _daily_rows(self, winners: DataFrame, sign: int) -> DataFrame:
        # Stored by receipt day; the cut-off and the floor are applied on reading, so neither is part of the state.
        returned = daily_ops.returned_ballots(self._attached(winners), LAST_DAY, None, self.rules, keep=("election",))
        per_day = returned.groupBy(*DAILY_KEYS).agg(*daily_ops._daily_aggs())
        return per_day.select(*DAILY_KEYS, *[(F.col(m) * sign).alias(m) for m in DAILY_MEASURES])

    @staticmethod
    def _merge(prev: DataFrame, delta: DataFrame, keys: list[str], measures: list[str], alive: str) -> DataFrame:
        both = prev.select(*keys, *measures).unionByName(delta.select(*keys, *measures))
        summed = both.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        return summed.filter(F.col(alive) > 0)

    # ---- one micro-batch
    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        prev_id = self._committed_before(batch_id)
        with ThreadPoolExecutor(max_workers=1) as pool:
            # 1. election activity, over every record (void ones included), written alongside
            activity_written = pool.submit(self._write_activity, batch, batch_id, prev_id)

            # 2. new winners of the touched (election, voter) keys
            candidates = dedupe_ballots(all_live_ballots(batch, self.rules), self.rules, keys=tuple(KEYS)).select(
                *WINNER_COLUMNS
            ).persist()
            if prev_id is None:
                # Nothing stored yet: every candidate is a new winner and none is replaced.
                old = spark.createDataFrame([], candidates.schema)
                changed = candidates
            else:
                touched = candidates.select(*KEYS)
                log = self._winner_history(batch_id)
                logged = log.join(touched, null_safe_keys(log, touched, KEYS), "left_semi")
                latest = Window.partitionBy(*KEYS).orderBy(F.col("batch").desc())
                old = (
                    logged.withColumn("_n", F.row_number().over(latest))
                    .filter(F.col("_n") == 1)
                    .select(*WINNER_COLUMNS)
                    .persist()
                )
                new = dedupe_ballots(old.unionByName(candidates), self.rules, keys=tuple(KEYS)).select(*WINNER_COLUMNS)
                changed = new.join(old, null_safe_keys(new, old, WINNER_COLUMNS), "left_anti").persist()
            replaced = old.join(changed, null_safe_keys(old, changed, KEYS), "left_semi")
            changed.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
                self._path("winners", batch_id)
            )

            # 3-4. report deltas folded into the stored aggregates
            if "precincts" in self.reports:
                precinct_delta = self._precinct_rows(changed, 1).unionByName(self._precinct_rows(replaced, -1))
                precincts = self._merge(
                    self._version("precincts", PRECINCT_STATE, prev_id),
                    precinct_delta,
                    PRECINCT_KEYS,
                    [*SUMMARY_MEASURES, "_rows"],
                    "_rows",
                )
                precincts.write.mode("overwrite").parquet(self._path("precincts", batch_id))
            if "daily" in self.reports:
                daily_delta = self._daily_rows(changed, 1).unionByName(self._daily_rows(replaced, -1))
                daily = self._merge(
                    self._version("daily", DAILY_STATE, prev_id),
                    daily_delta,
                    DAILY_KEYS,
                    DAILY_MEASURES,
                    "TotalReturned",
                )
                daily.write.mode("overwrite").parquet(self._path("daily", batch_id))
            if batch_id > 0 and batch_id % self.compact_every == 0:
                self._compact(batch_id)
            activity_written.result()
        commit_version(spark, self._path("commits"), batch_id)
        for df in (candidates, old, changed):
            df.unpersist()

    def _write_activity(self, batch: DataFrame, batch_id: int, prev_id: int | None) -> None:
        seen = batch.filter(F.col("election").isNotNull()).groupBy("election").agg(
            F.max("receipt_ts").alias("latest_receipt"), F.count(F.lit(1)).alias("records")
        )
        activity = (
            self._version("activity", ACTIVITY_SCHEMA, prev_id)
            .unionByName(seen)
            .groupBy("election")
            .agg(F.max("latest_receipt").alias("latest_receipt"), F.sum("records").cast("bigint").alias("records"))
        )
        activity.write.mode("overwrite").parquet(self._path("activity", batch_id))

    # ---- winner log and its compaction
    def _latest_base(self, before: int) -> int | None:
        """Newest complete compaction strictly before batch ``before``."""
        marks = read_or_empty(self.spark, self._path("base_commits"), BASE_MARKS)
        return marks.filter(F.col("batch") < before).agg(F.max("batch").alias("b")).first()["b"]

    def _winner_history(self, batch_id: int) -> DataFrame:
        """Winner rows from the newest base before ``batch_id`` and the log after it."""
        log = read_or_empty(self.spark, self._path("winners"), WINNER_SCHEMA).filter(F.col("batch") < batch_id)
        base_id = self._latest_base(batch_id)
        if base_id is None:
            return log
        base = read_or_empty(self.spark, self._path("base", base_id), WINNER_SCHEMA)
        # The base already holds every key's winner as of ``base_id``; pruned by the
        # ``batch`` partition filter, the log adds only later changes.
        return base.unionByName(log.filter(F.col("batch") > base_id))

    def _compact(self, batch_id: int) -> None:
        """Write each key's current winner (as of this batch) as a new base."""
        history = self._winner_history(batch_id + 1)
        latest = Window.partitionBy(*KEYS).orderBy(F.col("batch").desc())
        current = history.withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") == 1).drop("_n")
        current.select(*WINNER_SCHEMA.fieldNames()).write.mode("overwrite").parquet(self._path("base", batch_id))
        commit_version(self.spark, self._path("base_commits"), batch_id)

    # ---- reading the current reports
    def _current(self, name: str, schema: StructType) -> DataFrame:
        version = latest_version(self.spark, self._path("commits"))
        if version is None:
            return self.spark.createDataFrame([], schema)
        return read_or_empty(self.spark, self._path(name, version), schema)

    def active_election(self) -> str | None:
        row = rank_elections(self._current("activity", ACTIVITY_SCHEMA)).select("election").first()
        return None if row is None else row["election"]

    def precinct_summary(self) -> DataFrame:
        name = self.active_election()
        rows = self._current("precincts", PRECINCT_STATE).filter(F.col("election") == F.lit(name))
        return summaries.sort_geography(rows.select(*PRECINCT_COLUMNS))

    def daily_returns(self) -> DataFrame:
        name = self.active_election()
        rows = self._current("daily", DAILY_STATE).filter(F.col("election") == F.lit(name))
        rows = rows.filter(F.col("ReturnDate") < F.lit(self.as_of))
        floors = self.calendar.filter(F.col("election") == F.lit(name)).select("early_start")
        floor = floors.agg(F.max("early_start")).first()[0]
        if floor is not None:
            rows = rows.withColumn("ReturnDate", F.greatest("ReturnDate", F.lit(floor)))
        rows = rows.groupBy("ReturnDate").agg(*[F.sum(m).cast("bigint").alias(m) for m in DAILY_MEASURES])
        out = daily_ops.with_running_totals(rows).withColumn(
            "DayOfWeek", daily_ops.weekday_name("ReturnDate")
        )
        return out.select(*DAILY_COLUMNS).orderBy("ReturnDate")

    def run(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Process everything available from ``source``, resuming from ``checkpoint``."""
        stream = ballot_stream(self.spark, source, max_files_per_trigger)
        run_available(stream.writeStream.foreachBatch(self.process), checkpoint)
