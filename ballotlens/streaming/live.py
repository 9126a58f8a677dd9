"""Keep the published datasets in step with the ballot feed.

Arriving records go into the stored ballot table; from there the four datasets are
published again as numbered releases, so readers always find one complete set. A
release names the last batch that it covers. After a stop, the next run goes on
from the stored progress and publishes whatever no release covers yet.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ballotlens.plans.snapshot import current_release, publish_snapshot_run
from ballotlens.sources.tables import Tables, stored_ballots
from ballotlens.streaming.ingest import ingest_batch
from ballotlens.streaming.source import ballot_stream, commit_version, latest_version, run_available

# A full refresh reads the whole stored table, so a long backlog is not published at every batch.
PUBLISH_EVERY = 10


@dataclass
class LiveRefresh:
    """``tables`` gives the inputs that do not stream; its ballots are not read."""

    tables: Tables
    state_dir: str
    out_dir: str
    as_of: dt.date
    run_ts: dt.datetime
    source: str = "ballot_records"
    publish_every: int = PUBLISH_EVERY

    @property
    def _stored(self) -> str:
        return f"{self.state_dir}/ballot_records"

    def publish(self, spark: SparkSession, batch_id: int) -> str:
        """Publish the stored table as it is after ``batch_id``."""
        tables = replace(self.tables, ballots=stored_ballots(spark, self._stored))
        return publish_snapshot_run(tables, self.out_dir, self.as_of, self.run_ts, self.source, batch=batch_id)

    def _covered(self, spark: SparkSession) -> int:
        release = current_release(spark, self.out_dir)
        return -1 if release is None or release["batch"] is None else release["batch"]

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch. Taking it again after a stop changes nothing."""
        spark = batch.sparkSession
        ingest_batch(spark, batch, batch_id, self._stored, f"{self.state_dir}/quarantine")
        commit_version(spark, f"{self.state_dir}/ingested", batch_id)
        if batch_id - self._covered(spark) >= self.publish_every and not stored_ballots(spark, self._stored).isEmpty():
            self.publish(spark, batch_id)

    def run(self, spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> str:
        """Take in all records that have arrived, publish them, and return the newest set's folder.

        Without any named record there is no active election and nothing to publish: an error.
        """
        stream = ballot_stream(spark, source, max_files_per_trigger)
        run_available(stream.writeStream.foreachBatch(self.take_batch), f"{self.state_dir}/_progress")
        last = latest_version(spark, f"{self.state_dir}/ingested")
        if last is None or last > self._covered(spark):
            return self.publish(spark, -1 if last is None else last)
        return current_release(spark, self.out_dir)["path"]
