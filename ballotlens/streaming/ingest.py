"""Continuous ingestion of ballot records into the election-partitioned table.

Each micro-batch drops exact repeats within itself, then anti-joins the
stored rows that could repeat it (same elections, load times within the
batch's range: partition pruning plus Parquet min/max skipping), and appends
only what is new. A replayed batch after a stop therefore adds nothing
twice, and a row repeated across batches is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.schemas import BALLOT_RECORDS
from ballotlens.session import ntz_literal
from ballotlens.sources.loaders import split_ballots
from ballotlens.sources.tables import stored_ballots
from ballotlens.streaming.source import ballot_stream, null_safe_keys, run_available

COLUMNS = BALLOT_RECORDS.fieldNames()


def new_rows(spark: SparkSession, kept: DataFrame, table_path: str) -> DataFrame:
    """Rows of ``kept`` (already distinct) not yet in the stored table."""
    bounds = kept.agg(
        F.collect_set("election").alias("elections"),
        F.min("loaded_at").alias("lo"),
        F.max("loaded_at").alias("hi"),
    ).first()
    if not bounds["elections"]:
        return kept.limit(0)
    nearby = stored_ballots(spark, table_path).filter(
        F.col("election").isin(*bounds["elections"])
        & F.col("loaded_at").between(ntz_literal(bounds["lo"]), ntz_literal(bounds["hi"]))
    )
    return kept.join(nearby, null_safe_keys(kept, nearby, COLUMNS), "left_anti")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str) -> None:
    """Store one micro-batch: new distinct named rows appended, unnamed rows quarantined."""
    batch = batch.persist()
    try:
        kept, quarantined = split_ballots(batch)
        fresh = new_rows(spark, kept.persist(), table_path)
        fresh.write.mode("append").partitionBy("election").parquet(table_path)
        # Quarantine is written per batch id, so a replay overwrites its own rows.
        quarantined.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        kept.unpersist()
    finally:
        batch.unpersist()


def stream_ingest_ballots(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest everything available from ``source`` and return the stored table."""
    stream = ballot_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(spark, df, bid, table_path, quarantine_path)
    )
    run_available(writer, checkpoint)
    return stored_ballots(spark, table_path)
