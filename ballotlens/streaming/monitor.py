"""Feed monitoring streams: hourly arrivals and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from ballotlens.operators.approx import load_lag_hours
from ballotlens.rules import DEFAULT_RULES, Rules
from ballotlens.sources.tables import read_or_empty
from ballotlens.streaming.source import (
    ballot_stream,
    commit_version,
    latest_version,
    run_available,
)

HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("election", StringType()),
        StructField("records", LongType()),
        StructField("received", LongType()),
        StructField("void", LongType()),
    ]
)


def hourly_arrivals(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records, received records and void records per load hour and election.

    Works on a batch or a stream. No watermark: every record counts however
    late it arrives; the state is one row per hour and election, bounded by
    the time span, not by the number of records.
    """
    status = F.col("status")
    void = status.isNotNull() & status.isin(*rules.void_statuses)
    return records.groupBy(F.window("loaded_at", "1 hour").start.alias("window_start"), "election").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("receipt_ts").alias("received"),
        F.count_if(void).alias("void"),
    )


def stream_hourly_arrivals(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the hourly arrival counts current; return the latest complete counts.

    Each batch's full (small) result is stored as a version named by its
    batch id and then committed, so a replayed batch overwrites its own
    version and readers only see committed ones.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.select(*HOURLY_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{out_dir}/versions/batch={batch_id}")
        commit_version(spark, f"{out_dir}/commits", batch_id)

    agg = hourly_arrivals(ballot_stream(spark, source, max_files_per_trigger))
    run_available(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    version = latest_version(spark, f"{out_dir}/commits")
    if version is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return read_or_empty(spark, f"{out_dir}/versions/batch={version}", HOURLY_SCHEMA)


LATE_SCHEMA = StructType(
    [
        StructField("voter_id", LongType()),
        StructField("election", StringType()),
        StructField("status", StringType()),
        StructField("receipt_ts", TimestampNTZType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("lag_hours_actual", DoubleType()),
    ]
)


def late_records(records: DataFrame, lag_hours: float = 48.0) -> DataFrame:
    """Records loaded more than ``lag_hours`` after receipt (batch or stream)."""
    lag = load_lag_hours()
    return records.filter(F.col("receipt_ts").isNotNull() & (lag > F.lit(float(lag_hours)))).select(
        "voter_id", "election", "status", "receipt_ts", "loaded_at", lag.alias("lag_hours_actual")
    )


def stream_late_records(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    lag_hours: float = 48.0,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append late records to a Parquet sink (exactly once) and return them."""
    flagged = late_records(ballot_stream(spark, source, max_files_per_trigger), lag_hours)
    run_available(flagged.writeStream.format("parquet").option("path", out_dir), checkpoint)
    return read_or_empty(spark, out_dir, LATE_SCHEMA)


# Reference SQL (DuckDB dialect) for the final results of the streams.
HOURLY_ARRIVALS_SQL = """
SELECT date_trunc('hour', loaded_at) AS window_start, election, count(*) AS records,
       count(receipt_ts) AS received,
       count(*) FILTER (WHERE status IN ('Deleted', 'Not Issued')) AS void
FROM ballot_records GROUP BY 1, 2"""

LATE_RECORDS_SQL = """
SELECT voter_id, election, status, receipt_ts, loaded_at,
       (epoch_us(loaded_at) - epoch_us(receipt_ts)) / 3600000000.0 AS lag_hours_actual
FROM ballot_records
WHERE receipt_ts IS NOT NULL
  AND (epoch_us(loaded_at) - epoch_us(receipt_ts)) / 3600000000.0 > 48"""
