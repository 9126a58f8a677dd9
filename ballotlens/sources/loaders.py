"""Ingest the input tables into stored, declared-schema tables.

Loaders read with the declared schema (never an inferred one), keep values
unchanged apart from documented fixes, and replace the stored table on a
re-run, so running one twice adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlens.functions import score_or_null
from ballotlens.operators.quality import duplicate_locality_keys
from ballotlens.schemas import BALLOT_RECORDS, LOCALITY_MAP, VOTER_FILE
from ballotlens.sources.tables import stored_ballots

MISSING_ELECTION = "missing election"


@dataclass
class LoadResult:
    table: DataFrame
    report: DataFrame | None = None
    quarantine: DataFrame | None = None


def read_declared(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def split_ballots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records kept once each, records quarantined for a missing election).

    Exact repeats collapse in a hash aggregation over all columns, which
    combines map-side, so even a hot group of copies costs one row per task.
    """
    kept = raw.filter(F.col("election").isNotNull()).dropDuplicates()
    quarantined = raw.filter(F.col("election").isNull()).withColumn("reason", F.lit(MISSING_ELECTION))
    return kept, quarantined


def load_ballot_records(spark: SparkSession, source: str, table_path: str, quarantine_path: str) -> LoadResult:
    """Store the ballot list partitioned by election, quarantining unnamed rows.

    Values pass unchanged: no trimming, case folding or status mapping. The
    table and the quarantine are replaced on each run.
    """
    raw = read_declared(spark, source, BALLOT_RECORDS)
    kept, quarantined = split_ballots(raw)
    kept.write.mode("overwrite").partitionBy("election").parquet(table_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return LoadResult(stored_ballots(spark, table_path), quarantine=spark.read.parquet(quarantine_path))


def voter_key_report(voters: DataFrame) -> DataFrame:
    """One row: input rows, distinct voter ids, voter ids listed more than once."""
    per_id = voters.groupBy("voter_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("voter_id").alias("distinct_voter_ids"),
        F.count_if(F.col("n") > 1).alias("repeated_voter_ids"),
    )


def load_voter_file(spark: SparkSession, source: str, table_path: str, report_path: str) -> LoadResult:
    """Store the voter file with NaN scores as NULL; every row kept.

    Repeated rows and voter ids stay, because the reports count every voter
    row that matches a ballot. The key report is written beside the table.
    """
    raw = read_declared(spark, source, VOTER_FILE)
    cleaned = raw.withColumn("support_score", score_or_null("support_score"))
    cleaned.write.mode("overwrite").parquet(table_path)
    table = read_declared(spark, table_path, VOTER_FILE)
    voter_key_report(table).write.mode("overwrite").parquet(report_path)
    return LoadResult(table, report=spark.read.parquet(report_path))


def load_locality_map(spark: SparkSession, source: str, table_path: str, report_path: str) -> LoadResult:
    """Store the crosswalk unchanged and report localities listed more than once."""
    raw = read_declared(spark, source, LOCALITY_MAP)
    raw.write.mode("overwrite").parquet(table_path)
    table = read_declared(spark, table_path, LOCALITY_MAP)
    duplicate_locality_keys(table).write.mode("overwrite").parquet(report_path)
    return LoadResult(table, report=spark.read.parquet(report_path))


# Reference SQL (DuckDB dialect) for what each loader stores.
LOAD_BALLOT_RECORDS_SQL = """
SELECT DISTINCT voter_id, election, status, receipt_ts, ongoing, locality, precinct, loaded_at
FROM ballot_records WHERE election IS NOT NULL"""

LOAD_VOTER_FILE_SQL = """
SELECT voter_id, voter_file_id, county, precinct, party_code,
       CASE WHEN isnan(support_score) THEN NULL ELSE support_score END AS support_score, updated_at
FROM voter_file"""

LOAD_LOCALITY_MAP_SQL = "SELECT locality, county FROM locality_map"


def store_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    buckets: int,
    key: str = "voter_id",
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Store ``df`` as a catalog table bucketed (and sorted) by ``key`` at ``path``.

    When the ballot list and the voter file are both stored this way with
    the same number of buckets, the per-voter dedupe and the voter join read
    data already clustered by voter id: neither needs a shuffle, on every
    refresh. Pick ``buckets`` so one bucket of the larger table is a few
    hundred megabytes. Without a shuffle there is also no pre-shuffle group
    limit, so a voter id holding a large share of rows would make its bucket
    one big task: check ``operators.skew.hot_keys`` first and keep the
    shuffled layout when it finds any.
    """
    writer = df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
