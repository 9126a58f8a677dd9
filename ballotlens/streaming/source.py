"""The ballot record stream and helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ballotlens.schemas import BALLOT_RECORDS


def ballot_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ballot records arriving as Parquet files under ``source`` (a folder or glob).

    The declared schema is applied to the stream; files are taken in
    arrival order, ``max_files_per_trigger`` at a time when given.
    """
    reader = spark.readStream.schema(BALLOT_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many batches as needed, then stop.

    Progress is kept in ``checkpoint``; starting again resumes from it.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    """Join condition matching ``keys`` with NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def latest_version(spark: SparkSession, commits_path: str) -> int | None:
    """The highest committed batch id recorded under ``commits_path``."""
    try:
        marks = spark.read.parquet(commits_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return marks.agg(F.max("batch").alias("b")).first()["b"]


def commit_version(spark: SparkSession, commits_path: str, batch_id: int) -> None:
    """Record that every output of ``batch_id`` is complete (a ``batch=`` folder)."""
    spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(
        f"{commits_path}/batch={batch_id}"
    )
