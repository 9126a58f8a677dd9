"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when it holds at most this many rows; beyond it the
# join falls back to a shuffle join that adaptive execution may still re-plan.
BROADCAST_MAX_ROWS = 100_000


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and stream progress there, so it must
    be storage every executor reaches (HDFS, an object store, a shared mount).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return work_dir(spark)


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for tables a job stores, keyed by the input folder it read."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/ballotlens/{key}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def today(spark: SparkSession) -> dt.date:
    """The current date as Spark's date functions see it, in the session's time zone."""
    return spark.range(1).select(F.current_date()).first()[0]


def ntz_literal(moment: dt.datetime | str | None) -> Column:
    """A time without zone. Passed as text: Spark shifts Python datetimes by the session's time zone."""
    text = moment.isoformat(sep=" ") if isinstance(moment, dt.datetime) else moment
    return F.lit(text).cast("timestamp_ntz")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small.

    The count is one cheap action on a dimension table. When the table has
    grown past ``max_rows`` it is returned unmarked and joined by shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Target bytes per task for scans and shuffles: large enough to keep task
# overhead small, small enough to sort and aggregate in memory on one core.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark settings sized for reading ``input_bytes`` on ``total_cores`` cores.

    Scan splits and post-shuffle partitions aim at ``target_bytes`` each, the
    initial shuffle partition count covers the input at that size (at least
    two waves of the cluster's cores), and adaptive execution coalesces small
    partitions and splits skewed ones at run time.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }

