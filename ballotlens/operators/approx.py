"""Approximate aggregates with bounded memory per group.

HyperLogLog++ sketches for distinct counts and quantile sketches for lag
percentiles keep each group's state small however many records it holds, and
merge map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_voters_by_locality(ballots: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct voter ids per non-NULL locality, all elections."""
    return (
        ballots.filter(F.col("locality").isNotNull())
        .groupBy("locality")
        .agg(F.approx_count_distinct("voter_id", rsd).cast("double").alias("voters_est"))
    )


def load_lag_hours() -> F.Column:
    """Hours from receipt to load, negative for receipts dated after loading."""
    return F.timestamp_diff("MICROSECOND", F.col("receipt_ts"), F.col("loaded_at")) / F.lit(3_600_000_000.0)


def approx_load_lag_quantiles(ballots: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per election: exact row count and approximate p50, p90, p99 of load lag."""
    q = F.percentile_approx(load_lag_hours(), [0.5, 0.9, 0.99], accuracy)
    return (
        ballots.filter(F.col("receipt_ts").isNotNull() & F.col("election").isNotNull())
        .groupBy("election")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "election",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def top_precincts(live: DataFrame, share: float = 0.005) -> DataFrame:
    """Ballot precinct strings holding at least ``share`` of the live records.

    Counts are exact: the per-precinct aggregation combines map-side, so its
    shuffle carries one row per precinct per task, and the number of
    precinct strings is bounded by geography, not by records. Exact counts
    meet any error bound a heavy-hitter sketch would give.
    """
    counts = live.groupBy("precinct").agg(F.count(F.lit(1)).alias("records_est"))
    total = F.sum("records_est").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .filter(F.col("records_est") >= F.lit(share) * F.col("_total"))
        .select("precinct", "records_est")
    )
