"""Published JSON datasets: write them as single JSON documents, read them back.

A dataset is a folder holding exactly one JSON document (one part file), the
form a Spark writer gives on any shared storage. Tables become an array of
records in row order with keys in column order; one-row results become a
single object. NULL fields are written as ``null``, never left out.

Only aggregated report tables are published. Their size follows geography
and days, not ballots, which is what makes a single ordered file affordable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ballotlens.schemas import STATEWIDE_COLUMNS

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _record(df: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), _JSON_OPTIONS)


def json_array_lines(df: DataFrame, order: list[Column]) -> DataFrame:
    """Lines of a JSON array document: '[', one record per line, ']'.

    Row positions come from a window over the whole (small, aggregated)
    table; every record but the last carries the separating comma.
    """
    w = Window.orderBy(*order)
    numbered = df.select(
        _record(df).alias("_json"),
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
    )
    body = numbered.select(
        F.col("_pos").cast("long").alias("pos"),
        F.when(F.col("_pos") < F.col("_n"), F.concat(F.col("_json"), F.lit(",")))
        .otherwise(F.col("_json"))
        .alias("value"),
    )
    spark = df.sparkSession
    edges = spark.createDataFrame([(0, "["), (2**62, "]")], "pos long, value string")
    return edges.unionByName(body)


def write_json_array(df: DataFrame, path: str, order: list[Column]) -> None:
    """Write ``df`` as one JSON array document in ``order``, replacing ``path``."""
    lines = json_array_lines(df, order)
    lines.repartition(1).sortWithinPartitions("pos").select("value").write.mode("overwrite").text(path)


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row result as a single JSON object, replacing ``path``."""
    df.select(_record(df).alias("value")).repartition(1).write.mode("overwrite").text(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a published dataset (array or object) with a declared schema.

    Malformed documents and values of the wrong type fail the read.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
        .select(*schema.fieldNames())
    )


def require_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail at run time when any of ``columns`` is NULL (a missing key)."""
    return df.select(
        *[
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"published value missing: {c}")))
            .otherwise(F.col(c))
            .alias(c)
            for c in columns
        ]
    )


STATEWIDE_SCHEMA = StructType([StructField(c, LongType()) for c in STATEWIDE_COLUMNS])


def read_published_summary(spark: SparkSession, path: str) -> DataFrame:
    """The published statewide summary as one row of seventeen bigint columns.

    A missing key or a value that is not an integer fails the job instead of
    giving NULL.
    """
    return require_present(read_json_records(spark, path, STATEWIDE_SCHEMA), STATEWIDE_COLUMNS)
