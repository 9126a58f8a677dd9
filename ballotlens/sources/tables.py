"""Read the input tables with their declared schemas.

A table named ``name`` lives at ``{base}/{name}.parquet``, which may be a single
Parquet file or a folder of them (for example the election-partitioned ballot
table written by the loaders).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotlens.schemas import BALLOT_RECORDS, TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, never an inferred one."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base, name)).select(*schema.fieldNames())


def read_or_empty(spark: SparkSession, path: str, schema: StructType, form: str = "parquet") -> DataFrame:
    """Read a stored table, or an empty one with ``schema`` if nothing is there yet."""
    try:
        return spark.read.schema(schema).format(form).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def named_elections(table: DataFrame) -> DataFrame:
    """A table partitioned by election, as it was stored.

    Partition folders cannot tell an empty name from a missing one; such tables
    hold no records without an election, so a missing name was an empty one.
    Filters on the election still pick folders.
    """
    return table.withColumn("election", F.coalesce("election", F.lit("")))


def stored_ballots(spark: SparkSession, path: str) -> DataFrame:
    """The election-partitioned ballot table that the loaders and the ingestion write."""
    return named_elections(read_or_empty(spark, path, BALLOT_RECORDS).select(*BALLOT_RECORDS.fieldNames()))


@dataclass
class Tables:
    """The four inputs of the reports."""

    ballots: DataFrame
    voters: DataFrame
    localities: DataFrame
    calendar: DataFrame


def read_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(
        ballots=read_table(spark, base, "ballot_records"),
        voters=read_table(spark, base, "voter_file"),
        localities=read_table(spark, base, "locality_map"),
        calendar=read_table(spark, base, "election_calendar"),
    )


def catalog_tables(
    spark: SparkSession, ballots: str, voters: str, localities: DataFrame, calendar: DataFrame
) -> Tables:
    """Inputs where the ballot list and voter file are catalog tables (for example
    stored bucketed by voter id), and the small tables are given directly."""
    ballot_df = spark.table(ballots).select(*TABLE_SCHEMAS["ballot_records"].fieldNames())
    voter_df = spark.table(voters).select(*TABLE_SCHEMAS["voter_file"].fieldNames())
    return Tables(ballots=ballot_df, voters=voter_df, localities=localities, calendar=calendar)


def read_jdbc_table(
    spark: SparkSession,
    name: str,
    url: str,
    table: str,
    columns: dict[str, str],
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one input table from a database over JDBC, renamed and cast to its declared schema.

    ``columns`` maps each declared column to its database column. With a
    numeric ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one; filters on the result are
    pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    raw = reader.load()
    schema = TABLE_SCHEMAS[name]
    return raw.select(*[F.col(columns[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])

