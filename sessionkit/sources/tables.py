"""Reading the session table, the roll-up data set and the offset commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import OFFSET_COMMITS, ROLLUP, ROLLUP_COLUMNS, SESSION_COLUMNS


def read_session_table(spark: SparkSession, path: str) -> DataFrame:
    """The session table from Parquet, columns in table order.

    Parquet splits by file blocks, so the scan is parallel without options;
    filters on ``session_start`` reach the scan as pushed filters.
    """
    return spark.read.parquet(path).select(*SESSION_COLUMNS)


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Least and greatest value of ``column``, for splitting a JDBC scan into ranges."""
    row = (
        spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=properties)
        .first()
    )
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_session_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str = "user_id",
    num_partitions: int = 64,
) -> DataFrame:
    """The session table from a database, read as ``num_partitions`` parallel ranges.

    Without a partition column Spark reads a JDBC table in one task; the
    range split keeps every task to a slice of ``partition_column``. Rows
    outside the bounds still land in the first or last range.
    """
    lo, hi = jdbc_bounds(spark, url, table, partition_column, properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=num_partitions,
        properties=properties,
    ).select(*SESSION_COLUMNS)


def read_rollup_dataset(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The roll-up data set partitioned by ``window_start``, columns in table order.

    ``start``/``end`` select ``[start, end)``; the filter is on the partition
    column, so only the matching directories are listed and read.
    """
    df = spark.read.schema(ROLLUP).parquet(path)
    if start is not None:
        df = df.where(F.col("window_start") >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col("window_start") < F.lit(end).cast("timestamp"))
    return df.select(*ROLLUP_COLUMNS)


def read_rollup_rows(spark: SparkSession, path: str) -> DataFrame:
    """Roll-up rows from any Parquet layout, columns in table order."""
    return spark.read.parquet(path).select(*ROLLUP_COLUMNS)


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    """Consumer-group commits from Parquet, columns in table order."""
    return spark.read.parquet(path).select(*[f.name for f in OFFSET_COMMITS.fields])
