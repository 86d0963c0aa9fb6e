"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: One word: a run of characters other than space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; reads through Spark, so any file system works."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def key_ranges(spark: SparkSession) -> int:
    """Into how many ranges a hashed key is cut: several per shuffle partition.

    Follows ``spark.sql.shuffle.partitions``, which grows with the data, so a
    range stays small however many rows one group holds.
    """
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_of(key: Column, ranges: int) -> Column:
    """The equal-width range of a 64-bit hash, ascending with the hash."""
    top = F.shiftright(key, 32) + F.lit(2**31)
    return F.shiftright(top * F.lit(ranges), 32).cast("int")


def running_sums(
    df: DataFrame, group: str, key: str, ties: list[str], sums: dict[str, Column], ranges: int
) -> DataFrame:
    """Adds, for each name in ``sums``, the sum over the group's earlier rows.

    Rows of a group stand in the order of ``key`` (a 64-bit hash), then
    ``ties``. Each (group, key range) is summed on its own; a small table of
    range totals carries the sums over, so a group of any size is spread over
    many tasks. The result doesn't depend on ``ranges``. ``group`` must not be
    null, and ``df`` must give the same rows each time it is read.
    """
    ranged = df.withColumn("key_range", range_of(F.col(key), ranges))
    totals = ranged.groupBy(F.col(group).alias("total_group"), F.col("key_range").alias("total_range")).agg(
        *[F.sum(value).alias(f"total_{name}") for name, value in sums.items()]
    )
    earlier = Window.partitionBy("total_group").orderBy("total_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "total_group",
        "total_range",
        *[F.coalesce(F.sum(f"total_{name}").over(earlier), F.lit(0)).alias(f"start_{name}") for name in sums],
    )
    inside = (
        Window.partitionBy(group, "key_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranged.withColumns({name: F.coalesce(F.sum(value).over(inside), F.lit(0)) for name, value in sums.items()})
        .join(starts, (F.col(group) == F.col("total_group")) & (F.col("key_range") == F.col("total_range")))
        .withColumns({name: F.col(name) + F.col(f"start_{name}") for name in sums})
        .drop("key_range", "total_group", "total_range", *[f"start_{name}" for name in sums])
    )
