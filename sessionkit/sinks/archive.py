"""Old sessions in an archive partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..functions.time import utc_date
from ..operators.stores import merge_sessions
from ..schemas import SESSION_COLUMNS, SESSIONS
from .commit_log import read_if_there
from .session_table import FileSessionTable, JdbcSessionTable

ARCHIVED = T.StructType([*SESSIONS.fields, T.StructField("day", T.DateType())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived sessions with their ``day``, the UTC date of their start; filters on it skip whole days."""
    found = read_if_there(spark, ARCHIVED, path)
    return (found if found is not None else spark.createDataFrame([], ARCHIVED)).select("day", *SESSION_COLUMNS)


def same_days(archived: DataFrame, moved: DataFrame) -> DataFrame:
    """The archived sessions of the days that ``moved`` holds; the days are broadcast, so no task gets a whole day."""
    return archived.join(F.broadcast(moved.select("day").distinct()), "day", "left_semi")


def archive_sessions(
    spark: SparkSession, table: FileSessionTable | JdbcSessionTable, path: str, cutoff: str
) -> None:
    """Move every session that starts before ``cutoff``, a midnight in UTC, from the table to the archive.

    A moved session replaces the archived one with its key. Only days that get
    sessions are rewritten. Sessions leave the table once they are in the archive:
    a run that was stopped in between has them in both, and is completed by
    repeating it. Run it when nothing writes sessions of those days.
    """
    old = table.read().where(F.col("session_start") < F.lit(cutoff).cast("timestamp"))
    moved = config.materialize(old.withColumn("day", utc_date("session_start")), "moved-sessions")
    if moved.isEmpty():
        return
    touched = same_days(read_archive(spark, path), moved)
    merged = merge_sessions(touched, moved).withColumn("day", utc_date("session_start"))
    merged = config.materialize(merged, "archived-days")  # the days are replaced while they would be read
    merged.hint("rebalance", "day").write.partitionBy("day").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    table.upsert(moved.limit(0), deleted=moved)


def all_sessions(spark: SparkSession, table: FileSessionTable | JdbcSessionTable, path: str) -> DataFrame:
    """Archive and table together, for roll-ups over any time; a session in both counts as the table has it."""
    return merge_sessions(read_archive(spark, path), table.read())
