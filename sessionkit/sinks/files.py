"""File sinks: the partitioned roll-up data set, CSV exports and message text."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..schemas import ROLLUP, ROLLUP_COLUMNS

# Replace modes for the partitioned roll-up: "all" replaces the whole data
# set; "windows" replaces only the window_start partitions present in the
# new rows and keeps every other partition as it is.
REPLACE_MODES = ("all", "windows")


def write_rollup_dataset(rollup: DataFrame, path: str, replace: str = "all") -> None:
    """Write roll-up rows as Parquet, one directory per ``window_start``.

    Rows are rebalanced on ``window_start`` before the write: adaptive
    execution splits an oversized window across several tasks and packs small
    ones together, so a busy window does not land in one task and quiet ones
    do not leave a file per task.
    """
    if replace not in REPLACE_MODES:
        raise ValueError(f"replace must be one of {REPLACE_MODES}")
    mode = "dynamic" if replace == "windows" else "static"
    (
        rollup.select(*ROLLUP_COLUMNS)
        .hint("rebalance", "window_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("window_start")
        .parquet(path)
    )


def erase_rollup_users(spark: SparkSession, path: str, users: Iterable[int]) -> int:
    """Remove these users from a partitioned roll-up data set; returns how many rows it held.

    Only windows that hold rows of theirs are rewritten, all other files stay.
    A window that holds nobody else is left without rows. A stopped run can be repeated.
    """
    theirs = spark.createDataFrame([(int(u),) for u in set(users)], "user_id int")
    rollup = spark.read.schema(ROLLUP).parquet(path)
    marked = rollup.withColumn("folder", F.regexp_extract(F.input_file_name(), r"^(.*)/[^/]*$", 1)).join(
        theirs.withColumn("theirs", F.lit(1)), "user_id", "left"
    )
    windows = (
        marked.groupBy("window_start", "folder")
        .agg(F.count("theirs").alias("theirs"), F.count(F.lit(1)).alias("rows"))
        .where("theirs > 0")
        .collect()
    )
    shared = [w["window_start"] for w in windows if w["rows"] > w["theirs"]]
    if shared:
        kept = rollup.where(F.col("window_start").isin(shared)).join(theirs, "user_id", "left_anti")
        write_rollup_dataset(config.materialize(kept, "kept-rollup"), path, replace="windows")
    nothing = spark.createDataFrame([], T.StructType([f for f in ROLLUP.fields if f.name != "window_start"]))
    for window in windows:
        if window["rows"] == window["theirs"]:
            nothing.write.mode("overwrite").parquet(unquote(window["folder"]))
    return sum(w["theirs"] for w in windows)


# CSV options that keep every text exactly: no trimming, RFC 4180 quote
# doubling, UTF-8, values spanning lines read back whole.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A null is written as an empty unquoted field and an empty text as "";
# on read the null marker must differ from the empty text, so the reader
# names a marker no written field equals.
_CSV_NULL_ON_READ = "\u0000null\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line, texts kept exactly."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").option(
        "emptyValue", '""'
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back into ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", _CSV_NULL_ON_READ)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_text_messages(messages: DataFrame, path: str) -> None:
    """Write message values as text files, one per line (values carry no raw newline)."""
    messages.select("value").write.mode("overwrite").text(path)


def write_kafka(messages: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Publish ``(msg_key, value)`` messages to a Kafka topic; ``options`` are passed to the connector.

    Messages without a key column have none. A ``reason`` column travels as a header.
    """
    key = F.col("msg_key").cast("string") if "msg_key" in messages.columns else F.lit(None).cast("string")
    columns = [key.alias("key"), F.col("value").cast("string").alias("value")]
    if "reason" in messages.columns:
        reason = F.struct(F.lit("reason").alias("key"), F.encode("reason", "UTF-8").alias("value"))
        columns.append(F.array(reason).alias("headers"))
    (
        messages.select(*columns)
        .write.format("kafka")
        .options(**{**(options or {}), "kafka.bootstrap.servers": servers, "topic": topic})
        .save()
    )
