"""Distinct users of any time range, from a small stored data set.

Each load adds one summary per half hour: the exact number of events and a
HyperLogLog sketch of their users. Sketches combine, so a user who is active in
several half hours counts once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..functions.time import bucket_start
from ..operators.decode import decode_messages
from .commit_log import CommitLog, new_name

#: Registers of a sketch, as a power of two: a standard error of 0.4%, and up to 64 KB.
REGISTERS = 16
SUMMARIES = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("events", T.LongType()),
        T.StructField("users", T.BinaryType()),
    ]
)
POSITIONS = T.StructType([T.StructField("msg_partition", T.IntegerType()), T.StructField("read_to", T.LongType())])


class UserSketches:
    """Summaries of a topic's events under one folder.

    A load is written whole and then recorded, with the position it read each
    topic partition to. The next one reads only what lies behind, so records
    count once however often they are loaded.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/log")

    def _read(self, kind: str, schema: T.StructType) -> DataFrame:
        loads = [f"{self.root}/{kind}/load={write.name}" for write in self.log.writes()]
        return self.spark.read.schema(schema).parquet(*loads) if loads else self.spark.createDataFrame([], schema)

    def load(self, messages: DataFrame) -> None:
        """Add the records behind the last load; ``messages`` holds each partition's records without gaps."""
        read = self._read("positions", POSITIONS).groupBy("msg_partition").agg(F.max("read_to")).collect()
        seen = F.lit(False)
        for partition, read_to in read:  # one row per topic partition; the test reaches the scan
            seen |= (F.col("msg_partition") == partition) & (F.col("msg_offset") <= read_to)
        new = messages.where(~seen)
        name = new_name()
        positions = new.groupBy("msg_partition").agg(F.max("msg_offset").alias("read_to"))
        positions = config.materialize(positions, "positions")
        if positions.isEmpty():
            return
        # Records that arrive while this runs are left to the next load.
        known = new.join(positions, "msg_partition").where("msg_offset <= read_to").drop("read_to")
        summaries = decode_messages(known).groupBy(
            bucket_start("event_time", config.ROLLUP_MINUTES * 60).alias("window_start")
        ).agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("user_id", REGISTERS).alias("users"))
        summaries.write.parquet(f"{self.root}/summaries/load={name}")
        positions.write.parquet(f"{self.root}/positions/load={name}")
        self.log.add(name)

    def active_users(self, ranges: Sequence[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
        """Events and estimated distinct users of each [start, end), read from the summaries alone.

        Bounds are whole half hours in UTC. Ranges may overlap; one without events has zeros.
        """
        wanted = self.spark.createDataFrame(list(ranges), "range_start timestamp, range_end timestamp").distinct()
        bounds = [F.struct(F.lit(a).alias("range_start"), F.lit(b).alias("range_end")) for a, b in sorted(set(ranges))]
        window = F.col("window_start")
        summaries = self._read("summaries", SUMMARIES)
        if bounds:
            inside = F.filter(F.array(*bounds), lambda r: (r["range_start"] <= window) & (window < r["range_end"]))
            summaries = summaries.select(F.inline(inside), "events", "users")
        else:
            summaries = summaries.selectExpr("window_start range_start", "window_start range_end", "events", "users")
        counted = summaries.groupBy("range_start", "range_end").agg(
            F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate")
        )
        return wanted.join(counted, ["range_start", "range_end"], "left").na.fill(0, ["events", "users_estimate"])
