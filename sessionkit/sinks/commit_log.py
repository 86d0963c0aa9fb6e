"""A log of finished writes: what was written, by whom, and in which order.

Every record is one small file in a folder of its own, which appears at once or
not at all, so a write counts from the moment its record is there. Writers don't
wait for each other. Each takes the number after the highest it sees when its
rows are written; two that finish at the same moment can share a number and are
then ordered by name. A write that finished before another began always comes
first.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORDS = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("writer", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("replaced", T.MapType(T.StringType(), T.StringType())),
        T.StructField("name", T.StringType()),
    ]
)


@dataclass(frozen=True, order=True)
class Write:
    """One finished write. ``replaced`` maps names of earlier writes to what holds their rows now."""

    number: int
    name: str
    writer: str | None = None
    batch: int | None = None
    replaced: dict[str, str] = field(default_factory=dict, compare=False)


def new_name() -> str:
    """A name no other write has."""
    return f"w{uuid.uuid4().hex}"


def read_if_there(spark: SparkSession, schema: T.StructType, path: str, source: str = "parquet") -> DataFrame | None:
    """A folder of files, or None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).format(source).load(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class CommitLog:
    """The finished writes recorded under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def writes(self) -> list[Write]:
        """Every finished write, in order. One small row for each reaches Spark's driver."""
        records = read_if_there(self.spark, RECORDS, self.path, "json")
        if records is None:
            return []
        return sorted(
            Write(r["number"], r["name"], r["writer"], r["batch"], r["replaced"] or {}) for r in records.collect()
        )

    def add(
        self,
        name: str,
        writer: str | None = None,
        batch: int | None = None,
        replaced: dict[str, str] | None = None,
        first: bool = False,
    ) -> None:
        """Record that ``name`` is written; it comes after every write seen now, or ``first`` of all."""
        number = 0 if first else max((w.number for w in self.writes()), default=0) + 1
        record = self.spark.createDataFrame([(number, writer, batch, replaced or {})], T.StructType(RECORDS.fields[:4]))
        record.coalesce(1).write.json(f"{self.path}/name={name}")
