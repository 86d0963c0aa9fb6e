"""A journal that lets a job make several writes and be repeated after a stop.

A job first writes down what it is about to do, then does it, then records that
it is done. The next run finds what an earlier one planned and didn't finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .commit_log import CommitLog, new_name


class RunJournal:
    """Plans (rows of ``schema``) of a job's runs under one folder, and which of them are done."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.planned = CommitLog(spark, f"{self.root}/planned")
        self.done = CommitLog(spark, f"{self.root}/done")

    def plan(self, rows: DataFrame) -> str | None:
        """Write down the rows of a new run; returns its name, or None if there are none."""
        name = new_name()
        rows.select(*self.schema.names).write.parquet(f"{self.root}/plans/run={name}")
        if self.rows([name]).isEmpty():
            return None
        self.planned.add(name)
        return name

    def names(self) -> list[str]:
        """Every planned run, in order."""
        return [w.name for w in self.planned.writes()]

    def unfinished(self) -> list[str]:
        """Planned runs that aren't done, in order."""
        done = {w.name for w in self.done.writes()}
        return [name for name in self.names() if name not in done]

    def rows(self, names: list[str]) -> DataFrame:
        """What these runs planned."""
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/plans/run={name}" for name in names])

    def finish(self, name: str) -> None:
        """Record that a run is done."""
        self.done.add(name)
