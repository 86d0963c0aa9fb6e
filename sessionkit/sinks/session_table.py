"""Keyed upsert of sessions into the session table.

Two stores take the same calls: ``upsert(rows, batch_id)`` and ``read()``. In
both, the last write of a session wins, whoever made it, and a streaming batch
that is repeated after a failure keeps its place: if it was written before, it
changes nothing.

``JdbcSessionTable`` is the production store, a database table keyed on
(user_id, device, session_start, session_end). Executors write each batch to a
staging table in parallel; one set-based statement then merges staging into
the target, so no row passes through Spark's driver. The merge replaces
values and never adds them.

``FileSessionTable`` keeps the table as Parquet for runs without a database:
each write is a folder of its own, and a log says which writes are finished and
in which order they count. Reads merge them by key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..schemas import SESSION_COLUMNS, SESSIONS
from ..sources.tables import read_session_table, read_session_table_jdbc
from .commit_log import CommitLog, new_name, read_if_there

#: Rows as a write holds them: a session, or with ``deleted`` only its key.
WRITTEN = T.StructType([*SESSIONS.fields, T.StructField("deleted", T.BooleanType())])
STORED = T.StructType([*WRITTEN.fields, T.StructField("write", T.StringType())])
#: What the log calls the rows that were there before the first write, and where erased rows went.
BASE, NOWHERE = "base", ""
#: Rows that one task of a read merges, on average at most; it sorts them in memory.
PART_ROWS = 250_000


class FileSessionTable:
    """Session table as a base table plus the writes since, merged on read.

    ``base`` is the table before the first write (any Parquet path, only read)
    or None for an empty table. A write puts its rows under
    ``root/rows/write=<name>`` and then records that name under ``root/log``.
    Readers take recorded writes only, so they see all of a write or nothing. Per
    session key the last recorded write counts, and a deleted session stays
    away until a later write brings it back. A write costs its own rows; a read
    costs one shuffle on the key, and lists every write since the last
    ``compact``.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.log = CommitLog(spark, f"{self.root}/log")

    def _folder(self, name: str) -> str:
        return f"{self.root}/rows/write={name}"

    def _base(self) -> DataFrame:
        if self.base:
            return read_session_table(self.spark, self.base)
        return self.spark.createDataFrame([], schema=SESSIONS)

    def _current(self) -> tuple[dict[str, int], bool]:
        """Folders that hold the table's rows, with their writes' places in the order; and whether the base counts."""
        writes = self.log.writes()
        moved = {old: new for w in writes for old, new in w.replaced.items()}
        places = {}
        for place, write in enumerate(writes):
            name = write.name
            while name in moved:
                name = moved[name]
            if name != NOWHERE:
                places[name] = place
        return places, BASE not in moved

    def read(self) -> DataFrame:
        """The table as of the last finished write."""
        places, with_base = self._current()
        base = self._base() if with_base else None
        if not places:
            return base if base is not None else self.spark.createDataFrame([], schema=SESSIONS)
        key = list(config.SESSION_KEY)
        values = [c for c in WRITTEN.names if c not in key]
        rows = self.spark.read.schema(STORED).option("basePath", f"{self.root}/rows").parquet(
            *[self._folder(name) for name in places]
        )
        order = self.spark.createDataFrame(list(places.items()), "write string, place int")
        # A fixed number keeps Spark from merging the parts into a few that take much memory to sort; it follows the
        # table, which grows while the session's setting stays. Counting reads the files' footers only.
        held = rows.count() + (base.count() if base is not None else 0)
        parts = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-held // PART_ROWS))
        latest = (
            rows.join(F.broadcast(order), "write")  # shuffled by write, a large one would be a single task's
            .repartition(parts, *key)
            .groupBy(*key)
            .agg(F.max_by(F.struct(*values), "place").alias("row"))
            .select(*key, *[F.col(f"row.{c}").alias(c) for c in values])
        )
        there = latest.where(~F.col("deleted")).select(*SESSION_COLUMNS)
        if base is None:
            return there
        return base.join(latest.select(*key), key, "left_anti").select(*SESSION_COLUMNS).unionByName(there)

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, writer: str | None = None, deleted: DataFrame | None = None
    ) -> None:
        """Insert or replace sessions and delete those whose keys ``deleted`` holds, as one write.

        ``rows`` and ``deleted`` together must hold a key once. A streaming
        query is known by its id, and any other caller that may repeat a write
        gives its own ``writer`` name: a batch that this writer has finished
        before is left as it is. Other calls are each a write of their own. A
        write without rows leaves no trace.
        """
        writer = writer or config.query_id(self.spark)
        if writer and any((w.writer, w.batch) == (writer, batch_id) for w in self.log.writes()):
            return
        written = rows.select(*SESSION_COLUMNS, F.lit(False).alias("deleted"))
        if deleted is not None:
            gone = deleted.select(*config.SESSION_KEY, F.lit(True).alias("deleted"))
            written = written.unionByName(gone, allowMissingColumns=True)
        name = new_name()
        written.write.parquet(self._folder(name))
        if not self.spark.read.schema(WRITTEN).parquet(self._folder(name)).isEmpty():
            self.log.add(name, writer, batch_id)

    def compact(self, base: str, root: str) -> FileSessionTable:
        """Write the merged table as a new base and return a table without writes there.

        Run between stream restarts (or point the stream at the returned
        table's root), so reads stop paying for ever more writes. The base is
        range-partitioned on ``user_id`` and sorted by key, so its files hold
        disjoint user ranges: later scans split into ranges of one column and
        skip files by their statistics on user filters.
        """
        key = list(config.SESSION_KEY)
        (
            self.read()
            .repartitionByRange("user_id")
            .sortWithinPartitions(*key)
            .write.mode("overwrite")
            .parquet(base)
        )
        return FileSessionTable(self.spark, root, base=base)

    def own_base(self) -> None:
        """Copy the base into the table as its first write, and stop reading the original."""
        if not self.base or not self._current()[1]:
            return
        name = new_name()
        self._base().withColumn("deleted", F.lit(False)).write.parquet(self._folder(name))
        self.log.add(name, replaced={BASE: name}, first=True)

    def erase_users(self, users: Iterable[int]) -> int:
        """Remove every trace of these users from the table's files; returns how many sessions it held.

        Only writes that hold rows of theirs are rewritten, each keeping its
        place in the order. The rewritten ones count together from one record
        on; then their old files are replaced by a row of nulls that nothing
        reads. Replaced sessions, delete marks and the remains of failed writes
        go as well. A run that was stopped can be repeated. The base isn't the
        table's own and can't be rewritten: call ``own_base`` first.
        """
        places, with_base = self._current()
        if self.base and with_base:
            raise ValueError("the table still reads its base; call own_base() first")
        theirs = self.spark.createDataFrame([(int(u),) for u in set(users)], "user_id int")
        written = read_if_there(self.spark, STORED, f"{self.root}/rows")
        if written is None:
            return 0
        removed = self.read().join(theirs, "user_id", "left_semi").count()
        marked = written.join(theirs.withColumn("theirs", F.lit(1)), "user_id", "left")
        counts = marked.groupBy("write").agg(F.count("theirs").alias("theirs"), F.count(F.lit(1)).alias("rows"))
        held = {r["write"]: r["rows"] > r["theirs"] for r in counts.where("theirs > 0").collect()}
        if not held:
            return removed
        erasure = new_name()
        moved = {name: f"{erasure}-{name}" if others else NOWHERE for name, others in held.items() if name in places}
        if moved:
            kept = written.where(F.col("write").isin(list(moved))).join(theirs, "user_id", "left_anti")
            renamed = kept.withColumn("write", F.concat(F.lit(f"{erasure}-"), "write"))
            renamed.hint("rebalance", "write").write.partitionBy("write").mode("append").parquet(f"{self.root}/rows")
            self.log.add(erasure, replaced={**moved, erasure: NOWHERE})
        empty = self.spark.createDataFrame([(name,) for name in held], "write string")
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in WRITTEN.fields]
        empty.select(*columns, "write").write.partitionBy("write").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(f"{self.root}/rows")
        return removed


def merge_statement(target: str, staging: str) -> str:
    """Standard SQL MERGE of ``staging`` into ``target`` on the session key."""
    key = config.SESSION_KEY
    on = " AND ".join(f't."{k}" = s."{k}"' for k in key)
    sets = ", ".join(f'"{c}" = s."{c}"' for c in SESSION_COLUMNS if c not in key)
    cols = ", ".join(f'"{c}"' for c in SESSION_COLUMNS)
    vals = ", ".join(f's."{c}"' for c in SESSION_COLUMNS)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def postgres_upsert_statement(
    target: str, staging: str, turn: tuple[str, str, int] | None = None, deletes: bool = False
) -> str:
    """PostgreSQL ``INSERT ... ON CONFLICT`` form of the same merge.

    ``turn`` names a table of finished writes, a writer and its batch: the
    statement then records the batch and does nothing if it was there already.
    With ``deletes``, staged rows marked ``deleted`` are removed from the target.
    """
    key = ", ".join(f'"{k}"' for k in config.SESSION_KEY)
    cols = ", ".join(f'"{c}"' for c in SESSION_COLUMNS)
    sets = ", ".join(f'"{c}" = EXCLUDED."{c}"' for c in SESSION_COLUMNS if c not in config.SESSION_KEY)
    steps, tests = [], []
    if turn:
        writes, writer, batch = turn
        steps.append(
            f"turn AS (INSERT INTO {writes} (writer, batch) VALUES ('{writer}', {int(batch)}) "
            "ON CONFLICT DO NOTHING RETURNING batch)"
        )
        tests.append("EXISTS (SELECT 1 FROM turn)")
    if deletes:
        same = " AND ".join(f't."{k}" = s."{k}"' for k in config.SESSION_KEY)
        steps.append(f"gone AS (DELETE FROM {target} t USING {staging} s WHERE {' AND '.join([same, 's.deleted', *tests])})")
        tests.append("NOT deleted")
    return (
        (f"WITH {', '.join(steps)} " if steps else "")
        + f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
        + (f"WHERE {' AND '.join(tests)} " if tests else "")
        + f"ON CONFLICT ({key}) DO UPDATE SET {sets}"
    )


def finished_writes_ddl(writes: str) -> str:
    """The table that tells which streaming batches a session table has taken."""
    return f"CREATE TABLE IF NOT EXISTS {writes} (writer VARCHAR(64), batch BIGINT, PRIMARY KEY (writer, batch))"


def session_table_ddl(target: str) -> str:
    """Target table with the session key as primary key."""
    key = ", ".join(f'"{k}"' for k in config.SESSION_KEY)
    return (
        f'CREATE TABLE IF NOT EXISTS {target} ("user_id" INTEGER NOT NULL, "session_id" VARCHAR(64), '
        f'"session_start" TIMESTAMP WITH TIME ZONE NOT NULL, "session_end" TIMESTAMP WITH TIME ZONE NOT NULL, '
        f'"device" VARCHAR(256) NOT NULL, "session_duration" VARCHAR(32), "did_login" BOOLEAN, '
        f'"did_purchase" BOOLEAN, "total_actions" BIGINT, PRIMARY KEY ({key}))'
    )


class JdbcSessionTable:
    """Session table in a database reached over JDBC.

    ``run_statement`` executes one SQL statement in a transaction against the
    database (for example through the JDBC driver on Spark's driver, or a
    DB-API connection). ``staging`` must be private to one query, since
    every batch replaces it. ``writes`` names the table made by
    ``finished_writes_ddl``; with it, a streaming batch that is repeated after a
    failure doesn't undo what others have written since. Other dialects than
    ``postgres`` take neither repeated batches nor deletions into account.
    """

    def __init__(
        self,
        url: str,
        table: str,
        properties: dict,
        run_statement: Callable[[str], None],
        staging: str | None = None,
        dialect: str = "postgres",
        writes: str | None = None,
    ):
        self.url = url
        self.table = table
        self.properties = dict(properties)
        self.run_statement = run_statement
        self.staging = staging or f"{table}_staging"
        self.dialect = dialect
        self.writes = writes

    def statement(self, writer: str | None = None, batch_id: int | None = None, deletes: bool = False) -> str:
        """The merge of staging into the target, in this database's dialect."""
        if self.dialect == "postgres":
            turn = (self.writes, writer, batch_id) if self.writes and writer else None
            return postgres_upsert_statement(self.table, self.staging, turn, deletes)
        if deletes:
            raise ValueError(f"deletions are not supported on {self.dialect}")
        return merge_statement(self.table, self.staging)

    def upsert(
        self, rows: DataFrame, batch_id: int | None = None, writer: str | None = None, deleted: DataFrame | None = None
    ) -> None:
        """Stage the rows in parallel, then merge them with one statement; empty batches do nothing.

        The arguments are those of ``FileSessionTable.upsert``.
        """
        writer = writer or config.query_id(rows.sparkSession)
        rows = rows.select(*SESSION_COLUMNS)
        if deleted is not None:
            gone = deleted.select(*config.SESSION_KEY, F.lit(True).alias("deleted"))
            rows = rows.withColumn("deleted", F.lit(False)).unionByName(gone, allowMissingColumns=True)
        rows = rows.persist()
        try:
            if rows.isEmpty():
                return
            props = dict(self.properties)
            props.setdefault(
                "createTableColumnTypes", "session_id VARCHAR(64), device VARCHAR(256), session_duration VARCHAR(32)"
            )
            rows.write.jdbc(self.url, self.staging, mode="overwrite", properties=props)
            self.run_statement(self.statement(writer, batch_id, deleted is not None))
        finally:
            rows.unpersist()

    def read(self, spark: SparkSession | None = None, num_partitions: int = 64) -> DataFrame:
        """The table, read as ``num_partitions`` ranges of ``user_id``."""
        spark = spark or SparkSession.active()
        return read_session_table_jdbc(spark, self.url, self.table, self.properties, num_partitions=num_partitions)


def driver_statement_runner(spark: SparkSession, url: str, properties: dict) -> Callable[[str], None]:
    """Run one statement in a transaction through the JDBC driver loaded in Spark's JVM.

    Only the statement travels; the rows were written to staging by the
    executors. Uses the py4j gateway of a classic (non-Connect) session.
    """

    def run(sql: str) -> None:
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            if k in ("user", "password", "driver") or k.startswith("ssl"):
                props.setProperty(k, str(v))
        if "driver" in properties:
            jvm.java.lang.Class.forName(properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            stmt.executeUpdate(sql)
            stmt.close()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    return run
