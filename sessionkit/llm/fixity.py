"""Fixity audit of web archive replicas with Merkle trees.

Every record is hashed. The records of an archive file that start in one range
of offsets are hashed together, in order, then ranges of ranges, up to one
root per file. Two replicas of a file are equal if their roots are. Where they
differ, only the branches that differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config

#: Sizes of the offset ranges as powers of two, from the leaves up: 64 KiB, 16 MiB, 4 GiB.
RANGE_BITS = (16, 24, 32)


#: Every record of a WARC file starts with this, after the end of the one before it.
RECORD_START, RECORD_END = "WARC/1.", "\r\n\r\n"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``: archive (file name), offset and digest.

    Files may be compressed as ``.gz``, whole or per record; offsets count the
    bytes without compression. Plain files are read in parallel blocks. What
    can't be read of a damaged file is missing from the result.
    """
    records = (
        spark.read.option("lineSep", RECORD_END + RECORD_START)
        .option("ignoreCorruptFiles", "true")
        .text(path)
        .select(
            F.col("_metadata.file_name").alias("archive"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.octet_length("value").cast("long").alias("size"),
            F.sha2(F.col("value").cast("binary"), 256).alias("digest"),
        )
    )
    records = config.materialize(records, "archive-records")
    # A record's own bytes and the mark that was taken out after it.
    size = F.col("size") + len(RECORD_END + RECORD_START)
    blocks = records.groupBy("archive", "block").agg(F.sum(size).alias("bytes"))
    earlier = Window.partitionBy("archive").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("archive", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("archive", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(size).over(inside), F.lit(0))
    placed = records.withColumn("before", before).join(starts, ["archive", "block"])
    # All but the first record begin with the mark that the reader took out.
    place = F.col("start") + F.col("before")
    offset = F.greatest(place - len(RECORD_START), F.lit(0)).cast("long")
    return placed.select("archive", offset.alias("offset"), "digest")


def record_digests(records: DataFrame) -> DataFrame:
    """archive, offset and digest of each record, from its digest if there is one or its ``content``, null like none."""
    digest = F.col("digest") if "content" not in records.columns else F.sha2(F.coalesce("content", F.lit(b"")), 256)
    return records.select("archive", F.col("offset").alias("at"), digest.alias("digest"))


def _combined() -> Column:
    """The hash of a node: that of its parts' places and hashes in order."""
    parts = F.sort_array(F.collect_list(F.struct("at", "digest")))
    return F.sha2(F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["at"], p["digest"])), ","), 256)


def merkle_tree(digests: DataFrame) -> list[DataFrame]:
    """The levels of the trees from the records up; each has archive, at and digest.

    ``at`` is the record's offset, then the number of the range; a root's is 0.
    Each level is written once and read by the next one and by the audit.
    """
    levels, below = [digests], 0
    for bits in RANGE_BITS:
        node = F.shiftright("at", bits - below)
        level = levels[-1].groupBy("archive", node.alias("node")).agg(_combined().alias("digest"))
        levels.append(config.materialize(level.withColumnRenamed("node", "at"), "tree-level"))
        below = bits
    roots = levels[-1].groupBy("archive").agg(_combined().alias("digest")).withColumn("at", F.lit(0).cast("long"))
    return [*levels, config.materialize(roots, "tree-roots")]


def _differences(one: DataFrame, other: DataFrame) -> DataFrame:
    """Nodes or records whose hashes differ between the replicas or that one of them lacks."""
    a = one.select(F.struct("archive", "at").alias("place"), F.col("digest").alias("digest"))
    b = other.select(F.struct("archive", "at").alias("place"), F.col("digest").alias("other_digest"))
    return a.join(b, "place", "full").where(~F.col("digest").eqNullSafe(F.col("other_digest")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which two replicas differ.

    Both have archive, offset and content, or digest as from ``read_archives``. Returns archive, offset and status:
    ``changed``, ``missing`` (from the replica) or ``extra`` (only there). A
    record given twice at one offset is one fault if the other replica has it
    once. Null archives are one file of their own. Equal or empty replicas give
    no rows.
    """
    sides = []
    for name, records in (("original", original), ("replica", replica)):
        digests = record_digests(records).groupBy("archive", "at").agg(
            F.array_join(F.sort_array(F.collect_list("digest")), "+").alias("digest")
        )
        sides.append(merkle_tree(config.materialize(digests, f"{name}-digests")))
    widths = [0, *RANGE_BITS]
    found = _differences(sides[0][-1], sides[1][-1])
    for level in range(len(widths) - 1, -1, -1):
        # Children of the differing nodes only; a root's children are all its ranges.
        shift = 64 if level == len(widths) - 1 else widths[level + 1] - widths[level]
        parent = F.struct("archive", (F.shiftright("at", shift) if shift < 64 else F.lit(0).cast("long")).alias("at"))
        branch = found.select(F.col("place").alias("branch"))
        below = [side[level].join(branch, parent == F.col("branch"), "left_semi") for side in sides]
        found = _differences(*below)
        if level:
            found = config.materialize(found, "differing-nodes")
    status = F.when(F.col("other_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return found.select("place.archive", F.col("place.at").alias("offset"), status.alias("status"))
