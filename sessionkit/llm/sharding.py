"""Weighted rendezvous sharding of records by a stable key.

Each shard draws a score from a hash of the record's key and the shard's
number; the highest score wins. A shard's score doesn't depend on the others,
so adding a shard moves only the records that the new one wins, and a shard of
twice the weight gets twice the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from . import common

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based int) that wins ``key``; a null key is one more key.

    A shard of weight 0 gets nothing. Scores are ``-weight / ln(u)`` with ``u``
    uniform in (0, 1) from the hash; equal scores go to the higher shard.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
            scores.append(F.struct((F.lit(-float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def number_in_shards(df: DataFrame, shard: str, key: str, ties: list[str]) -> DataFrame:
    """Adds ``slot``, numbering each shard's rows gapless from 0 in hash order."""
    ranges = common.key_ranges(df.sparkSession)
    hashed = df.withColumn("slot_key", F.xxhash64(key))
    return common.running_sums(
        hashed, shard, "slot_key", [key, *ties], {"slot": F.lit(1).cast("long")}, ranges
    ).drop("slot_key")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Puts every document into one of eight equal shards by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has
    none), text_crc32 (0 for a null text), law (``key``: only doc_id and the
    shard count decide), shard, slot (place in the shard, gapless from 0) and
    grown_shard, the shard if there were nine. Copies of a row get the same
    shard and slots of their own. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    placed = common.read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    # Both passes of the numbering read the few columns written here, not the texts.
    placed = config.materialize(placed, "shards")
    return number_in_shards(placed, "shard", "doc_id", ["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
