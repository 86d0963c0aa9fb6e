"""Best-fit packing by minimum bin slack.

Pieces of equal length are interchangeable, so the plan is made on the counts
per length, of which there are at most as many as a sequence has tokens,
whatever the size of the corpus. For each bin, the longest piece left is laid
down and a bitset subset-sum over the lengths available finds the fullest
combination for the rest. That combination is removed as often as the counts
allow, so every step uses up at least one length.

Spark then numbers the pieces of each length and each looks up its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from . import common, tokens

SEQUENCE_TOKENS = 4096


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths with the largest sum up to ``room``.

    Bit s of ``reach`` says that some combination of the lengths seen so far
    adds up to s. Copies of a length are added in powers of two.
    """
    mask = (1 << (room + 1)) - 1
    reach = 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left = min(counts[length], room // length)
        some = 1
        while left:
            some = min(some, left)
            steps.append((length, some, reach))
            reach |= (reach << (some * length)) & mask
            left -= some
            some *= 2
        if reach >> room:
            break
    total = reach.bit_length() - 1
    chosen: dict[int, int] = {}
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + some
            total -= some * length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, as ranges of their numbers.

    Per row: the pieces of ``length`` numbered from ``first`` on go ``each`` to
    a bin, the first bin being ``bin`` and the first place in it ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    rows, bins = [], 0
    while left:
        longest = max(left)
        rest = dict(left)
        rest[longest] -= 1
        chosen = fullest({n: c for n, c in rest.items() if c}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // each for n, each in chosen.items())
        offset = 0
        for n in sorted(chosen, reverse=True):
            rows.append((n, used[n], chosen[n], bins, offset))
            offset += n * chosen[n]
            used[n] += times * chosen[n]
            left[n] -= times * chosen[n]
            if not left[n]:
                del left[n]
        bins += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "bin", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id", ties: tuple[str, ...] = ()) -> DataFrame:
    """Adds sequence_id and offset (both long) to rows with a ``length``.

    Lengths lie between 1 and ``capacity``. ``pieces`` must give the same rows
    each time it is read; other columns pass through. The places of a sequence
    are gapless from 0, and no row is cut or left out.
    """
    # At most ``capacity`` rows, one per length.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = plan_bins(counts, capacity).sort_values(["length", "first"])
    # One ascending code per (length, number); fewer than 2^48 pieces share a length.
    code = (plan["length"].to_numpy() << 48) + plan["first"].to_numpy()
    first, each, bin_, offset = (plan[c].to_numpy() for c in ("first", "each", "bin", "offset"))

    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for length, number in batches:
            at = np.searchsorted(code, (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1
            past = number.to_numpy() - first[at]
            yield pd.DataFrame(
                {"sequence_id": bin_[at] + past // each[at], "offset": offset[at] + past % each[at] * length.to_numpy()}
            )

    numbered = common.running_sums(
        pieces.withColumn("pack_key", F.xxhash64(key, *ties)),
        "length",
        "pack_key",
        [key, *ties],
        {"pack_number": F.lit(1).cast("long")},
        common.key_ranges(pieces.sparkSession),
    )
    placed = F.pandas_udf(place, "sequence_id long, offset long")(F.col("length"), F.col("pack_number"))
    return numbered.withColumn("pack_place", placed).select(*pieces.columns, "pack_place.*")


def pack_corpus(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenizes whole documents and packs them into sequences of ``capacity`` ids.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, with the ids themselves if asked for. A null text
    is an empty document, of the closing id alone; repeated rows are packed as
    often as they occur; an empty table gives no rows.
    """
    pieces = config.materialize(tokens.token_pieces(docs, capacity, with_ids=with_ids), "pieces")
    return pack(pieces, capacity, ties=("piece", "ids_crc32"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 4096 tokens; see ``pack_corpus``."""
    return pack_corpus(common.read_table(spark, tables_dir, "documents"))
