"""Near-duplicates by SimHash, found through the anchors of a covering code.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most 1 bit
in one of their halves. For that half, anchors are the words of the perfect
Hamming code of length 31, whose covering radius is 1: each fingerprint has a
home anchor at distance 1 or less, and so a linked one lies within 2 of the
same anchor. Each fingerprint is therefore copied to all anchors within 2 (16
at most in each half) and compared with those it meets there. No pair is
missed, and a random pair meets once in about two million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from . import common
from .components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints of one anchor that are compared in one go; more go in pairs of blocks.
BLOCK = 2048
#: Length of the Hamming code: the low 31 bits of each half.
CODE_BITS = 31


def fingerprint(data: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text's word shingles, each counted as often as it occurs."""
    tokens = data.lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(b" ".join(tokens), HASH_SEED)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    counts = np.zeros(64, np.int64)
    n = len(tokens) - words + 1
    for at in range(0, n, 100_000):  # bounds the memory of a very long text
        part = tokens[at : at + 100_000 + words - 1]
        shingles = zip(*[part[i:] for i in range(words)], strict=False)
        hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint (a long with the same bits) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            found = np.array([fingerprint(t.as_py() or b"", words) for t in texts], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    read = docs.select(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]).alias("text_hash"), docs["text"])
    return read.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def near_anchors(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """All anchors within 2 of each fingerprint, as (index, anchor, is its home).

    A word's syndrome is the exclusive or of the places of its set bits. It is
    0 for a code word; otherwise it names the bit to flip to reach the home,
    and flipping any two places whose exclusive or is the syndrome reaches the
    code words at distance 2.
    """
    everyone = np.arange(len(prints))
    for half in (0, 1):
        word = (prints >> np.uint64(32 * half)).astype(np.int64) & (2**CODE_BITS - 1)
        syndrome = np.zeros_like(word)
        for place in range(1, CODE_BITS + 1):
            syndrome ^= place * (word >> (place - 1) & 1)
        flip = np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
        yield everyone, half << CODE_BITS | word ^ flip, True
        for place in range(1, CODE_BITS + 1):
            other = place ^ syndrome
            at = np.flatnonzero((syndrome > 0) & (other > place))
            yield at, half << CODE_BITS | word[at] ^ 1 << (place - 1) ^ (1 << (other[at] - 1)), False


def spanning_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links within ``bits`` that connect all that such links connect, one fewer than the members."""
    links: list[tuple[int, int]] = []
    rest = np.unique(prints)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= bits
            if near.any():
                found = rest[near]
                links += [(int(one), int(other)) for other in found]
                reached += list(found)
                rest = rest[~near]
    return links


def linked_fingerprints(distinct: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``bits`` bits.

    ``distinct`` has one column, fingerprint, and must be stable. An anchor
    with many members is split into blocks, and each pair of blocks is
    compared on its own, so no task holds more than two blocks of it.
    """
    if not 0 <= bits <= 3:
        raise ValueError("anchors are laid out for at most 3 bits")

    def to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            for at, anchor, home in near_anchors(prints.view(np.uint64)):
                yield pd.DataFrame({"anchor": anchor, "fingerprint": prints[at], "home": home})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for members in batch["members"]:
                if len(members) == 2:
                    a, b = int(members[0]), int(members[1])
                    if ((a ^ b) & (2**64 - 1)).bit_count() <= bits:
                        links.append((a, b))
                else:
                    links += spanning_links(np.asarray(members), bits)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    copies = distinct.mapInPandas(to_anchors, "anchor long, fingerprint long, home boolean")
    # A linked pair meets at the home of either, so other anchors need no look.
    shared = (
        copies.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.max("home").alias("home"))
        .where("home and n > 1")
        .select(F.col("anchor").alias("shared_anchor"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    # Spark takes the copies to be as small as what they are made from and would send all of them to every machine.
    copies = copies.hint("merge")
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    groups = (
        copies.join(shared, F.col("anchor") == F.col("shared_anchor"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    return groups.select("members").mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id it is linked to, over any number of links.

    Returns doc_id, text_hash, fingerprint (long), root (one number for each
    group) and component_id. Texts without words have fingerprint 0 and link like
    any other. A null doc_id never names a component unless it has no other;
    rows that repeat stay apart as rows.
    """
    printed = config.materialize(fingerprints(docs, words), "fingerprints")
    distinct = config.materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = linked_fingerprints(distinct.select("fingerprint"), bits)
    roots = components(links)
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("member"), "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = config.materialize(rooted, "rooted")
    least = rooted.groupBy(F.col("root").alias("least_root")).agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, F.col("root") == F.col("least_root")).select("member", "root", "component_id")
    return printed.join(named, F.col("fingerprint") == F.col("member")).select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id"
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents whose fingerprints link at 3 or fewer differing bits.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id; see
    ``near_duplicates``. An empty table gives no rows.
    """
    found = near_duplicates(common.read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group, one with the smallest doc_id stays.

    Different texts under one doc_id, or under none, are documents of their own.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = near_duplicates(docs).groupBy("root").agg(F.min(row).alias("kept_row")).select("kept_row")
    doc_id = docs["doc_id"].cast("long")
    this = F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), F.xxhash64(docs["text"]).alias("text_hash")
    )
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), this.alias("kept_row"))
    return keyed.join(kept, "kept_row", "left_semi").dropDuplicates(["kept_row"]).select("doc.*")
