"""Mixing sources to target weights, with exact word budgets.

Each row gets a hash-random key. Within its source, rows stand in key order,
and a distributed prefix sum of their sizes says where each row starts. A
source's budget is its target: whole passes over the source (epochs) while
they fit, then the rows whose start lies before what is left. The row at the
cut is taken in part, so the words taken equal the budget exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from . import common

#: Weights of the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MAX_EPOCHS = 3
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Each source's share of all words, by weight, capped at ``max_epochs`` of its own.

    ``sizes`` has one row per source: source, source_size. What a capped source
    can't take goes to the others by weight until none is above its cap. In
    order of cap per weight, the capped sources come first; the first source
    whose level (what is left over the weights left) fits under its own cap
    fixes the level of all that follow (levels only fall after it). Null sorts last among the sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumns(
        {
            "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")),
            "cap": F.col("source_size") * F.lit(max_epochs),
        }
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    fits = F.when(level * F.col("weight") <= F.col("cap"), level)
    return (
        weighed.withColumn("fitting_level", fits)
        .withColumn("level", F.max("fitting_level").over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("cap")), F.col("cap"))
            .cast("double")
            .alias("target"),
        )
    )


def mix(rows: DataFrame, size: str = "size", seed: int = SEED) -> DataFrame:
    """Adds source_size, target and ``taken``, the words the mix takes of each row.

    ``rows`` has doc_id, source and the size column, and must give the same
    rows each time it is read. The same rows give the same mix, whatever the
    partitioning. Rows of size 0 take no part and get 0.
    """
    ranges = common.key_ranges(rows.sparkSession)
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null is a source of its own
    targets = source_targets(rows.groupBy("source").agg(F.sum(size).alias("source_size")))
    targets = targets.select(group.alias("target_group"), "source_size", "target")
    keyed = rows.withColumns({"mix_group": group, "mix_key": F.xxhash64(F.lit(seed), "doc_id")})
    started = common.running_sums(keyed, "mix_group", "mix_key", ["doc_id", size], {"mix_start": F.col(size)}, ranges)
    budget = F.least(F.round("target").cast("long"), F.col("source_size") * MAX_EPOCHS)
    left = F.try_mod(budget, F.col("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least(F.col(size), left - F.col("mix_start")))
    return (
        started.join(targets, F.col("mix_group") == F.col("target_group"))
        .withColumn("taken", F.coalesce(epochs * F.col(size) + part, F.lit(0)).cast("long"))
        .drop("mix_group", "target_group", "mix_key", "mix_start")
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and size: the words of the text, none for a null text."""
    words = F.regexp_count("text", F.lit(common.WORD))
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document.

    Returns doc_id, size (words), source_size, target and taken (words,
    repeats counted). A null text has no words and is not taken; an empty
    table gives no rows.
    """
    sizes = config.materialize(word_counts(common.read_table(spark, tables_dir, "documents")), "sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken")


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, columns unchanged.

    Documents stay whole: the one at a source's cut comes in if at least half
    of it lies within the budget.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(common.WORD)), F.lit(0)).cast("long")
    sizes = docs.select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("text_hash"))
    mixed = mix(config.materialize(sizes, "sizes"))
    copies = (
        mixed.where(F.col("taken") > 0)
        .select(
            F.struct("doc_id", "source", "text_hash").alias("mix_row"),
            F.round(F.col("taken") / F.col("size")).cast("int").alias("mix_copies"),
        )
        # Rows that are equal throughout count once here and come from ``docs`` as they are.
        .groupBy("mix_row")
        .agg(F.max("mix_copies").alias("mix_copies"))
        .where("mix_copies > 0")
    )
    keyed = docs.withColumn("mix_row", F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")))
    return (
        keyed.join(copies, "mix_row")
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
        .select(*[keyed[c] for c in docs.columns])
    )
