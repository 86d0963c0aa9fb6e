"""Document fingerprints by consistent weighted sampling.

Each word of a text weighs its count times its length in characters, so that
short function words count little. For each of the fingerprint's samples, every
word draws from gamma distributions seeded by the word alone, and the word with
the least value is the sample. Two texts agree in a sample with a probability
equal to the generalised Jaccard similarity of their weighted words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from . import common

SAMPLES = 40
#: Hex digits that stand for one sample in the fingerprint.
DIGITS = 4
#: Stands in for a null doc_id in joins; sorts before every other id, as null does.
NO_ID = -(2**63)


def sample(word: Column, log_weight: Column, number: int) -> Column:
    """The value a word draws for one sample: the least over a text's words is its sample.

    With r and c from Gamma(2, 1) and b uniform, t = floor(ln w / r + b) and
    the value is ln c - r (t - b + 1). Five uniforms come from two hashes.
    """
    first = F.xxhash64(word, F.lit(number))
    second = F.xxhash64(first)

    def uniform(bits: Column, shift: int) -> Column:
        return (F.shiftright(bits, shift).bitwiseAND(F.lit(2**31 - 1)) + F.lit(0.5)) / F.lit(2.0**31)

    r = -F.ln(uniform(first, 0) * uniform(first, 32))
    c = -F.ln(uniform(second, 0) * uniform(second, 32))
    b = uniform(first.bitwiseXOR(second), 16)
    return F.ln(c) - r * (F.floor(log_weight / r + b) - b + F.lit(1.0))


def counted_words(texts: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Replaces each text column by its distinct words, each as its count, a space and the word.

    Counts within the row, so words needn't move: equal words stand together
    once sorted, and the next word's place tells how many there are.
    """
    words = texts.select(
        *keys, *[F.sort_array(F.regexp_extract_all(name, F.lit(common.WORD), F.lit(0))).alias(name) for name in names]
    )

    def first_places(name: str) -> Column:
        return F.array_compact(
            F.transform(name, lambda word, i: F.when(~word.eqNullSafe(F.get(name, i - 1)), i))
        )

    def counts(name: str) -> Column:
        places = F.col(f"{name}_places")
        return F.zip_with(
            places,
            F.slice(places, 2, F.greatest(F.size(places), F.lit(1))),
            lambda here, following: F.concat_ws(
                " ", (F.coalesce(following, F.size(name)) - here).cast("string"), F.get(name, here)
            ),
        )

    placed = words.withColumns({f"{name}_places": first_places(name) for name in names})
    return placed.select(*keys, *[counts(name).alias(name) for name in names])


def least_samples(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """Per text (column ``part``, see ``counted_words``) the least value of each sample, as columns s0, s1 and so on.

    ``texts`` is partitioned by some of ``keys`` already if it is large, so that
    words needn't move. Texts without words give no row.
    """
    words = texts.select(*keys, F.explode("part").alias("counted")).select(
        *keys,
        F.substring_index("counted", " ", 1).cast("double").alias("count"),
        F.substring_index("counted", " ", -1).alias("word"),
    )
    weight = F.col("count") * F.char_length("word")
    drawn = words.select(*keys, F.xxhash64("word").alias("word"), F.ln(weight).alias("log_weight"))
    values = [F.min(sample(F.col("word"), F.col("log_weight"), n)).alias(f"s{n}") for n in range(samples)]
    return drawn.groupBy(*keys).agg(*values)


def fingerprint_text(values: list[Column]) -> Column:
    """The samples as hex digits; a text without words has zeros throughout."""
    short = [F.coalesce(F.xxhash64(v), F.lit(0)).bitwiseAND(F.lit(16**DIGITS - 1)) for v in values]
    return F.lower(F.concat(*[F.lpad(F.hex(s), DIGITS, "0") for s in short]))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of samples in which two fingerprints agree, from 0 to 1."""
    same = [
        (F.substring(a, 1 + DIGITS * n, DIGITS) == F.substring(b, 1 + DIGITS * n, DIGITS)).cast("int")
        for n in range(samples)
    ]
    total = same[0]
    for one in same[1:]:
        total = total + one
    return total / F.lit(float(samples))


def ring(rows: DataFrame) -> DataFrame:
    """Each distinct (id, text_hash) with the one before it, the first following the last.

    ``rows`` also has n_chars. The rows are cut into ranges of ids and written,
    so that each range is linked on its own; the ends of the ranges, one row
    each, link the ranges.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.distinct().repartitionByRange(parts, "id", "text_hash").withColumn("range", F.spark_partition_id())
    ranged = config.materialize(ranged, "ranges")
    this = F.struct("id", "text_hash", "n_chars")
    ends = ranged.groupBy("range").agg(F.max(this).alias("end"))
    by_range = Window.orderBy("range")
    whole = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select(
        F.col("range").alias("end_range"), F.coalesce(F.lag("end").over(by_range), F.last("end").over(whole)).alias("end")
    )
    inside = Window.partitionBy("range").orderBy("id", "text_hash")
    linked = ranged.withColumn("before", F.lag(this).over(inside)).join(ends, F.col("range") == F.col("end_range"))
    before = F.coalesce("before", "end")
    return linked.select(
        F.col("id").alias("next_id"),
        F.col("text_hash").alias("next_hash"),
        before["id"].alias("before_id"),
        before["text_hash"].alias("before_hash"),
        before["n_chars"].alias("before_chars"),
    )


def with_edits(docs: DataFrame, order: DataFrame) -> DataFrame:
    """Each text with its edit: the last quarter replaced by as much of the next document's beginning.

    ``docs`` has id, text_hash and text and no more, so that one shuffle of the
    texts serves both joins. Returns these with edited, partitioned by the two
    keys.
    """
    heads = (
        docs.join(order, (F.col("id") == F.col("next_id")) & (F.col("text_hash") == F.col("next_hash")))
        .select("before_id", "before_hash", F.expr("left(text, int(before_chars div 4))").alias("head"))
        .groupBy("before_id", "before_hash")
        .agg(F.max("head").alias("head"))  # repeated rows bring the same head
    )
    kept = F.expr("left(text, int(char_length(text) - char_length(text) div 4))")
    return docs.join(heads, (F.col("id") == F.col("before_id")) & (F.col("text_hash") == F.col("before_hash"))).select(
        "id", "text_hash", "text", F.concat(kept, "head").alias("edited")
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints every whole text and its edit, and compares them.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited (likeness of the text to its edit) and near_next (to the next
    document by doc_id; the first follows the last). A null text counts as
    empty; texts without words are alike. Rows that repeat stand once in the
    order and get the same result; a null doc_id comes first. An empty table
    gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    docs = common.read_table(spark, tables_dir, "documents").select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    keys = ["id", "text_hash"]
    order = config.materialize(ring(docs.select(*keys, F.char_length("text").alias("n_chars"))), "order")
    edits = with_edits(docs, order)
    # Words that both texts have equally often are sampled once.
    parts = counted_words(edits, keys, ["text", "edited"]).select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("which"), F.array_intersect("text", "edited").alias("part")),
                F.struct(F.lit(1).alias("which"), F.array_except("text", "edited").alias("part")),
                F.struct(F.lit(2).alias("which"), F.array_except("edited", "text").alias("part")),
            )
        ).alias("piece"),
    )
    least = least_samples(parts.select(*keys, "piece.which", "piece.part"), [*keys, "which"])
    both = []
    for other in (1, 2):
        both.append([F.min(F.when(F.col("which").isin(0, other), F.col(f"s{n}"))) for n in range(SAMPLES)])
    printed = least.groupBy(*keys).agg(
        fingerprint_text(both[0]).alias("fingerprint"), fingerprint_text(both[1]).alias("edited_fingerprint")
    )
    facts = edits.select(
        *keys, F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    blank = F.lit("0" * DIGITS * SAMPLES)
    told = config.materialize(
        facts.join(printed, keys, "left").withColumns(
            {c: F.coalesce(c, blank) for c in ("fingerprint", "edited_fingerprint")}
        ),
        "fingerprints",
    )
    following = (
        told.select(F.col("id").alias("next_id"), F.col("text_hash").alias("next_hash"), F.col("fingerprint").alias("next"))
        .distinct()
        .join(order, ["next_id", "next_hash"])
        .select("before_id", "before_hash", "next")
    )
    return told.join(
        following, (F.col("id") == F.col("before_id")) & (F.col("text_hash") == F.col("before_hash"))
    ).select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"),
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
