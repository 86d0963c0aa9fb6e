"""Quality rules from how often lines occur across documents.

Lines are normalised and hashed, and the distinct documents that hold each are
counted per host. A line in too many of them is boilerplate and is removed; a
document with too few words left is rejected.

Copies must not make their own text boilerplate: removing them is the
deduplicator's work. Exact copies count once. Near copies are told from pages
that merely share a long notice by what stands beside the shared lines: in a near
copy that, too, is mostly found in other texts, while a page has words of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from . import common

#: A line in this many distinct documents of one host is boilerplate.
LINE_DOCUMENTS = 10
#: A document needs this many words, with and without its boilerplate.
LEAST_WORDS = 20
#: Words per window, and the percentage of words in repeated windows that a document may have.
WINDOW = 8
MOST_REPEATED = 30
#: Words per shingle, and how many shingles are kept of each text (those with the least hashes).
SHINGLE = 5
SAMPLE = 128
#: A shingle in so many texts is copied. A text is a copy if half of what isn't shared lines is copied.
COPIED_TEXTS = 3

_SPACE = r"[\x20\x09-\x0D]+"


def line_key(line: Column, host: Column) -> Column:
    """One hash for a host's line, ignoring case and white space."""
    plain = F.trim(F.regexp_replace(F.lower(line), _SPACE, " "))
    return F.xxhash64(plain, F.coalesce(host, F.lit("")), host.isNull())


def text_lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(common.WORD)))


def placed_repeats(windows: Column) -> Column:
    """Hashes and places of a text's windows, equal ones together; null if no window occurs twice."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed)


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row of numbers per document, from one pass over the whole texts.

    Columns: doc_id, text_hash, host, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, sample (the least 32-bit hashes of the text's
    shingles, each followed by 32 bits for the line where it begins) and lines
    (key and words of each line with a word).
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.col(host).cast("string").alias("host"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(common.WORD), F.lit(0)).alias("words"),
        text_lines(text).alias("line_texts"),
    )
    hashed = split.select(
        "doc_id",
        "text_hash",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("line_texts") - F.size(F.array_distinct("line_texts"))).cast("long").alias("n_dup_lines"),
        F.transform(
            "line_texts",
            lambda line: F.struct(
                line_key(line, F.col("host")).alias("key"), F.regexp_count(line, F.lit(common.WORD)).alias("words")
            ),
        ).alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)))
    # Past the last word there is null, which the hash skips, so short texts have shingles too.
    shingles = F.transform("hashes", lambda word, i: F.xxhash64(*[F.get("hashes", i + k) for k in range(SHINGLE)]))
    # Zipped, not looked up by place: the optimizer would work out the line numbers anew for every word.
    line_numbers = F.flatten(F.transform("lines", lambda line, i: F.array_repeat(i, line["words"])))
    placed_shingles = F.zip_with(
        shingles, line_numbers, lambda shingle, line: F.shiftleft(F.shiftright(shingle, 32), 32) + line
    )
    windowed = hashed.withColumns(
        {
            "sample": F.slice(F.sort_array(placed_shingles), 1, SAMPLE),
            "windows": F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))),
        }
    )
    placed = windowed.withColumn("placed", placed_repeats(F.col("windows")))
    # Windows with an equal neighbour are repeats; each covers the words up to the next one.
    pairs = F.zip_with(
        "placed",
        F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(1))),
        lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])),
    )
    repeats = placed.withColumn(
        "repeats", F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))))
    )
    covered = F.zip_with(
        "repeats",
        F.slice("repeats", 2, F.greatest(F.size("repeats"), F.lit(1))),
        lambda here, following: F.least(F.lit(WINDOW), F.coalesce(following - here, F.lit(WINDOW))),
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, words: total + words)
    return repeats.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop(
        "hashes", "windows", "placed", "repeats"
    )


def copies(measured: DataFrame, shared: DataFrame) -> DataFrame:
    """Of the texts that hold ``shared`` lines (text_hash, key), the near copies (copy_hash).

    A text is one if at least half of the rest of its sample stands in
    COPIED_TEXTS texts or more, or if it has no other lines.
    """
    keys = shared.groupBy(F.col("text_hash").alias("holder")).agg(F.collect_set("key").alias("keys"))
    texts = measured.groupBy("text_hash").agg(F.first("sample").alias("sample"), F.first("lines.key").alias("lines"))
    # The line number is the lower half of a sampled value.
    line = lambda shingle: F.get("lines", shingle.bitwiseAND(F.lit(2**32 - 1)).cast("int"))
    rest = F.filter("sample", lambda shingle: ~F.array_contains("keys", line(shingle)))
    hashes = F.array_distinct(F.transform(rest, lambda shingle: F.shiftright(shingle, 32).cast("int")))
    own = texts.join(keys, F.col("text_hash") == F.col("holder")).select("text_hash", hashes.alias("hashes"))
    own = config.materialize(own, "own-text")
    shingles = own.select("text_hash", F.explode("hashes").alias("shingle"))
    copied = shingles.groupBy(F.col("shingle").alias("found")).agg(F.count("*").alias("texts")).where(f"texts >= {COPIED_TEXTS}")
    counted = (
        shingles.join(copied, F.col("shingle") == F.col("found"))
        .groupBy(F.col("text_hash").alias("copy_hash"))
        .agg(F.count("*").alias("copied"))
    )
    return (
        own.join(counted, F.col("text_hash") == F.col("copy_hash"), "left")
        .where(2 * F.coalesce("copied", F.lit(0)) >= F.size("hashes"))
        .select(F.col("text_hash").alias("copy_hash"))
    )


def boilerplate(measured: DataFrame, limit: int = LINE_DOCUMENTS) -> DataFrame:
    """Keys of the lines that ``limit`` distinct documents of a host share, one row each (frequent_key).

    All near copies that hold a line count as one document together.
    """
    lines = measured.select("text_hash", F.explode("lines.key").alias("key")).distinct()
    often = lines.groupBy(F.col("key").alias("often_key")).agg(F.count("*").alias("texts")).where(F.col("texts") >= limit)
    shared = config.materialize(
        lines.join(often, F.col("key") == F.col("often_key")).select("text_hash", "key"), "shared-lines"
    )
    copied = F.col("copy_hash").isNotNull()
    return (
        shared.join(copies(measured, shared), F.col("text_hash") == F.col("copy_hash"), "left")
        .groupBy(F.col("key").alias("frequent_key"))
        .agg((F.count_if(~copied) + F.max(copied.cast("int"))).alias("documents"))
        .where(F.col("documents") >= limit)
        .select("frequent_key")
    )


def judge(measured: DataFrame) -> DataFrame:
    """Adds base_failed, kept and removed (keys of the boilerplate lines in the document, or null).

    ``measured`` must be stable and have a row number, ``row``.
    """
    found = (
        measured.select("row", F.explode("lines").alias("line"))
        .select("row", "line.key", "line.words")
        .join(boilerplate(measured), F.col("key") == F.col("frequent_key"))
        .groupBy(F.col("row").alias("found_row"))
        .agg(F.sum("words").alias("removed_words"), F.collect_set("key").alias("removed"))
    )
    n = F.col("n_words")
    base_failed = (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * n)
    depleted = n - F.coalesce("removed_words", F.lit(0)) < LEAST_WORDS
    return (
        measured.join(found, F.col("row") == F.col("found_row"), "left")
        .withColumns({"base_failed": base_failed, "kept": ~base_failed & ~depleted})
        .drop("found_row", "removed_words")
    )


def judged_documents(docs: DataFrame) -> DataFrame:
    """``judge`` over the documents, measured once and written without their texts."""
    numbered = measure(docs).withColumn("row", F.monotonically_increasing_id())
    return judge(config.materialize(numbered, "measured"))


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges every document, with its source as the host.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words, or too many in repeated
    8-word windows) and kept. A null text has no words and fails; repeated
    rows are judged alike; an empty table gives no rows.
    """
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged_documents(common.read_table(spark, tables_dir, "documents")).select(*columns)


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, without their boilerplate lines; n_chars follows the text."""
    kept = (
        judged_documents(docs)
        .where("kept")
        .groupBy(F.struct("doc_id", "text_hash", "host").alias("judged"))
        .agg(F.first("removed").alias("removed_keys"))
    )
    host = F.col("source").cast("string")
    rows = docs.withColumn("judged", F.struct("doc_id", F.xxhash64("text").alias("text_hash"), host.alias("host")))
    left = F.filter(
        F.split("text", "\n"), lambda line: ~F.array_contains(F.col("removed_keys"), line_key(line, host))
    )
    text = F.when(F.col("removed_keys").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    cleaned = rows.join(kept, "judged").withColumn("text", text)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)
