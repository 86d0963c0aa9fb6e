"""The language of texts, from the average of hashed subword embeddings.

A subword is three to five bytes of a lower-case word with its ends marked. Each
hashes to a row of an embedding table; a text is the average of its subwords'
rows, and a linear softmax turns that into language probabilities. Both tables
are trained together by stochastic gradient descent on passages of labelled
documents. Passages kept apart then set the temperature that makes the
probabilities honest, and the least probability at which an answer is accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import common

#: What a text is labelled that has no letter, or when there was nothing to learn from.
UNDETERMINED = "und"
#: Passages learned from: so many of each language, each of at most so many characters.
PASSAGES, PASSAGE_CHARS = 2000, 200
#: Rows of the embedding table and their length.
BUCKETS, WIDTH = 2**16, 16
SIZES = (3, 4, 5)
EPOCHS, BATCH, RATE = 4, 32, 0.5
#: One passage in so many is kept apart to calibrate the answers.
KEPT_APART = 5
#: Share of accepted answers that must be right on the passages kept apart.
PRECISION = 0.99
#: Subwords are looked up for so many bytes at a time, whatever the text's length.
CHUNK = 1 << 20

#: Every run of bytes that are neither ASCII letters nor part of a longer character.
_GAPS = re.compile(rb"[^a-z\x80-\xff]+")


def subwords(text: str) -> Iterator[np.ndarray]:
    """The embedding rows of the text's subwords, in blocks of bounded size."""
    data = b" " + _GAPS.sub(b" ", text.lower().encode("utf-8", "replace")).strip() + b" "
    for at in range(0, max(len(data) - SIZES[0] + 1, 1), CHUNK):
        codes = np.frombuffer(data, np.uint8)[at : at + CHUNK + SIZES[-1] - 1].astype(np.uint32)
        gap = codes == 32
        rows = []
        for size in SIZES:
            # A subword begins before the end of the block; the bytes after it only complete it.
            count = min(len(codes) - size + 1, CHUNK)
            if count > 0:
                hashed = np.full(count, size, np.uint32)
                inner = np.zeros(count, bool)
                for k in range(size):
                    hashed = (hashed ^ codes[k : k + count]) * np.uint32(16777619)
                    if 0 < k < size - 1:
                        inner |= gap[k : k + count]
                rows.append((hashed ^ (hashed >> np.uint32(15)))[~inner] % np.uint32(BUCKETS))
        if rows:
            yield np.concatenate(rows)


@dataclass
class LanguageModel:
    """What a trained identifier needs: a score per subword row and language, and its calibration."""

    languages: list[str]
    scores: np.ndarray
    temperature: float = 1.0
    accept: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        """Scores of a text: the average over its subwords."""
        total, count = np.zeros(len(self.languages)), 0
        for rows in subwords(text):
            total += self.scores[rows].sum(0, dtype=float)
            count += len(rows)
        return total / max(count, 1)

    def predict(self, text: str) -> tuple[str, float]:
        """The most probable language and its probability."""
        weights = _softmax(self.logits(text) / self.temperature)
        best = int(weights.argmax())
        return self.languages[best], float(weights[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def labelled_passages(docs: DataFrame, passages: int = PASSAGES) -> DataFrame:
    """At most ``passages`` different passages (text, lang) of each language, drawn evenly from all documents.

    Whole texts are cut into passages. Of a language with many, only a share by
    hash is looked at, four times what is needed, so that hardly any text is
    shuffled; of those, the passages with the least hashes are taken. Reruns
    agree, and a repeated passage counts once.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"))
    share = F.lit(4.0 * passages * PASSAGE_CHARS) / F.greatest("chars", F.lit(1))
    # A passage ends with a word, unless the word is too long for one.
    cut = F.regexp_extract_all("text", F.lit(rf"(?s)(\S.{{0,{PASSAGE_CHARS - 1}}}(?!\S)|\S{{{PASSAGE_CHARS}}})"), F.lit(1))
    pieces = labelled.select("lang", F.explode(cut).alias("text")).withColumn("hash", F.xxhash64("text"))
    # One row per language, as many as the model has classes, so that passages are dropped before any shuffle.
    shares = F.broadcast(sizes.select("lang", share.alias("share")))
    looked_at = pieces.join(shares, "lang").where(
        (F.col("hash") / F.lit(2.0**64) + F.lit(0.5) < F.col("share")) & F.col("text").rlike(r"\p{L}")
    )
    order = Window.partitionBy("lang").orderBy("hash", "text")
    distinct = looked_at.select("lang", "text", "hash").distinct()
    return distinct.withColumn("place", F.row_number().over(order)).where(F.col("place") <= passages).select("text", "lang")


def train(docs: DataFrame, passages: int = PASSAGES, seed: int = 5) -> LanguageModel | None:
    """A model of the languages in ``docs`` (text, lang); None if nothing is labelled.

    Only the bounded sample of passages reaches Spark's driver.
    """
    sample = labelled_passages(docs, passages).orderBy("lang", F.xxhash64("text"), "text").collect()
    if not sample:
        return None
    languages = sorted({row["lang"] for row in sample})
    labels = np.array([languages.index(row["lang"]) for row in sample])
    rows = [np.concatenate(list(subwords(row["text"]))) for row in sample]
    apart = np.arange(len(sample)) % KEPT_APART == KEPT_APART - 1
    table, linear = _descend([r for r, a in zip(rows, apart, strict=True) if not a], labels[~apart], len(languages), seed)
    model = LanguageModel(languages, (table @ linear).astype(np.float32))
    if apart.any():
        logits = np.array([model.logits(row["text"]) for row, a in zip(sample, apart, strict=True) if a])
        model.temperature, model.accept = calibrate(logits, labels[apart])
    return model


def _descend(rows: list[np.ndarray], labels: np.ndarray, languages: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Embedding table and linear layer after stochastic gradient descent on the log loss."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH))
    linear = np.zeros((WIDTH, languages))
    linear[:] = rng.normal(0, 0.1, linear.shape)
    steps, step = EPOCHS * -(-len(rows) // BATCH), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            sizes = np.array([len(rows[i]) for i in batch])
            flat = np.concatenate([rows[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), sizes)
            average = np.add.reduceat(table[flat], np.cumsum(sizes) - sizes) / sizes[:, None]
            slope = _softmax(average @ linear)
            slope[np.arange(len(batch)), labels[batch]] -= 1
            rate = RATE * (1 - step / steps)
            step += 1
            back = (slope @ linear.T) / sizes[:, None]
            linear -= rate * average.T @ slope
            np.subtract.at(table, flat, rate * back[owner])
    return table, linear


def calibrate(logits: np.ndarray, labels: np.ndarray, precision: float = PRECISION) -> tuple[float, float]:
    """The temperature with the least log loss, and the least probability to accept.

    Of the answers at least that probable, ``precision`` are right.
    """
    known = np.arange(len(labels))

    def loss(temperature: float) -> float:
        return -np.log(np.maximum(_softmax(logits / temperature)[known, labels], 1e-300)).mean()

    temperature = min(np.geomspace(0.02, 20, 200), key=loss)
    weights = _softmax(logits / temperature)
    order = np.argsort(-weights.max(1), kind="stable")
    right = np.cumsum(weights.argmax(1)[order] == labels[order]) / (known + 1)
    enough = np.flatnonzero(right >= precision)
    return float(temperature), float(weights.max(1)[order][enough[-1]]) if len(enough) else 1.0


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds to (doc_id, text, ...) the language of every whole text.

    Returns the other columns, then lang_pred, score (its calibrated
    probability) and accepted (probable enough to rely on). A null text, one
    without a letter, or a missing model gives ``und``, 0.0 and false. Equal
    scores go to the language that sorts first.
    """
    others = [c for c in docs.columns if c != "text"]
    kept = docs.select(*others, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    schema = kept.drop("text").schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(len(others)):
                text = value.as_py()
                found.append((UNDETERMINED, 0.0) if text is None or model is None else model.predict(text))
            accepted = [model is not None and name != UNDETERMINED and score >= model.accept for name, score in found]
            columns = [
                pa.array([name for name, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64()),
                pa.array(accepted, pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(others)] + columns, names)

    return kept.mapInArrow(run, schema)


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Returns doc_id, held_out (true for the third by hash of doc_id that is not
    learned from), lang_pred, score and accepted. A null doc_id is not held
    out. An empty table gives no rows.
    """
    docs = common.read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out).select("text", "lang"))
    return identify(docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text"), model)
