"""Small document tables for the tests."""

from __future__ import annotations

import os

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, extra=()):
    """Rows of (doc_id, text, source) as a documents table, with clashing extra columns if named."""
    full = [(i, t, "en", s, len(t) if t is not None else None) + tuple(7 for _ in extra) for i, t, s in rows]
    return spark.createDataFrame(full, DOCUMENTS + "".join(f", {name} int" for name in extra))


def tables(spark, folder, rows, extra=()):
    """Writes a documents table into a new folder and returns the folder."""
    documents(spark, rows, extra).write.parquet(os.path.join(folder, "documents.parquet"))
    return str(folder)


#: Nulls in every column, empty and long texts, ties, a repeated row.
ODD = [
    (None, "a key that is null", "s1"),
    (1, None, "s1"),
    (2, "", None),
    (3, "same text", "s2"),
    (4, "same text", "s2"),
    (5, "repeated row", "s1"),
    (5, "repeated row", "s1"),
    (6, "word " * 9000, "s3"),
    (7, " \n\t ", "s3"),
]
