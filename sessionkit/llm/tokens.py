"""Token ids of whole documents, cut into pieces that fit one sequence."""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: The tokenizer's id that ends every document.
END_ID = 1
#: Marks that end a word and never join its token, so "word," is "word" then ",".
ENDINGS = b".,!?*$%&#:;)"
#: Distinct words whose ids a worker remembers at a time; only speed depends on it.
REMEMBERED = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenizer_path() -> str:
    """The default vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte: itself if printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(256 + n) for n, b in enumerate(others)}


def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit words.

    The vocabulary never joins tokens across white space, so each word is
    encoded once and remembered. Lower-case words of letters alone go straight
    to the merge rules; the steps before those would leave them as they are.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    merge, letters = tokenizer.model.tokenize, _byte_letters()
    known: dict[bytes, bytes] = {}

    def ids_of(word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text.islower() and unicodedata.is_normalized("NFC", text):
            found = [t.id for t in merge(text if text.isascii() else word.decode("latin-1").translate(letters))]
        else:
            found = tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", found).tobytes()

    def learn(word: bytes, special: bool) -> None:
        stem = word.rstrip(ENDINGS)
        if special or stem == word or not stem[-1:].isalnum():
            known[word] = ids_of(word)
            return
        end = word[len(stem) :]
        for part in (stem, end):
            if part not in known:
                known[part] = ids_of(part)
        known[word] = known[stem] + known[end]

    def encode(text: str) -> bytes:
        data = text.encode("utf-8", "replace")
        # Special tokens such as <|endoftext|> are matched before lower-casing.
        special = b"<|" in data
        words = data.split() if special else data.lower().split()
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            learn(word, special)
        return b"".join(map(known.__getitem__, words))

    return encode


def token_pieces(docs: DataFrame, longest: int, path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Every document's ids, ended by id 1, in pieces of at most ``longest`` ids.

    Only longer documents are cut; all their pieces but the last are full. A
    null text counts as empty and gives the single id 1. Returns doc_id,
    piece, start, length and ids_crc32, and ``ids`` if asked for.
    """
    path = path or tokenizer_path()
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path)
        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            rows: list[tuple] = []
            ids: list[bytes] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = memoryview(encode(text.as_py() or "") + end)
                for piece, at in enumerate(range(0, len(data), 4 * longest)):
                    part = data[at : at + 4 * longest]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        ids.append(part)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else []
            if with_ids and rows:
                flat = pa.array(memoryview(b"".join(ids)).cast("i"), pa.int32())
                ends = pa.array([0, *[len(p) // 4 for p in ids]], pa.int32())
                columns.append(pa.ListArray.from_arrays(pa.compute.cumulative_sum(ends), flat))
                names.append("ids")
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(cut, schema)
