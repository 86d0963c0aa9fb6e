import itertools
import random
import zlib
from array import array
from collections import defaultdict

from tokenizers import Tokenizer

from sessionkit.llm import packing, tokens

from . import helpers


def test_fullest_equals_trying_every_combination():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 15): rng.randint(1, 3) for _ in range(rng.randint(1, 4))}
        room = rng.randint(0, 40)
        chosen = packing.fullest(counts, room)
        sums = {
            sum(n * k for n, k in zip(counts, some))
            for some in itertools.product(*[range(c + 1) for c in counts.values()])
        }
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(0 < k <= counts[n] for n, k in chosen.items())


def test_packing_is_whole_gapless_and_tight(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["the", "Thing", "naïve", "x1y22", "it's,", "?!", "co-op.", "<|endoftext|>", "<|ENDOFTEXT|>", "ÉÉ.", "\x1cq"]
    rows = [(i, rng.choice(" \n").join(rng.choices(vocabulary, k=rng.randint(0, 900))), "s") for i in range(10, 150)]
    rows += helpers.ODD
    folder = helpers.tables(spark, tmp_path, rows, extra=("length", "piece", "offset"))
    got = packing.pack_documents(spark, folder).collect()
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    expected = []
    for doc_id, text, _ in rows:
        ids = array("I", tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            expected.append((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r[:5] for r in got), key=str) == sorted(expected, key=str)
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(bins) <= 1.05 * -(-sum(r.length for r in got) // 4096) + 1


def test_ids_come_along_on_request(spark):
    docs = helpers.documents(spark, helpers.ODD)
    for r in packing.pack_corpus(docs, capacity=64, with_ids=True).collect():
        assert len(r.ids) == r.length and zlib.crc32(array("I", r.ids).tobytes()) == r.ids_crc32
    assert packing.pack_corpus(docs.limit(0)).count() == 0
