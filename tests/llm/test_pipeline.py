import random
from collections import defaultdict

import corpus_pipeline
from sessionkit.llm import packing, tokens

from . import helpers


def test_stages_take_effect_in_turn(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, " ".join(f"word{rng.randrange(9999)}" for _ in range(200)), "ab"[i % 2]) for i in range(40)]
    rows += [(100 + i, rows[i][1], "a") for i in range(20)]  # copies
    rows.append((200, "too short", "a"))
    # The secret is made up for this test.
    rows.append((201, rows[0][1][::-1] + " password=0123456789abcdef0123", "b"))
    folder = helpers.tables(spark, tmp_path, rows + helpers.ODD, extra=("length",))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = spark.createDataFrame(out.collect(), out.schema)
        seen.append([r.doc_id for r in docs.collect()])
    assert sorted(seen[0]) == [*range(40), *range(100, 120), 201]
    assert sorted(seen[1]) == [*range(40), 201] == sorted(seen[2])
    assert all("0123456789abcdef" not in r.text for r in docs.collect())
    packed = corpus_pipeline.run(spark, folder).collect()
    bins = defaultdict(int)
    for r in packed:
        bins[r.sequence_id] += len(r.ids)
        assert len(r.ids) == r.length and (r.start + r.length <= 4096 or r.length)
    assert max(bins.values()) <= packing.SEQUENCE_TOKENS
    assert {r.doc_id for r in packed} <= set(seen[2]) and tokens.END_ID in packed[0].ids
