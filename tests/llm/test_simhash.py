import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sessionkit import config
from sessionkit.llm import simhash
from sessionkit.llm.components import components

from . import helpers


def plain_fingerprint(text):
    words = ("".join(c.lower() if c.isascii() else c for c in text or "")).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(edges):
    least = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    edges += [(rng.randint(300, 420), rng.randint(300, 420)) for _ in range(70)]
    edges = [e for e in edges if e[0] != e[1]]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == plain_components(edges)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_close_pair_is_connected(spark):
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(12):  # copies at up to 5 bits, and copies of copies
            p = rng.choice([p, *list(prints)[:3]])
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints = sorted(prints)
    edges = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if (a ^ b).bit_count() <= 3]
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    frame = spark.createDataFrame(signed, "fingerprint long")
    old, simhash.BLOCK = simhash.BLOCK, 8  # so that blocks are compared in pairs here
    try:
        links = [(r.a % 2**64, r.b % 2**64) for r in simhash.linked_fingerprints(frame).collect()]
    finally:
        simhash.BLOCK = old
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    assert plain_components(links) == plain_components(edges)


def test_copies_at_anchors_are_not_sent_to_every_machine(spark):
    path = config.fresh_path(spark, "prints")
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(path)
    links = simhash.linked_fingerprints(spark.read.parquet(path))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_groups_equal_all_pairs(spark, tmp_path):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 80, 400]))
        for copy in range(rng.choice([1, 1, 4])):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            rows.append((1000 - 10 * i - copy, " ".join(changed if copy > 1 else words).title(), "s"))
    rows += [r for r in helpers.ODD if r[0] is not None]
    folder = helpers.tables(spark, tmp_path, rows, extra=("fingerprint", "anchor"))
    got = simhash.group_near_duplicates(spark, folder).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    edges = [(i, j) for i in prints for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3]
    least = plain_components(edges)
    assert sorted(map(tuple, got)) == sorted((i, f"{prints[i]:016x}", least[i]) for i, _, _ in rows)


def test_one_of_each_group_stays(spark):
    docs = helpers.documents(spark, helpers.ODD)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 5, 6, None]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_or_none_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    given = [(None, 0), (None, 1), (None, 1), (5, 2), (5, 3), (4, 3)]
    rows = [(doc_id, texts[n], "s") for doc_id, n in given]
    docs = helpers.documents(spark, rows, extra=("root", "text_hash", "kept_row"))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(None, texts[0]), (None, texts[1]), (5, texts[2]), (4, texts[3])], key=str
    )
