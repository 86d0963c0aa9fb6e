import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sessionkit.llm import sharding

from . import helpers


def test_slots_are_gapless_and_digests_right(spark, tmp_path):
    folder = helpers.tables(spark, tmp_path, helpers.ODD, extra=("shard", "slot", "size"))
    rows = sharding.shard_documents(spark, folder).collect()
    assert len(rows) == len(helpers.ODD)
    slots = defaultdict(list)
    texts = {i: (t or "").encode() for i, t, _ in helpers.ODD}
    for r in rows:
        slots[r.shard].append(r.slot)
        assert (r.size, r.text_crc32, r.law) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]), "key")
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_new_shard_only_takes_and_weights_set_shares(spark):
    keys = spark.range(20_000)
    placed = keys.select(
        sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 0]).alias("old"),
        sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 0, 1]).alias("new"),
    ).collect()
    assert all(r.new in (r.old, 4) for r in placed)
    shares = Counter(r.old for r in placed)
    assert shares[3] == 0 and abs(shares[2] / 20_000 - 0.5) < 0.02 and abs(shares[0] / 20_000 - 0.25) < 0.02


def test_empty_table(spark, tmp_path):
    assert sharding.shard_documents(spark, helpers.tables(spark, tmp_path, [])).count() == 0
