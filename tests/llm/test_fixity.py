import gzip
import random

from sessionkit.llm import fixity

SCHEMA = "archive string, offset long, content binary, digest int"


def test_audit_finds_exactly_the_damage(spark):
    rng = random.Random(1)
    records = {(rng.choice(["a", "a", "b", None]), rng.randrange(2**34)): rng.randbytes(20) for _ in range(3000)}
    records |= {("c", i * 100): b"same" for i in range(500)} | {("c", 7): None}
    copy, faults = dict(records), set()
    for place in rng.sample(sorted(records, key=str), 40):
        if place[0] == "c":
            continue
        kind = rng.choice(["changed", "missing", "extra"])
        if kind == "extra":
            place = (place[0], place[1] + 1)
        copy[place] = b"damaged for the test"
        if kind == "missing":
            del copy[place]
        faults.add((*place, kind))
    frames = [
        spark.createDataFrame([(a, o, None if c is None else bytearray(c), 1) for (a, o), c in side.items()], SCHEMA)
        for side in (records, copy)
    ]
    assert {tuple(r) for r in fixity.audit(*frames).collect()} == faults
    assert fixity.audit(frames[0], frames[0].repartition(3)).count() == 0
    assert fixity.audit(frames[0].limit(0), frames[0].limit(0)).count() == 0
    assert fixity.audit(frames[0].limit(0), frames[0]).count() == len(records)


def test_roots_tell_replicas_apart(spark):
    rows = [("a", i * 70_000, bytearray(b"x"), 1) for i in range(50)]
    roots = [
        fixity.merkle_tree(fixity.record_digests(spark.createDataFrame(side, SCHEMA)))[-1].first().digest
        for side in (rows, rows[::-1], rows[1:])
    ]
    assert roots[0] == roots[1] != roots[2]


def warc_record(rng, size):
    """A made-up record with a body of random bytes."""
    body = rng.randbytes(size)
    return b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (size, body)


def test_archive_files_are_read_and_compared(spark, tmp_path):
    rng = random.Random(2)
    files = {f"crawl-{n}.warc": [warc_record(rng, rng.choice([0, 10, 3000])) for _ in range(200)] for n in range(3)}
    places = {(name, sum(map(len, records[:i]))): i for name, records in files.items() for i in range(len(records))}
    changed = ("crawl-1.warc", 57)
    for side in ("original", "replica"):
        (tmp_path / side).mkdir()
        for name, records in files.items():
            if side == "replica" and name == changed[0]:
                at = records[57].index(b"Type")
                records = [*records[:57], records[57][:at] + b"type" + records[57][at + 4 :], *records[58:-1]]
            (tmp_path / side / name).write_bytes(b"".join(records))
            (tmp_path / side / f"{name}.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        original, replica = (fixity.read_archives(spark, str(tmp_path / side)) for side in ("original", "replica"))
        found = original.collect()
        assert {(r.archive, r.offset) for r in found if r.archive.endswith(".warc")} == set(places)
        assert {(r.archive.removesuffix(".gz"), r.offset) for r in found} == set(places) and len(found) == 2 * len(places)
        faults = {tuple(r) for r in fixity.audit(original, replica).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    at = {i: place for place, i in places.items() if place[0] == changed[0]}
    expected = {(*at[57], "changed"), (*at[199], "missing"), (*at[198], "changed")}
    # The last record of a file keeps its end, which tells it from the same record before others.
    assert {f for f in faults if f[0].endswith(".warc")} == expected
    assert {(f[0].removesuffix(".gz"), *f[1:]) for f in faults} == expected
