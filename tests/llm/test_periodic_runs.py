import hashlib
import random

from sessionkit.llm import periodic_runs

from . import helpers


def all_runs(words):
    """Every run by comparing the words at every lag."""
    found = {}
    for q in range(1, len(words)):
        i = q
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            start, length = i - q, end - i + q
            if end > i and length >= max(6, 4 * q):
                found.setdefault((start, length), q)
            i = max(end, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def random_words(rng):
    words = [rng.choice("abcde"[: rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(0, 70))]
    for _ in range(rng.randint(0, 3) if words else 0):
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        for i in range(start + period, rng.randint(start, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_equal_those_of_every_lag():
    rng = random.Random(8)
    several = 0
    for _ in range(4000):
        words = random_words(rng)
        runs = periodic_runs.find_runs(words)
        assert runs == all_runs(words), words
        assert periodic_runs.collapse(words, runs) == without_repeats(words, runs)
        several += len(runs) > 1
    assert several > 200


def test_rows_of_odd_texts(spark):
    phrase = "I am sorry about that. " * 5
    rows = [*helpers.ODD, (8, f"Well, {phrase} no no no no no no no", "s1"), (9, "a b c a b c a b c a b", "s1")]
    docs = helpers.documents(spark, rows, extra=("start", "period", "collapsed"))
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert periodic_runs.periodic_runs(docs).count() == len(rows)
    empty = hashlib.sha256(b"").hexdigest()
    for doc_id in (1, 2, 7):
        assert tuple(got[doc_id]) == (doc_id, 0, None, None, None, None, empty, empty, "")
    assert tuple(got[6])[1:6] == (1, 0, 9000, 1, 9_000_000) and got[6].collapsed == "word"
    assert tuple(got[8])[1:6] == (2, 1, 25, 5, 5000)
    assert got[8].collapsed == "Well, I am sorry about that. no"
    assert got[8].runs_sha256 == hashlib.sha256(b"1,25,5\n26,7,1\n").hexdigest()
    assert got[9].n_runs == 0  # eleven words are less than four periods of three
    assert got[None].n_runs == 0


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(helpers.documents(spark, [])).count() == 0
