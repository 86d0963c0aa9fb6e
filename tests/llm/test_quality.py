import random
from collections import Counter

from sessionkit.llm import quality

from . import helpers


def plain_counts(text):
    text = text or ""
    words = text.encode().split()
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_equal_brute_force(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["a", "b", "ç#", "d*|", "e\n", "f\n\n", "\x1cg", "h\xa0i", "\t"]
    texts = [" ".join(rng.choices(vocabulary[: rng.randint(1, 9)], k=rng.randint(0, 70))) for _ in range(300)]
    texts += ["x y z a b c d e f " * 40, "one two three four five six seven eight " * 2]
    rows = [(i, t, "s") for i, t in enumerate(texts, 100)] + helpers.ODD
    folder = helpers.tables(spark, tmp_path, rows, extra=("words", "lines", "host", "row", "kept"))
    got = quality.rate_documents(spark, folder).collect()
    counts = {i: plain_counts(t) for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        assert r[1:6] == counts[r.doc_id], r
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def corpus(rng):
    """Documents with a shared line, one that is little else, and two groups of copies."""

    def fresh(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    shared = "All rights reserved " + fresh(22)
    rows = [(i, f"{fresh(40)}\n{shared.upper() if i % 2 else shared}", "a") for i in range(30)]
    rows.append((50, f"{fresh(5)}\n{shared}", "a"))
    rows.append((51, f"{fresh(5)}\n{shared}", "b"))
    copied = fresh(60)
    rows += [(100 + i, copied, "a") for i in range(40)]
    near = [fresh(30), fresh(30)]
    rows += [(200 + i, f"{near[0]} {fresh(1)}\n{near[1]}", "a") for i in range(40)]
    return rows, shared


def test_boilerplate_goes_and_copies_stay(spark, tmp_path):
    rows, shared = corpus(random.Random(4))
    folder = helpers.tables(spark, tmp_path, rows)
    rejected = [r.doc_id for r in quality.rate_documents(spark, folder).collect() if not r.kept]
    assert rejected == [50]
    docs = helpers.documents(spark, rows + helpers.ODD)
    cleaned = quality.clean_documents(docs)
    assert cleaned.columns == docs.columns
    texts = {r.doc_id: r for r in cleaned.collect()}
    original = {i: t for i, t, _ in rows}
    assert sorted(texts) == sorted(set(original) - {50})
    for i, r in texts.items():
        expected = original[i].split("\n")[0] if i < 50 else original[i]
        assert r.text == expected and r.n_chars == len(expected)


def test_documents_with_common_words_are_distinct(spark):
    rng = random.Random(12)
    vocabulary = [f"word{i}" for i in range(300)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    footer, seldom = prose(25), prose(25)
    rows = [(i, f"{prose(600)}\n{footer}", "a") for i in range(12)]
    rows += [(100 + i, f"{prose(600)}\n{seldom}", "a") for i in range(9)]
    rows += [(200 + i, rows[0][1], "a") for i in range(40)]  # copies don't hide the footer
    # Half of each short text is the same, which makes them no copies of each other.
    notice = prose(30)
    rows += [(300 + i, f"{prose(30)}\n{notice}", "a") for i in range(200)]
    cleaned = {r.doc_id: r.text for r in quality.clean_documents(helpers.documents(spark, rows)).collect()}
    for i, text, _ in rows:
        assert cleaned[i] == (text if 100 <= i < 200 else text.split("\n")[0])


def test_many_near_copies_count_once(spark):
    rng = random.Random(13)
    words = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    rows = []
    for i in range(300):
        edited = list(words)
        edited[rng.randrange(60)] = f"new{i}"
        rows.append((i, " ".join(edited[:60]) + "\n" + " ".join(edited[60:]), "a"))
    cleaned = {r.doc_id: r.text for r in quality.clean_documents(helpers.documents(spark, rows)).collect()}
    assert cleaned == {i: text for i, text, _ in rows}


def test_pages_that_are_mostly_a_shared_notice_are_rejected(spark):
    rng = random.Random(14)

    def fresh(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    notice, article = fresh(120), fresh(200)
    rows = [(i, f"{fresh(12)}\n{notice}", "a") for i in range(300)]
    rows += [(300 + i, f"{fresh(50)}\n{notice}", "a") for i in range(5)]
    rows += [(400, article, "a")]
    cleaned = {r.doc_id: r.text for r in quality.clean_documents(helpers.documents(spark, rows)).collect()}
    assert cleaned == {i: text.split("\n")[0] for i, text, _ in rows[300:]}


def test_near_copies_with_edits_in_different_lines_stay(spark):
    rng = random.Random(15)
    lines = [[f"w{rng.randrange(10**6)}" for _ in range(15)] for _ in range(12)]
    rows = []
    for i in range(200):
        edited = [list(line) for line in lines]
        for _ in range(rng.randint(1, 8)):
            edited[rng.randrange(12)][rng.randrange(15)] = f"new{rng.randrange(10**6)}"
        del edited[rng.randrange(12) :][: rng.randint(0, 1)]
        rows.append((i, "\n".join(" ".join(line) for line in edited), "a"))
    cleaned = {r.doc_id: r.text for r in quality.clean_documents(helpers.documents(spark, rows)).collect()}
    assert cleaned == {i: text for i, text, _ in rows}


def test_verdicts_equal_a_plain_count(spark, tmp_path):
    """Where no text is a copy, a line counts in as many documents as hold it."""
    rng = random.Random(16)
    pool = [" ".join(f"p{rng.randrange(10**6)}" for _ in range(rng.randint(1, 30))) for _ in range(60)]
    rows = []
    for i in range(400):
        own = " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(6, 30)))
        lines = [own, *rng.sample(pool, rng.randint(0, 3))]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), rng.choice("ab")))
    holders = Counter((host, line) for _, text, host in rows for line in set(text.split("\n")))
    folder = helpers.tables(spark, tmp_path, rows)
    verdicts = {r.doc_id: r.kept for r in quality.rate_documents(spark, folder).collect()}
    for i, text, host in rows:
        left = sum(len(line.split()) for line in text.split("\n") if holders[host, line] < 10)
        assert verdicts[i] == (left >= 20), (text, left)
    assert 50 < sum(verdicts.values()) < 350


def test_empty_table(spark, tmp_path):
    folder = helpers.tables(spark, tmp_path, [])
    assert quality.rate_documents(spark, folder).count() == 0
    assert quality.clean_documents(helpers.documents(spark, [])).count() == 0
