"""All personal data in these texts is made up for the tests."""

import hashlib
import random
import re

from sessionkit.llm import personal_data

from . import helpers

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, match):
    digits = [int(c) for c in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    spans = []
    for n, (kind, pattern) in enumerate(RULES.items()):
        spans += [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if holds(kind, m[0])]
    return [s[2] for s in sorted(spans)]


def test_patterns_equal_the_stated_rules(spark, tmp_path):
    rng = random.Random(8)
    bits = ["a.b", "@", "x-1", ".com", "_", "1.2.3", ".256", ".07", "4033858070449578", "+1 (853) 555", "-6478", " ", "é", "7", "\n", "-"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(600)]
    texts += ["4 0-3 3858070449578, mail x@y.example.com and +44 20 7946 0958", "1 2" * 20_000, "a" * 200_000, "𝒳 10.0.0.1"]
    texts += ["call (555) 010-4477 now", "ticket 20240117 00, version 3.10.22"]
    rows = list(zip(range(100, 9999), texts, ["s"] * 9999)) + helpers.ODD
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark, helpers.tables(spark, tmp_path, rows, ("base",))).collect()}
    for i, text in enumerate(texts, 100):
        expected = plain_spans(text)
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("other")] == expected
        assert got[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert list(got[i][1:5]) == [sum(s.startswith(k) for s in expected) for k in RULES]
    assert got[1].spans == "" and got[len(texts) + 98].spans == "other:5:19" and got[len(texts) + 99].spans == ""


def test_neighbouring_numbers_are_found_one_by_one(spark):
    texts = ["call +1 (826) 555-4081 190.137.223.204", "phone 555-123-4567 555-987-6543"]
    docs = helpers.documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    found = {r.doc_id: sorted((s.start, s.end) for s in r.more) for r in personal_data.find(docs).collect()}
    assert found == {0: [(5, 22)], 1: [(6, 18), (19, 31)]}


def test_lines_that_no_generator_made(spark):
    """Written by hand: what is found must be what is marked by brackets, on at least 9 lines of 10."""
    lines = [
        "You can call <020 7946 0958> until six.",
        "Write to <jane at example dot org> for a copy.",
        "My mobile is <07700 900123>, text me.",
        "Phone: <(212) 555-0187> (home)",
        "Reach the office on <01 42 68 53 00> in Paris.",
        "Contact <bob (at) shop.example.net> about it",
        "Please send it to my account <DE44 5001 0517 5407 3249 31> today.",
        "Tel. <030 1234 5678>",
        "The ratio 123 456 7890 units was measured twice.",
        "Order 555-123-4567 was shipped on 2024-01-17.",
        "In 2023 there were 100 200 300 400 grains of sand.",
        "See ISBN 978-3-16-148410-0, page 12.",
        "They met at noon dot and left.",
        "version 10.22.333.4444 of the table 12 34 56 78 90",
        "Results: 0.123 0.456 0.789 0.101",
        "The total is 1234567890 points for item 99-88-77.",
    ]
    docs = helpers.documents(spark, [(i, re.sub("[<>]", "", line), "s") for i, line in enumerate(lines)])
    found = {r.doc_id: [(s.start, s.end) for s in r.more] for r in personal_data.find(docs).collect()}
    expected = [[(line.index("<"), line.index(">") - 1)] if "<" in line else [] for line in lines]
    wrong = [(line, found[i]) for i, line in enumerate(lines) if found[i] != expected[i]]
    assert 10 * len(wrong) <= len(lines), wrong
    assert found[0] == expected[0] and found[1] == expected[1] and found[8] == []


def test_trees_on_held_out_candidates(spark):
    trees, threshold = personal_data.fit(spark)
    rows = spark.createDataFrame(personal_data.made_up_candidates(1000, 77), "kind int, match string, before string, personal int")
    seen = personal_data.features(0, rows["match"], rows["before"])
    seen[0] = rows["kind"].cast("double")
    said = rows.select("personal", (personal_data.score(trees, seen) >= threshold).alias("chosen")).collect()
    chosen = [r.personal for r in said if r.chosen]
    assert sum(chosen) / len(chosen) > 0.95 and sum(chosen) / sum(r.personal for r in said) > 0.8
