import hashlib
import random
from collections import Counter

from sessionkit.llm import fingerprints

from . import helpers


def weighted_jaccard(a, b):
    """Of the words, each weighing its count times its length."""
    a, b = (Counter(w.decode() for w in t.encode().split()) for t in (a, b))
    weigh = lambda words: sum(len(w) * n for w, n in words.items())
    return weigh(a & b) / weigh(a | b) if a | b else 1.0


def test_edits_and_likeness(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = [("é" if i % 5 == 0 else "w") * rng.randint(1, 9) + str(i) for i in range(500)]
    rows = [(3 * i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 300))), "s") for i in range(10, 130)]
    rows += helpers.ODD
    rng.shuffle(rows)
    folder = helpers.tables(spark, tmp_path, rows, extra=("id", "head", "which"))
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark, folder).collect()}
    assert fingerprints.fingerprint_documents(spark, folder).count() == len(rows)
    order = sorted({i: t or "" for i, t, _ in rows}.items(), key=lambda r: (r[0] is not None, r[0]))
    errors = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + after[:quarter]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors.append(got[i].near_edited - weighted_jaccard(text, edited))
        errors.append(got[i].near_next - weighted_jaccard(text, after))
    assert abs(sum(errors) / len(errors)) < 0.015 and max(map(abs, errors)) < 0.25
    assert got[3].fingerprint == got[4].fingerprint and got[3].near_next == 1.0


def test_repeated_words_count_as_often_as_they_occur(spark, tmp_path):
    texts = ["much " * 90 + "rare " * 10, "rare " * 90 + "much " * 10, "much " * 90 + "seldom " * 10]
    folder = helpers.tables(spark, tmp_path, [(i, t, "s") for i, t in enumerate(texts)])
    got = {r.doc_id: r.near_next for r in fingerprints.fingerprint_documents(spark, folder).collect()}
    for i, text in enumerate(texts):
        assert abs(got[i] - weighted_jaccard(text, texts[(i + 1) % 3])) < 0.25


def test_empty_table(spark, tmp_path):
    assert fingerprints.fingerprint_documents(spark, helpers.tables(spark, tmp_path, [])).count() == 0
