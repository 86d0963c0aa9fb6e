import random

import numpy as np
import pytest

from sessionkit.llm import language

from . import helpers

SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["schn", "ott", "burg", "elf"], "xc": ["ñe", "lla", "ció", "gu"]}


def sentence(rng, lang, words=12):
    """A made-up sentence of a made-up language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows = [(sentence(rng, lang, rng.randint(5, 60)), lang) for lang in SYLLABLES for _ in range(60)]
    return spark.createDataFrame([*rows, (None, "xa"), ("", "xb"), ("ka to", None)], "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return language.train(labelled)


def test_unseen_texts_get_their_language(spark, model):
    rng = random.Random(5)
    rows = [(i, sentence(rng, lang, 4), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, expected string"), model).collect()
    right = [r.lang_pred == r.expected for r in found]
    assert len(found) == len(rows) and np.mean(right) > 0.98
    assert np.mean([r.lang_pred == r.expected for r in found if r.accepted]) >= 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark, model):
    rows = [*helpers.ODD, (8, "123 !?", "s1"), (9, "Ж", "s1"), (10, "ka" * 3_000_000, "s1")]
    docs = helpers.documents(spark, rows, extra=("score", "accepted")).select("doc_id", "text")
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    for doc_id in (1, 2, 7, 8):
        assert tuple(found[doc_id])[1:] == ("und", 0.0, False)
    assert found[9].lang_pred in SYLLABLES and found[10].lang_pred == "xa"
    assert found[3][1:] == found[4][1:]


def test_long_texts_are_averaged_whole(monkeypatch):
    text = "Één woord " * 50 + "ab"
    whole = np.sort(np.concatenate(list(language.subwords(text))))
    monkeypatch.setattr(language, "CHUNK", 7)
    assert (np.sort(np.concatenate(list(language.subwords(text)))) == whole).all()
    assert len(list(language.subwords(text))) > 50


def test_calibration_accepts_only_reliable_answers():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 2000)
    signal = rng.exponential(1.0, 2000)
    logits = np.zeros((2000, 2))
    logits[np.arange(2000), labels] = signal - 0.5
    temperature, accept = language.calibrate(logits * 10, labels)
    weights = language._softmax(logits * 10 / temperature)
    accepted = weights.max(1) >= accept
    assert 0.5 < accept < 1 and (weights.argmax(1) == labels)[accepted].mean() >= 0.99
    assert temperature > 1


def test_nothing_labelled_and_empty_tables(spark, tmp_path):
    rows = language.identify_documents(spark, helpers.tables(spark, tmp_path / "none", [])).collect()
    assert rows == []
    docs = helpers.documents(spark, [(1, "some words", "s1")])
    assert language.train(docs.where("lang is null").select("text", "lang")) is None
    assert language.identify(docs.select("doc_id", "text"), None).first()["lang_pred"] == "und"


def test_languages_of_documents_that_were_held_out(spark, tmp_path):
    rng = random.Random(6)
    rows = [(i, sentence(rng, lang, 30), lang) for i, lang in enumerate(list(SYLLABLES) * 100)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = language.identify_documents(spark, str(tmp_path)).join(rows, "doc_id").where("held_out").collect()
    assert 60 < len(found) < 140 and all(r.lang == r.lang_pred for r in found)
