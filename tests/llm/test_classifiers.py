"""Held-out accuracy of the language and toxicity classifiers, and odd rows."""

import os

import numpy as np
import pytest

from tests.llm.rows import documents
from tidymail.llm import language_id, toxicity
from tidymail.llm.tables import load


def test_languages_of_held_out_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    truth = {r.doc_id: r.lang for r in load(spark, tables, "documents").select("doc_id", "lang").collect()}
    got = language_id.document_languages(spark, tables).collect()
    unseen = [r for r in got if r.held_out]
    assert len(got) == len(truth) and 0.2 < len(unseen) / len(got) < 0.3
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got)


def test_kernel_is_the_shared_part_of_two_texts():
    texts = ["abc", "abd", "xyz"]
    spectrum = language_id.Spectrum(np.unique(np.concatenate([c for t in texts for c in language_id._grams(t)])))
    rows = spectrum.presence(texts)
    # "abc" and "abd" have six sequences each and share a, b and ab.
    assert rows @ rows.T == pytest.approx(np.array([[1, 0.5, 0], [0.5, 1, 0], [0, 0, 1]]), abs=1e-6)


def test_odd_texts_have_no_language(spark):
    docs = documents(spark, [(1, "hello there", "en"), (2, "guten tag", "de"), (3, None, "en"), (4, "12 !?", "en"),
                             (5, "", None), (None, "hello", None), (1, "hello there", "en")])
    got = language_id.identify(docs, language_id.learn(docs)).collect()
    assert sorted((str(r.doc_id), r.lang_pred) for r in got) == [
        ("1", "en"), ("1", "en"), ("2", "de"), ("3", "und"), ("4", "und"), ("5", "und"), ("None", "en")]
    none = documents(spark, [])
    assert language_id.learn(none) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_toxicity_of_unseen_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    docs, labels = load(spark, tables, "documents"), load(spark, tables, "labels")
    seen = labels.where("doc_id % 2 = 0")
    chain = toxicity.learn(docs, seen, ["toxic"])
    truth = {r.doc_id: r.toxic for r in labels.where("doc_id % 2 = 1").collect()}
    got = {r.doc_id: r.is_toxic for r in toxicity.rate(docs, chain, ["toxic"]).collect() if r.doc_id in truth}
    wrong = sum(got[i] != bool(t) for i, t in truth.items())
    assert wrong <= 0.03 * len(truth)


def test_later_categories_use_earlier_ones():
    rng = np.random.default_rng(0)
    first = rng.integers(0, 2, 400)
    texts = [("marker " if a else "") + " ".join(rng.choice(["plain", "words", "here"], 5)) for a in first]
    chain = toxicity.fit(texts, np.column_stack([first, first]))
    found = chain.probabilities(["marker words here", "words here", ""])
    assert chain.links[1].earlier[0] > 0.1
    assert (found[0] > 0.7).all() and (found[1] < 0.3).all()


def test_labels_of_a_left_out_fold_do_not_choose_features(monkeypatch):
    monkeypatch.setattr(toxicity, "FEATURES", 20)
    rng = np.random.default_rng(1)
    texts = [" ".join("".join(rng.choice(list("abcdef"), 6)) for _ in range(12)) for _ in range(90)]
    targets, fold = rng.integers(0, 2, (90, 1)), np.arange(90) % toxicity.FOLDS
    few = toxicity.Rows.of(texts, toxicity._promising(texts, targets, fold))
    every, none = toxicity.Rows.of(texts), np.empty((90, 0))
    assert len(few.codes) < len(every.codes) / 2
    for k in range(toxicity.FOLDS):
        fits = [toxicity.Link.fit(rows, none, targets[:, 0].astype(float), fold != k) for rows in (few, every)]
        assert fits[0].codes.tolist() == fits[1].codes.tolist()


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark, [(1, None), (2, ""), (None, "x"), (2, "")])
    labels = spark.createDataFrame([(1, 0), (2, None), (9, 1)], "doc_id long, toxic int")
    for chain in (None, toxicity.learn(docs, labels, ["toxic"])):
        assert [r.is_toxic for r in toxicity.rate(docs, chain, ["toxic"]).collect()].count(True) in (0, 4)
    assert toxicity.learn(docs, labels.where("doc_id = 9"), ["toxic"]) is None
