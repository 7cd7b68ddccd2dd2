"""Benchmark passages against a word-by-word search."""

import os
import re

import pytest

from tests.llm.rows import documents
from tidymail.llm import decontamination as dc


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(docs, items, size=13):
    out = []
    for doc_id, text in docs:
        words, hit, ids = _words(text), set(), set()
        for item_id, item in items:
            own = _words(item)
            for i in range(max(0, len(own) - size) + 1 if own else 0):
                part = own[i:i + size]
                for j in range(len(words) - len(part) + 1):
                    if words[j:j + len(part)] == part:
                        hit.update(range(j, j + len(part)))
                        ids.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(ids)))
    return sorted(out, key=str)


LONG = " ".join(f"w{i}" for i in range(40))
ITEMS = [(1, LONG), (2, "Short item here"), (10, "short ITEM, here!"), (3, None), (4, "..."), (5, "one"), (6, LONG + " tail")]
DOCS = [(1, "before " + " ".join(f"W{i}" for i in range(5, 25)) + " after"), (2, "a short-item/here and short item here"),
        (3, None), (4, ""), (5, "One two one"), (6, " ".join(f"w{i}" for i in range(12))), (7, LONG.replace(" ", ", ")),
        (8, "É é short item é here"), (9, "clean text " * 3000), (1, "short item here again"), (None, LONG)]


@pytest.mark.parametrize("slots", [dc.SLOTS, 1])
def test_hits_match_brute_force(spark, slots):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = dc.find_passages(documents(spark, DOCS), items, slots=slots).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=str) == _expected(DOCS, ITEMS)


def test_given_tables_match_brute_force(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    got = dc.find_passages(dc.load(spark, tables, "documents"), dc.load(spark, tables, "benchmark")).collect()
    docs, items = (list(map(tuple, dc.load(spark, tables, t).select(k, "text").collect()))
                   for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=str) == _expected(docs, items)
    assert any(r.n_hit for r in got)


def test_contaminated_documents_go_and_others_stay(spark):
    docs = documents(spark, [(1, LONG), (2, "clean text"), (3, None), (1, "clean too"), (4, LONG + " x" * 2000)])
    items = spark.createDataFrame([(1, LONG)], "item_id long, text string")
    left = dc.drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, (r.text or "")[:5]) for r in left.collect()) == [(1, "clean"), (2, "clean"), (3, ""), (4, "w0 w1")]


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in dc.find_passages(documents(spark, [(1, LONG)]), items).collect()] == [0]
    assert dc.find_passages(documents(spark, []), items).count() == 0
