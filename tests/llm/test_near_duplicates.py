"""Groups of similar texts against all pairs compared directly."""

import os
import random
import re

import numpy as np
import pytest

from tests.llm.rows import documents
from tidymail.llm import near_duplicates as nd
from tidymail.llm.tables import load


def _set(text, size):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def _expected(rows, size, percent):
    sets = [_set(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [a if g == b else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        least[g] = min(filter(lambda x: x is not None, (least.get(g), doc_id)), default=None)
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True)), key=str)


def _edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(10**6)}"
    return " ".join(words)


def _rows(seed):
    rnd = random.Random(seed)
    bases = [[f"w{rnd.randrange(60)}" for _ in range(rnd.choice([4, 12, 30, 80, 300]))] for _ in range(12)]
    rows = [(i, _edited(rnd, rnd.choice(bases), rnd.randrange(6))) for i in range(150)]
    odd = [(900, None), (901, ""), (902, " \t"), (903, "One two"), (904, "one\ntwo"), (905, "é É"), (906, "É é"),
           (907, "a\x1cb"), (903, "One two"), (None, "one two")]
    return rows + odd


def _got(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in df.collect()), key=str)


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, nd.BLOCK), (5, 80, nd.BLOCK), (2, 60, 400)])
def test_groups_match_all_pairs(spark, size, percent, block):
    rows = _rows(size)
    assert _got(nd.link_similar(documents(spark, rows), size, percent, block)) == _expected(rows, size, percent)


def test_given_tables_match_all_pairs(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = [tuple(r) for r in load(spark, tables, "documents").select("doc_id", "text").collect()]
    assert _got(nd.similar_documents(spark, tables)) == _expected(rows, 3, 90)


def test_search_finds_what_a_scan_finds():
    rnd = random.Random(4)
    base = rnd.sample(range(10_000), 60)
    sets = [np.array(sorted({*rnd.sample(base, 60 - (k := rnd.randrange(12))), *rnd.sample(range(10_000), k)})) for _ in range(80)]
    index = nd.Index(sets, 80)
    for own in sets:
        want = [i for i, s in enumerate(sets) if 100 * len({*own} & {*s}) >= 80 * len({*own} | {*s})]
        assert index.similar(own) == want


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents(spark, [(3, text), (2, text + " more"), (5, "else"), (5, "else"), (None, text), (7, None), (8, None)])
    left = nd.drop_similar(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 5, 7, 8]


def test_empty_table(spark):
    assert nd.link_similar(documents(spark, [])).count() == 0
