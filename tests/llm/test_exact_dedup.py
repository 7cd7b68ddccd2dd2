"""Exact duplicates against grouping by the text itself."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.rows import documents
from tidymail.llm import exact_dedup as ed


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, best[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
                   for i, t in rows), key=str)


ROWS = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, "é" * 5000), (7, "é" * 5000), (8, "é" * 4999 + "e"),
        (None, "a"), (None, "lonely"), (9, "again"), (9, "again"), (10, "x" * 300_000), (11, "x" * 300_000),
        (12, "x" * 299_999 + "y"), (13, "\0a"), (14, "A")]


def test_groups_match_brute_force(spark):
    got = ed.mark_copies(documents(spark, ROWS)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == _expected(ROWS)
    assert sum(r.kept for r in got) == len({t or "" for _, t in ROWS})


def test_texts_with_one_fingerprint_are_told_apart(spark):
    def constant(text):
        return F.lit(1).cast("long")

    got = ed.mark_copies(documents(spark, ROWS), fingerprint=constant).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == _expected(ROWS)
    assert sum(r.kept for r in got) == len({t or "" for _, t in ROWS})


def test_fingerprints_compose():
    rnd = random.Random(5)
    for n, m in ((0, 3), (1, 1), (1024, 1), (1023, 2050), (70_000, 5)):
        a, b = (bytes(rnd.randrange(256) for _ in range(k)) for k in (n, m))
        fa, fb, fab = (tuple(int(x) for x in row) for row in ed.fingerprints(pa.array([a, b, a + b], pa.binary())))
        assert ed.combine(fa, fb, len(b)) == fab
        assert fab[0] == sum(v * pow(ed.BASES[0], n + m - 1 - i, ed.PRIMES[0]) for i, v in enumerate(a + b)) % ed.PRIMES[0]


def test_drop_copies_keeps_one_row_of_each_text(spark):
    docs = documents(spark, ROWS)
    left = ed.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.text or "") for r in left.collect()) == sorted({t or "" for _, t in ROWS})


def test_empty_table(spark):
    assert ed.mark_copies(documents(spark, [])).count() == 0
    assert ed.drop_copies(documents(spark, [])).count() == 0
