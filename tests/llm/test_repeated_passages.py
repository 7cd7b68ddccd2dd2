"""Removal of repeated passages against a dictionary of all windows."""

import hashlib
import random
import re

import pytest

from tests.llm.rows import documents
from tidymail.llm import repeated_passages


def _expected(rows, size):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def _rows(seed, size):
    """Made-up texts that share passages, with near copies, exact copies and odd rows."""
    rnd = random.Random(seed)
    words = ["a", "b", "é", "漢", "A", "x\x1cy", " ", "long"]
    shared = [" ".join(rnd.choice(words) + str(rnd.randrange(9)) for _ in range(rnd.randrange(size - 2, 4 * size))) for _ in range(8)]
    texts = []
    for _ in range(120):
        parts = [rnd.choice([*shared, " ".join(rnd.choice(words) for _ in range(rnd.randrange(9)))]) for _ in range(rnd.randrange(5))]
        texts.append(rnd.choice([" ", "\n", "\t "]).join(parts))
        if rnd.random() < 0.3:
            copy = texts[-1].split(" ")
            copy[rnd.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "same " * 200, "same " * 90, *texts[:10]]
    ids = list(range(len(texts)))
    rnd.shuffle(ids)
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(("size", "block"), [(20, repeated_passages.BLOCK), (5, 3000), (6, 1)])
def test_removed_words_match_brute_force(spark, size, block):
    rows = _rows(size, size)
    got = repeated_passages.strip_repeats(documents(spark, rows).repartition(3), size, block).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows, size)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(25)))
    got = repeated_passages.strip_repeats(documents(spark, [(1, text), (1, text), (None, text), (1, text)]), block=1).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("1", 25), ("1", 25), ("1", 25), ("None", 0)]


def test_registered_digest(spark, tables_001):
    df = repeated_passages.document_repeats(spark, tables_001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("doc_id", "bigint"), ("n_words", "bigint"), ("n_removed", "bigint"), ("kept_sha256", "string")]
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_001}/documents.parquet").collect()]
    want = [(i, n, removed, hashlib.sha256(kept.encode()).hexdigest()) for i, n, removed, kept in _expected(docs, 20)]
    assert sorted(tuple(r) for r in df.collect()) == want


def test_empty_table(spark):
    assert repeated_passages.strip_repeats(documents(spark, [])).count() == 0
