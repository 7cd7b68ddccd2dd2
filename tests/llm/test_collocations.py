"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.rows import documents
from tidymail.llm import collocations


def _expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i:i + k]]}
        scored = []
        for p, a in candidates.items():
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, phrase.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def _rows(seed, n=300):
    """Made-up clauses from few words, with set phrases and odd rows."""
    rnd = random.Random(seed)
    words = ["the", "of", "New", "York", "x", "é", "漢字", "a\x1cb", " ", "10", "|"]
    fixed = ["New York City Hall", "as far as I know", "a a a a a a a"]
    rows = []
    for i in range(n):
        text = "".join(rnd.choice([*words, *fixed]) + rnd.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", ":", "\x0b"]) for _ in range(rnd.randrange(40)))
        rows.append((i, text, rnd.choice(["en", "en", "fr", None])))
    return [*rows, *rows[:40], (1, None, "en"), (2, "", None), (3, " .,;", "de"), (4, "NEW york", "zz")]


@pytest.mark.parametrize("bucket", [collocations.BUCKET, 300])
def test_phrases_match_brute_force(spark, monkeypatch, bucket):
    rows = _rows(1)
    if bucket == 300:  # many leading words are divided over buckets
        monkeypatch.setattr(collocations, "HEAVY", 50)
    got = collocations.mine(documents(spark, rows), least=12, top=40, bucket=bucket).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows, 12, 40)


def test_long_texts_in_turns(monkeypatch):
    """However the words are divided into turns, every word starts one suffix with the same words."""
    import pyarrow as pa

    texts = [t for _, t, _ in _rows(2, 30)]
    batch = pa.record_batch({"lang": pa.array(["en", "fr"] * (len(texts) // 2)), "text": pa.array(texts[:len(texts) // 2 * 2])})

    def suffixes():
        found = Counter()
        for turn in collocations._turns(iter([batch])):
            for column, times in zip(turn.columns.T.tolist(), turn.times.tolist(), strict=True):
                found[turn.lang, *(turn.words[int(w)] for w in column)] += times
        return found

    whole = suffixes()
    monkeypatch.setattr(collocations, "_SEGMENT", 7)
    for size in (5, 40):
        monkeypatch.setattr(collocations, "_TURN", size)
        assert suffixes() == whole


def test_registered_columns(spark, tables_001):
    df = collocations.document_collocations(spark, tables_001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("lang", "string"), ("rank", "bigint"), ("phrase", "string"), ("a", "bigint"), ("l", "bigint"), ("r", "bigint"),
        ("n", "bigint"), ("score", "bigint")]
    assert df.count() > 0


def test_empty_table(spark):
    assert collocations.mine(documents(spark, [])).count() == 0
