"""Spelling variants against comparing all words with each other."""

import random
import re
import zlib
from collections import Counter

from tests.llm.rows import documents
from tidymail.llm import spelling


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if _distance(w, v) == 1] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) if vs else None for w, vs in near.items()}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def _rows(seed):
    """Made-up texts with misspelt words of very different frequency."""
    rnd = random.Random(seed)
    words = []
    for _ in range(60):
        word = "".join(rnd.choice("aeinrstlÉéß") for _ in range(rnd.randrange(6, 10)))
        for share in (400, 30, 2):
            words += [word] * share
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", "x", word[at] + "e"]) + word[at + 1:]
    rnd.shuffle(words)
    cut = [" ".join(words[i:i + 97]) for i in range(0, len(words), 97)]
    odd = [None, "", "1234 --", "Mississippi×Mississippi÷ mississippi", "퟿漢字Reference references", "x" * 30]
    return list(enumerate(cut + odd + odd))


def test_variants_match_comparing_all_words(spark):
    rows = _rows(1)
    for shard in (spelling.SHARD, 20):  # the small one spreads several levels of the trie
        got = spelling.group_variants(documents(spark, rows), shard).collect()
        assert {tuple(r) for r in got} == _expected(rows)
        assert len(got) == len(_expected(rows))


def test_words_across_segments(monkeypatch):
    text = "Abc défg hi " * 50 + "end"
    whole = spelling.document_words(text)
    for size in (1, 5, 12):
        monkeypatch.setattr(spelling, "_SEGMENT", size)
        assert spelling.document_words(text) == whole


def test_registered_columns(spark, tables_001):
    df = spelling.document_spellings(spark, tables_001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("word", "string"), ("form", "string"), ("root", "string"), ("n", "bigint"), ("n_near", "bigint"), ("form_n", "bigint")]
    assert df.where("form is not null").count() > 0


def test_empty_table(spark):
    assert spelling.group_variants(documents(spark, [])).count() == 0
