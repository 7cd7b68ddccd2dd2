"""Token ids and counts against the tokenizers' own libraries."""

import os
import random
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents
from tidymail.llm import token_counts
from tidymail.llm.byte_bpe import ByteBpe, round_trip

FILES = os.environ["TOKENIZER_DIR"]
BPE_FILE = os.path.join(FILES, "byte_bpe_50k.json")
ODD = ["", None, "It's  two   spaces\n\n and\ttabs \x1c\x1d\x85\xa0　 x", "über 123 ½ ² Ⅷ ٣ naïve 你好 🎉👩‍🚀", "a" * 5000,
       "<|endoftext|>", "a <|endoftext|><|endoftext|> b", "<|endoftext", "don't we'LL I'm", " ", "x ​ y", "�﻿"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BPE_FILE)


def _ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_every_character_encodes_as_in_the_library(library):
    bpe = ByteBpe(open(BPE_FILE, encoding="utf-8").read())
    chars = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["a" + "b".join(chars[i:i + 64]) + " 1" + " ".join(chars[i:i + 64]) for i in range(0, len(chars), 64)]
    wrong = [t for t, e in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True)
             if _ids(bpe.encode(t)) != e.ids or bpe.decode(bpe.encode(t)) != t]
    assert not wrong, (len(wrong), [hex(ord(c)) for c in wrong[0][1:4]])


def test_random_strings_encode_as_in_the_library(library):
    bpe = ByteBpe(open(BPE_FILE, encoding="utf-8").read())
    rnd = random.Random(1)
    for _ in range(400):
        text = "".join(rnd.choice("aaabcethin o  \n'sd1.,é\x85\xa0\x1c²½ª×" + "漢" * (rnd.random() < 0.3)) for _ in range(rnd.randrange(200)))
        assert _ids(bpe.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_round_trip_and_counts(spark, library, tmp_path):
    docs = documents(spark, [(i, t) for i, t in enumerate(ODD + ODD[:3])] + [(None, "no id"), (3, "same id")])
    texts = {(r.doc_id, r.text): r.text or "" for r in docs.collect()}
    want = sorted(library.encode(t, add_special_tokens=False).ids for t in
                  [*(t or "" for t in ODD + ODD[:3]), "no id", "same id"])
    got = round_trip(docs, BPE_FILE).collect()
    assert sorted(_ids(r.token_ids) for r in got) == want
    assert sorted(r.decoded for r in got) == sorted([*(t or "" for t in ODD + ODD[:3]), "no id", "same id"])
    assert {r.doc_id for r in got} == {k[0] for k in texts}
    counted = token_counts.count_tokens(docs, BPE_FILE, str(tmp_path / "cache")).collect()
    assert sorted(r.n_tokens for r in counted) == sorted(map(len, want))


def test_only_new_texts_are_counted(spark, tmp_path):
    path = str(tmp_path / "cache")
    first = documents(spark, [(1, "one two"), (2, "one two"), (3, None)])
    token_counts.count_tokens(first, BPE_FILE, path).collect()
    assert spark.read.parquet(path).count() == 2
    more = documents(spark, [(1, "one two"), (4, "three")])
    assert {(r.doc_id, r.n_tokens) for r in token_counts.count_tokens(more, BPE_FILE, path).collect()} == {(1, 2), (4, 1)}
    assert spark.read.parquet(path).count() == 3


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers(spark, tmp_path, name):
    file = os.path.join(FILES, name)
    texts = ["Hello wörld 12", "again and again", ""]
    if name.endswith(".json"):
        want = [len(Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids) for t in texts]
    else:
        import sentencepiece

        want = [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=file).encode(texts)]
    docs = documents(spark, list(enumerate(texts)))
    got = token_counts.count_tokens(docs, file, str(tmp_path / "cache")).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == want


def test_texts_of_a_million_blanks_are_counted(spark, tmp_path, library):
    texts = [" " * 1_000_000 + "end", "word " * 120_000, "short"]
    got = token_counts.count_tokens(documents(spark, list(enumerate(texts))), BPE_FILE, str(tmp_path / "cache")).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_registered_token_counts(spark, tables_001):
    df = token_counts.document_token_counts(spark, tables_001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    assert all(r.over_limit == (r.n_tokens > 512) for r in df.collect())
