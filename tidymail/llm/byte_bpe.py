"""Byte-level BPE: encoding texts to token ids and back, from a tokenizer's own file.

A word's bytes start as symbols in a doubly linked list, and every neighbouring
pair that can merge waits in a priority queue by its rank.  The best pair
merges, its new neighbours queue up, and queue entries whose symbols have
changed in the meantime are skipped when they surface.  A word of n bytes costs
n log n, however long it is.  Each task remembers the words it has encoded.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.llm.tables import load

#: How texts are cut into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts of Latin-1 characters only, with the classes written out, which is much faster.
_LETTERS, _NUMBERS = r"a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe"
_SPACES = r"\t-\r \x85\xa0"
LATIN_WORDS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
               rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
#: Words that a task remembers at most; then it starts over.
REMEMBERED = 600_000
#: Texts encoded at a time, so that results leave in small batches.
BATCH = 256


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class ByteBpe:
    """A byte-level BPE tokenizer read from the text of its JSON file."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model, before = data["model"], data["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or before.get("type") != "ByteLevel" or not before.get("use_regex", True)
                or before["add_prefix_space"] or data["normalizer"] or model.get("ignore_merges")):
            raise ValueError("not a plain byte-level BPE tokenizer")
        symbols, ids = byte_symbols(), model["vocab"]
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in data["added_tokens"]):
            raise ValueError("added tokens that take in white space are not supported")
        self.strings = {i: bytes(symbols[c] for c in s) for s, i in ids.items() if s not in self.added}
        self.strings |= {i: s.encode() for s, i in self.added.items()}
        self.first = [ids[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._start()

    def _start(self) -> None:
        self.words, self.latin_words = regex.compile(WORDS), re.compile(LATIN_WORDS)
        longest_first = sorted(self.added, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.known = _Words(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "latin_words", "special", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        ids, merges = [self.first[b] for b in word], self.merges
        last = len(ids) - 1
        before, after = list(range(-1, last)), list(range(1, last + 2))
        queue = [(*found, i, ids[i], ids[i + 1]) for i in range(last) if (found := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, merged, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j > last or ids[j] != right:
                continue  # one of the two has merged since
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k <= last:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (*found, i, merged, ids[k]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, (*found, h, ids[h], merged))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers.

        Strings of added tokens inside a text become those tokens.
        """
        parts = self.special.split(text) if self.special else [text]
        words = self.latin_words if _is_latin(text) else self.words
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.added[part].to_bytes(4, "little"))
            else:
                out.extend(map(self.known.__getitem__, words.findall(part)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of the token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


class _Words(dict):
    """Words to their token ids, filled on demand."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.bpe.merge(word.encode())
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= 64:
            self[word] = ids
        return ids


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``token_ids``
    (little-endian unsigned 32-bit integers) and ``decoded``.  Null and empty
    texts have no tokens and decode to the empty text.  ``tokenizer_file`` is
    read once, here, and its content sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = bpe.value
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                ids = [own.encode(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array([own.decode(x) for x in ids], pa.string())],
                    names=["doc_id", "n_tokens", "token_ids", "decoded"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {id_type}, n_tokens long, token_ids binary, decoded string")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names, unless another file is given.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(load(spark, tables_dir, "documents"), file).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
