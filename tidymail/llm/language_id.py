"""The language of a text, by a string kernel.

Two texts are as similar as the sets of byte sequences of length 1 to 3 that
occur in them (the blended spectrum, by presence).  A kernel ridge regression
for each language against the rest is fitted in the space that a few landmark
texts span (the Nyström method).  All of it is linear in a text's presence
vector, so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymail.llm.tables import load

#: Texts of each language that a model learns from at most, by a hash of their ids.
PER_LANGUAGE = 200
#: Landmark texts over all languages.
LANDMARKS = 192
RIDGE = 1e-3
#: Texts scored by one matrix product.
BATCH = 256
#: Bytes of a text looked at at a time.
SLAB = 1 << 20

_FIRST = (0, 1 << 8, (1 << 8) + (1 << 16))
_CODES = _FIRST[2] + (1 << 24)
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _grams(text: str) -> Iterator[np.ndarray]:
    """Codes of all sequences of 1 to 3 bytes in the lower-cased text, in which only letters count."""
    data = np.frombuffer(text.lower().encode().translate(_LETTERS_ONLY), np.uint8)
    for at in range(0, len(data), SLAB):
        part = data[at:at + SLAB + 2].astype(np.int32)
        yield part
        if len(part) > 1:
            pairs = part[:-1] << 8 | part[1:]
            yield pairs + _FIRST[1]
            yield (pairs[:-1] << 8 | part[2:]) + _FIRST[2]


@dataclass
class Spectrum:
    """The byte sequences that span the kernel: column 0 stands for all others."""

    grams: np.ndarray

    def __post_init__(self) -> None:
        self._columns = None

    def __getstate__(self) -> dict:
        return {"grams": self.grams, "_columns": None}

    def presence(self, texts: list[str]) -> np.ndarray:
        """One row per text: its sequences as ones, scaled to length 1."""
        if self._columns is None:
            self._columns = np.zeros(_CODES, np.int32)
            self._columns[self.grams] = np.arange(1, len(self.grams) + 1)
        out = np.zeros((len(texts), len(self.grams) + 1), np.float32)
        for row, text in zip(out, texts, strict=True):
            for codes in _grams(text):
                row[self._columns[codes]] = 1
        out[:, 0] = 0
        return out / np.sqrt(np.maximum(1, out.sum(1, keepdims=True)))


@dataclass
class LanguageModel:
    languages: list[str]
    spectrum: Spectrum
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """How much each text (row) belongs to each language (column), about 0 to 1."""
        return np.concatenate([self.spectrum.presence(texts[i:i + BATCH]) @ self.weights
                               for i in range(0, len(texts), BATCH)])


def fit(texts: list[str], languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn from texts (each with a letter) and their languages; the first texts serve as landmarks."""
    names = sorted(set(languages))
    marks = texts[:landmarks]
    spectrum = Spectrum(np.unique(np.concatenate([np.unique(codes) for t in marks for codes in _grams(t)])))
    mark = spectrum.presence(marks)
    values, vectors = np.linalg.eigh((mark @ mark.T).astype(np.float64))
    used = values > 1e-6 * values.max()
    to_space = mark.T @ (vectors[:, used] / np.sqrt(values[used])).astype(np.float32)
    near = np.concatenate([spectrum.presence(texts[i:i + BATCH]) @ to_space for i in range(0, len(texts), BATCH)])
    target = (np.array(languages)[:, None] == np.array(names)).astype(np.float64)
    inner = near.T.astype(np.float64) @ near + RIDGE * len(texts) * np.eye(near.shape[1])
    return LanguageModel(names, spectrum, (to_space @ np.linalg.solve(inner, near.T @ target)).astype(np.float32))


def learn(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on at most ``per_language`` texts of each language in ``docs``; None without any.

    Rows without an id, language or letter teach nothing.
    """
    order = F.xxhash64("doc_id")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    chosen = (docs.where("doc_id is not null and lang is not null").select("doc_id", "lang")
              .withColumn("rank", rank).where(F.col("rank") <= per_language))
    ids = [row.doc_id for row in chosen.collect()]
    rows = docs.where(F.col("doc_id").isin(ids) & F.col("lang").isNotNull()).select("text", "lang", order.alias("order"))
    rows = sorted((r.order, r.lang, r.text) for r in rows.collect() if has_letter(r.text))
    return fit([r[2] for r in rows], [r[1] for r in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The most likely language of every whole text.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``
    (0 to 1).  A null text, one without a letter, and every text if there is
    no model, is "und" with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                texts = part.column("text").to_pylist()
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                readable = [i for i, t in enumerate(texts) if own and has_letter(t)]
                if readable:
                    found = own.score([texts[i] for i in readable])
                    for i, row in zip(readable, found, strict=True):
                        names[i], scores[i] = own.languages[row.argmax()], min(1.0, max(0.0, float(row.max())))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(scores, pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def held_out() -> Column:
    """Documents that no model may learn from, a quarter of all, chosen by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = load(spark, tables_dir, "documents")
    return identify(docs, learn(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
