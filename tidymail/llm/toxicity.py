"""Toxic texts, by a chain of linear classifiers.

Each category has a logistic model over the character sequences of a text, and
every model after the first also sees the probabilities of the categories
before it.  While the chain is trained these probabilities come from models
that have not seen the row (out-of-fold predictions), so later models learn
how reliable earlier ones really are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.llm.tables import load

#: Labelled documents that the chain learns from at most, by a hash of their ids.
SAMPLE = 4000
#: Character sequences a model uses: those most associated with its category.
FEATURES = 4096
FOLDS = 3
STEPS = 100
PENALTY = 1e-5

_BITS = 20
#: Lengths of the sequences in bytes: parts of words, and longer words or word beginnings.
_LENGTHS = (5, 8)
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
#: Bytes of a text looked at at a time.
_SLAB = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _codes(text: str) -> Iterator[np.ndarray]:
    """Hashes, below 2**20, of all sequences of 5 and of 8 bytes in the lower-cased text; only letters count."""
    longest = max(_LENGTHS)
    data = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS_ONLY) + b" " * (longest - 1), np.uint8)
    for at in range(0, len(data) - longest + 1, _SLAB):
        part = data[at:at + _SLAB + longest - 1].astype(np.uint64)
        size = len(part) - longest + 1
        code = part[:size]
        for k in range(1, longest):
            code = code << np.uint64(8) | part[k:k + size]
            if k + 1 in _LENGTHS:
                yield ((code * _MIX) >> np.uint64(64 - _BITS)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Rows:
    """Texts as their distinct sequence codes, one after the other."""

    codes: np.ndarray
    row: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: list[str], wanted: np.ndarray | None = None) -> Rows:
        """``wanted`` says for every code whether a model uses it; without it all are kept."""
        each = [np.unique(np.concatenate([np.unique(c if wanted is None else c[wanted[c]]) for c in _codes(t)]))
                for t in texts]
        return cls(np.concatenate(each), np.repeat(np.arange(len(each), dtype=np.int32), [len(c) for c in each]), len(each))


def _surprise(seen: np.ndarray, hits: np.ndarray, rate: float) -> np.ndarray:
    """How far the members among the texts with a code are from their expected number."""
    return np.abs(hits - seen * rate) / np.sqrt(seen * max(rate * (1 - rate), 1e-9) + 1)


def _promising(texts: list[str], targets: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Which codes are worth keeping in memory: several times what a model uses, for each category.

    They are chosen once from all rows and once without each fold, so a model
    trained without a fold finds the same codes as if all had been kept, and
    the labels of that fold have no say in them.
    """
    seen = np.zeros((FOLDS, 1 << _BITS), np.int32)
    hits = np.zeros((FOLDS, targets.shape[1], 1 << _BITS), np.int32)
    for text, target, own in zip(texts, targets, fold, strict=True):
        codes = np.unique(np.concatenate(list(_codes(text))))
        seen[own, codes] += 1
        for k in np.flatnonzero(target):
            hits[own, k, codes] += 1
    out = np.zeros(1 << _BITS, bool)
    for left_out in (None, *range(FOLDS)):
        use = [k for k in range(FOLDS) if k != left_out]
        rows = np.isin(fold, use)
        if rows.any():
            for k, rate in enumerate(targets[rows].mean(0)):
                surprise = _surprise(seen[use].sum(0), hits[use, k].sum(0), rate)
                out[np.argsort(-surprise, kind="stable")[:4 * FEATURES]] = True
    return out


@dataclass
class Link:
    """The model of one category: chosen codes, their weights, and weights of the earlier probabilities."""

    codes: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: Rows, earlier: np.ndarray, target: np.ndarray, use: np.ndarray) -> Link:
        """Fit on the rows in ``use`` by accelerated gradient steps."""
        seen = np.bincount(rows.codes[use[rows.row]], minlength=1 << _BITS).astype(float)
        hits = np.bincount(rows.codes[(use & (target > 0))[rows.row]], minlength=1 << _BITS)
        rate = target[use].mean()
        surprise = _surprise(seen, hits, rate)
        chosen = np.sort(np.argsort(-surprise, kind="stable")[:FEATURES])
        column = np.full(1 << _BITS, -1, np.int32)
        column[chosen] = np.arange(len(chosen))
        inside = (column >= 0)[rows.codes] & use[rows.row]
        col, row = column[rows.codes[inside]], rows.row[inside]
        n, weights = use.sum(), np.zeros(len(chosen) + earlier.shape[1] + 1)
        dense = np.hstack([earlier, np.ones((rows.count, 1))])
        # Frequent sequences get smaller steps, so that rare ones are learned as fast.
        scale = np.concatenate([np.bincount(col, minlength=len(chosen)), np.full(dense.shape[1], n)]) / n * 0.25 + 1e-3
        moment = np.zeros_like(weights)
        for _ in range(STEPS):
            ahead = weights + 0.9 * moment
            value = np.bincount(row, ahead[col], minlength=rows.count) + dense @ ahead[len(chosen):]
            error = np.where(use, _sigmoid(value) - target, 0)
            slope = np.concatenate([np.bincount(col, error[row], minlength=len(chosen)), error @ dense]) / n
            moment = 0.9 * moment - 0.02 * (slope + PENALTY * ahead) / scale
            weights = weights + moment
        return cls(chosen, weights[:len(chosen)], weights[len(chosen):-1], float(weights[-1]))

    def probability(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        full = np.zeros(1 << _BITS)
        full[self.codes] = self.weights
        return _sigmoid(np.bincount(rows.row, full[rows.codes], minlength=rows.count) + earlier @ self.earlier + self.bias)


@dataclass
class Chain:
    """One link per category, in order, with the probability from which a text counts as a member."""

    links: list[Link]
    limits: list[float]

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """One row per text, one column per category."""
        wanted = np.zeros(1 << _BITS, bool)
        for link in self.links:
            wanted[link.codes] = True
        rows, out = Rows.of(texts, wanted), np.empty((len(texts), 0))
        for link in self.links:
            out = np.column_stack([out, link.probability(rows, out)])
        return out


def _limit(probability: np.ndarray, target: np.ndarray) -> float:
    """The probability that separates members best (highest F1)."""
    order = np.argsort(-probability, kind="stable")
    right = np.cumsum(target[order])
    best = int(np.argmax(2 * right / (np.arange(1, len(order) + 1) + max(1, target.sum()))))
    after = probability[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((probability[order[best]] + after) / 2)


def fit(texts: list[str], targets: np.ndarray) -> Chain:
    """Train the chain; ``targets`` has a row of zeros and ones per text, a column per category."""
    fold = np.arange(len(texts)) % FOLDS
    rows, everyone = Rows.of(texts, _promising(texts, targets, fold)), np.ones(len(texts), bool)
    earlier, links, limits = np.empty((len(texts), 0)), [], []
    for target in targets.T.astype(float):
        links.append(Link.fit(rows, earlier, target, everyone))
        unseen = np.empty(len(texts))
        for k in range(FOLDS):
            part = Link.fit(rows, earlier, target, fold != k) if len(texts) > FOLDS else links[-1]
            unseen[fold == k] = part.probability(rows, earlier)[fold == k]
        limits.append(_limit(unseen, target))
        earlier = np.column_stack([earlier, unseen])
    return Chain(links, limits)


def learn(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> Chain | None:
    """Train on at most ``sample`` labelled documents; None if there are none.

    ``labels`` has ``doc_id`` and a column of zeros and ones per category.
    Labels that are null in any of these columns teach nothing.
    """
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", *categories).dropna().orderBy(order, "doc_id").limit(sample).collect()
    target = {row[0]: row[1:] for row in known}
    rows = docs.where(F.col("doc_id").isin(list(target))).select("doc_id", "text", order.alias("order")).collect()
    rows = sorted((r.order, r.doc_id, r.text or "") for r in rows)
    return fit([r[2] for r in rows], np.array([target[r[1]] for r in rows])) if rows else None


def rate(docs: DataFrame, chain: Chain | None, categories: list[str]) -> DataFrame:
    """Probability of each category for every whole text.

    Returns one row per input row: ``doc_id``, and for each category
    ``p_<category>`` and the boolean ``is_<category>``.  Null texts count as
    empty.  Without a chain all probabilities are null and nothing is a member.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = own.probabilities([t or "" for t in part.column("text").to_pylist()]) if own else None
                columns = [part.column("doc_id")]
                for k in range(len(categories)):
                    columns.append(pa.array(found[:, k] if own else [None] * part.num_rows, pa.float64()))
                    columns.append(pa.array(found[:, k] >= own.limits[k] if own else [False] * part.num_rows, pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *(p + c for c in categories for p in ("p_", "is_"))])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"p_{c} double, is_{c} boolean" for c in categories)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {fields}")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is low in quality and toxic, and which are taken for toxic."""
    docs = load(spark, tables_dir, "documents")
    labels = load(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    rated = rate(docs, learn(docs, labels, ["poor", "toxic"]), ["poor", "toxic"])
    return rated.select("doc_id", F.col("p_poor"), F.col("p_toxic"), F.col("is_toxic").alias("toxic"))
