"""Exact duplicates of whole texts, by polynomial fingerprints that compose.

A text's fingerprint is the value of the polynomial whose coefficients are its
UTF-8 bytes.  Fingerprints of neighbouring pieces combine by arithmetic alone:
``print(a + b) = print(a) * base ** len(b) + print(b)``.  A long text is cut
into chunks that are hashed side by side, as rows of one matrix product, and
then combined, so memory does not depend on the longest text.

Equal fingerprints only propose copies.  The texts behind them are compared
chunk by chunk: per fingerprint and chunk number, the distinct chunks are
counted.  Copies fall together within each task before anything is shuffled,
so a text that fills a third of the table costs one row per task and chunk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidymail.llm.tables import keep_one, load, stored, text_hash

#: Bytes of a chunk that is hashed as one row.  A byte times a power is below
#: 2**39, so sums over a chunk stay exact in float64 (below 2**53).
CHUNK = 1024
#: Two primes just below 2**31, each with its own base.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525021)
#: Chunks hashed by one matrix product (16 MB of bytes).
SLAB = 16_384
#: Bytes of a piece in the comparison of equal fingerprints.
PIECE = 65_536


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    out = np.empty(count, np.uint64)
    value = 1
    for i in range(count):
        out[i] = value
        value = value * base % prime
    return out


_WEIGHTS = np.stack([_powers(b, p, CHUNK)[::-1] for b, p in zip(BASES, PRIMES, strict=True)], axis=1).astype(np.float64)


def combine(left: tuple[int, int], right: tuple[int, int], right_bytes: int) -> tuple[int, int]:
    """Fingerprint of two neighbouring pieces from their own fingerprints."""
    return tuple((a * pow(r, right_bytes, p) + b) % p
                 for a, b, r, p in zip(left, right, BASES, PRIMES, strict=True))


def _chunk_prints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prints of all chunks of the texts, and the number of chunks of each text.

    The first chunk of a text is the short one: zeros before it change nothing.
    """
    lengths = ends - starts
    counts = np.maximum(1, -(-lengths // CHUNK))
    text = np.repeat(np.arange(len(starts)), counts)
    behind = np.repeat(np.cumsum(counts), counts) - 1 - np.arange(len(text))
    stop = ends[text] - behind * CHUNK
    start = np.maximum(starts[text], stop - CHUNK)
    prints = np.empty((len(text), len(PRIMES)), np.uint64)
    for at in range(0, len(text), SLAB):
        rows = range(at, min(at + SLAB, len(text)))
        block = np.zeros((len(rows), CHUNK), np.uint8)
        for row, i in enumerate(rows):
            block[row, CHUNK - (stop[i] - start[i]):] = data[start[i]:stop[i]]
        prints[at:rows.stop] = (block.astype(np.float64) @ _WEIGHTS).astype(np.uint64) % np.array(PRIMES, np.uint64)
    return prints, counts


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Two 31-bit prints of every text (no nulls), one row for each."""
    out = np.zeros((len(texts), len(PRIMES)), np.uint64)
    if not len(texts):
        return out
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    prints, counts = _chunk_prints(data, offsets[:-1], offsets[1:])
    first = np.cumsum(counts) - counts
    behind = np.repeat(np.cumsum(counts), counts) - 1 - np.arange(len(prints))
    for k, (base, prime) in enumerate(zip(BASES, PRIMES, strict=True)):
        shift = _powers(pow(base, CHUNK, prime), prime, int(counts.max()))
        terms = prints[:, k] * shift[behind] % np.uint64(prime)
        out[:, k] = np.add.reduceat(terms, first) % np.uint64(prime)
    return out


@F.arrow_udf(LongType())
def polynomial_fingerprint(texts: pa.Array) -> pa.Array:
    """Both prints of a text in one 62-bit number."""
    prints = fingerprints(texts)
    return pa.array((prints[:, 0] << np.uint64(31) | prints[:, 1]).astype(np.int64))


def _colliding(printed: DataFrame) -> DataFrame:
    """The (n_bytes, print) pairs that more than one text has."""
    pieces = printed.select("n_bytes", "print", F.expr(
        f"posexplode(transform(sequence(0, greatest(n_bytes - 1, 0) div {PIECE}),"
        f" i -> substring(cast(text as binary), cast(i * {PIECE} + 1 as int), {PIECE})))").alias("piece_no", "piece"))
    return (pieces.distinct().groupBy("n_bytes", "print", "piece_no").count().where("count > 1")
            .select("n_bytes", "print").distinct())


def mark_copies(docs: DataFrame, fingerprint: Callable[[Column], Column] = polynomial_fingerprint) -> DataFrame:
    """Find the row that stays for every group of equal texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest doc_id
    of the rows with this text), ``group_size``, ``kept``, ``text_sha256`` and
    ``text_hash``.  A null text counts as empty.  A null doc_id ranks below
    all others.  Of repeated rows with the same doc_id and text exactly one is
    kept.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    printed = (docs.select("doc_id", text.alias("text"))
               .withColumn("n_bytes", F.octet_length("text").cast("long"))
               .withColumn("print", fingerprint(F.col("text"))))
    rows = stored(printed.select("doc_id", "n_bytes", "print", F.sha2("text", 256).alias("text_sha256"),
                                 text_hash(F.col("text")).alias("text_hash"),
                                 F.monotonically_increasing_id().alias("row_no")), "fingerprints")
    best = F.max(F.struct("doc_id", "row_no")).alias("best")
    size = F.count(F.lit(1)).alias("group_size")
    groups = stored(rows.groupBy("n_bytes", "print").agg(best, size).where("group_size > 1"), "copy-groups")
    colliding = stored(_colliding(printed), "colliding-fingerprints")
    keys = ["n_bytes", "print"]
    if not colliding.isEmpty():
        # Different texts share a fingerprint: the texts themselves tell these groups apart.
        keys.append("variant")
        texts = printed.join(colliding, ["n_bytes", "print"], "left_semi")
        variants = texts.select("n_bytes", "print", "text", text_hash(F.col("text")).alias("text_hash")).distinct()
        variants = stored(variants.withColumn("variant", F.monotonically_increasing_id()), "text-variants")
        named = texts.join(variants, ["n_bytes", "print", "text"]).select(
            "doc_id", "n_bytes", "print", "text_hash", "variant").distinct()
        rows = stored(rows.alias("r").join(
            named.alias("v"), F.expr("r.doc_id <=> v.doc_id and r.n_bytes = v.n_bytes"
                                     " and r.print = v.print and r.text_hash = v.text_hash"), "left")
            .select("r.*", F.coalesce("v.variant", F.lit(-1)).alias("variant")), "fingerprint-variants")
        groups = rows.groupBy(*keys).agg(best, size).where("group_size > 1")
    return rows.join(groups, keys, "left").select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row_no") == F.col("row_no"), F.lit(True)).alias("kept"),
        "text_sha256", "text_hash")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document that stays of all with the same text."""
    return mark_copies(load(spark, tables_dir, "documents"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were."""
    return keep_one(docs, mark_copies(docs))
