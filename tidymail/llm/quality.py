"""Text quality, by a language model of trusted documents.

The model is an interpolated modified Kneser-Ney model over sequences of four
characters.  Counting is a distributed aggregation over all trusted text, and
each order's probabilities come from joins of its counts, hashed by sequence,
with those of the order below.

Documents are scored by joins as well.  Their texts are packed into blocks,
stored split by block.  The distinct sequences of all blocks meet the model in
joins spread over the cluster by hashed sequence, and the probabilities go back
to the blocks that asked for them, where they are summed per document.  Only
sequences and probabilities are shuffled, never texts, and the work grows with
the texts alone; no part of the model passes through the driver.

A document is rejected when its perplexity lies well above the usual range of
trusted documents in its language, as given by their quantiles.  A model finds
the texts it learned from likelier than others, so for the quantiles each
trusted document is scored by a model that has not seen it: the trusted texts
are dealt into folds, and there is one more model without each fold.  The fewer
trusted documents a language has, the less sure its quantiles are, and the
fewer characters a text has, the more its average varies by chance, so both
get more leeway.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.llm.tables import load, stored, stored_by, text_hash, without

ORDER = 4
#: Parts of the trusted texts that are left out in turn.  Equal texts are in the same one.
FOLDS = 5
#: Bytes of text in a block, unless a single text has more; every row counts for some bytes itself.
BLOCK_SIZE, ROW_SIZE = 1 << 24, 64
#: Quantiles of trusted log perplexities that span their usual range, and how
#: many times that range a document may lie above it.
USUAL = (0.05, 0.95)
MARGIN = 1.0
#: Leeway for a language with one trusted document, in usual ranges over all languages; it falls with the square root
#: of their number.  Two standard errors of the bound, if log perplexities are normally distributed.
DOUBT = 3.0
#: Leeway in log perplexity for a text of one character; it falls with the square root of the length.
CHANCE = 4.0

_START, _END = "\x02" * (ORDER - 1), "\x03"
#: Texts and characters looked at at a time.
_BATCH, _SLAB = 64, 1 << 17
_CHAR = np.uint64(16)


def _windows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of four characters, each one number of 4 x 16 bits, and the text each belongs to.

    Every character of a text, and its end, is the last of one window.
    Characters beyond U+FFFF count as one.
    """
    for at, text in enumerate(texts):
        whole = _START + text + _END
        for start in range(0, len(whole) - ORDER + 1, _SLAB):
            part = whole[start:start + _SLAB + ORDER - 1]
            chars = np.minimum(np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32), 0xFFFF).astype(np.uint64)
            size = len(chars) - ORDER + 1
            code = chars[:size].copy()
            for k in range(1, ORDER):
                code = code << _CHAR | chars[k:k + size]
            yield code, np.full(size, at)


def _joined(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same, with the windows of short texts put together; few texts are unpacked at a time."""
    for at in range(0, len(texts), _BATCH):
        codes, owners, size = [], [], 0
        for code, owner in _windows(texts.slice(at, _BATCH).to_pylist()):
            codes.append(code)
            owners.append(owner + at)
            size += len(code)
            if size >= _SLAB:
                yield np.concatenate(codes), np.concatenate(owners)
                codes, owners, size = [], [], 0
        if codes:
            yield np.concatenate(codes), np.concatenate(owners)


def _distinct(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct windows of all texts and how often each occurs."""
    grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    waiting, size = [], 0
    for codes, _ in _joined(texts):
        waiting.append(np.unique(codes, return_counts=True))
        size += len(waiting[-1][0])
        if size > max(_SLAB, len(grams)):
            grams, counts = _merged([(grams, counts), *waiting])
            waiting, size = [], 0
    return _merged([(grams, counts), *waiting])


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of counts that were taken apart."""
    grams, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def _fold(text: Column) -> Column:
    """Number of the fold of a text, from one."""
    return (F.pmod(text_hash(text), F.lit(FOLDS)) + 1).cast("int")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows put together into numbered blocks of bounded size, with their ids beside the packed rows."""
    number = TaskContext.get().partitionId() << 32
    codec = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64) + ROW_SIZE)
        cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_SIZE)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                part, sink = batch.slice(start, end - start), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=codec) as out:
                    out.write_batch(part)
                ids = pa.ListArray.from_arrays([0, end - start], pa.concat_arrays([part.column("doc_id")]))
                yield pa.RecordBatch.from_arrays([pa.array([number]), ids, pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                                 names=["block", "ids", "rows"])
                number += 1


def packed(docs: DataFrame) -> DataFrame:
    """Documents in blocks, stored split by block, so that a join by block leaves the texts where they are.

    Returns ``block``, ``ids`` (the ``doc_id`` of each row) and ``rows``.
    """
    texts = docs.select("doc_id", "lang", text_hash(F.col("text")).alias("text_hash"), _fold(F.col("text")).alias("fold"),
                        F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return stored_by(texts.mapInArrow(_blocks, f"block long, ids array<{id_type}>, rows binary"), "block", "text-blocks")


def _unpacked(block: pa.Table | pa.RecordBatch) -> pa.Table:
    return pa.ipc.open_stream(block["rows"][0].as_buffer()).read_all()


def _count(block: pa.Table, chosen: pa.Table) -> pa.Table:
    """How often each sequence occurs in the chosen rows of a block, by fold."""
    rows = _unpacked(block).take(chosen["at"])
    folds, found = rows["fold"].to_numpy(), [(np.empty(0, np.int32), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for fold in np.unique(folds):
        gram, count = _distinct(rows["text"].filter(pa.array(folds == fold)))
        found.append((np.full(len(gram), fold, np.int32), gram, count))
    fold, gram, count = map(np.concatenate, zip(*found))
    return pa.table({"fold": fold, "gram": gram.view(np.int64), "n": count})


def _discounts(counts: DataFrame) -> Column:
    """What to take off a count, by its model and whether it is one, two, or three or more."""
    types = {(row.without, row.n): row.types for row in
             counts.where("n <= 4").groupBy("without", "n").agg(F.count("*").alias("types")).collect()}
    known = F.array(*[F.lit(d) for k in range(FOLDS + 1) for d in _estimates(*(types.get((k, n), 0) for n in (1, 2, 3, 4)))])
    return F.get(known, (F.col("without") * 3 + F.least("n", F.lit(3)) - 1).cast("int"))


def _estimates(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Discounts from how many sequences occur once, twice, three and four times."""
    if not (n1 and n2 and n3):
        return [0.5, 0.75, 0.9]  # too little text to estimate them
    y = n1 / (n1 + 2 * n2)
    estimates = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(d, 0.01), k + 0.99) for k, d in enumerate(estimates)]


def train(blocks: DataFrame, trusted: DataFrame) -> DataFrame:
    """Models of the packed documents whose ``doc_id`` is in ``trusted``.

    Returns log probabilities of sequences and weights of their contexts:
    ``size`` (characters), ``gram`` (the characters as one number), ``context``
    (true for a context, whose value is the log of the weight that shorter
    sequences get after it) and ``values``, one for each model: the first has
    seen all texts, each other one all but a fold.  A value is null where the
    model does not know the sequence.
    """
    # Trusted documents grow with the corpus, so they are never broadcast.
    chosen = (blocks.select(F.col("block").alias("home"), F.posexplode("ids").alias("at", "doc_id"))
              .join(trusted.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").select("home", "at"))
    found = blocks.select("block", "rows").groupBy("block").cogroup(chosen.groupBy("home")).applyInArrow(
        _count, "fold int, gram long, n long")
    sums = found.groupBy("gram").agg(*[F.sum(F.when(F.col("fold") != k, F.col("n")).otherwise(0)).alias(f"n{k}")
                                       for k in range(FOLDS + 1)])
    counts = stored(sums.select("gram", F.posexplode(F.array(*[f"n{k}" for k in range(FOLDS + 1)])).alias("without", "n"))
                    .where("n > 0"), "sequence-counts")
    orders = [counts]
    for size in range(ORDER - 1, 0, -1):
        # A shorter sequence counts once for each different character before it.
        shorter = F.col("gram").bitwiseAND((1 << 16 * size) - 1).alias("gram")
        orders.append(stored(orders[-1].select("without", shorter).groupBy("without", "gram").agg(F.count("*").alias("n")), "sequence-counts"))
    known, below = None, None
    for size, counts in enumerate(reversed(orders), 1):
        rows = counts.select("without", "gram", "n", _discounts(counts).alias("off"), F.shiftrightunsigned("gram", 16).alias("before"))
        contexts = rows.groupBy("without", "before").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("rest"))
        rows = rows.join(contexts, ["without", "before"]).withColumn("own", F.greatest(F.col("n") - F.col("off"), F.lit(0.0)) / F.col("total"))
        if size == 1:
            rows = rows.withColumn("p", F.col("own") + F.col("rest") / 0x10000)
        else:
            shorter = F.col("gram").bitwiseAND((1 << 16 * (size - 1)) - 1)
            rows = (rows.withColumn("shorter", shorter)
                    .join(below.select("without", F.col("gram").alias("shorter"), F.col("p").alias("p_shorter")), ["without", "shorter"])
                    .withColumn("p", F.col("own") + F.col("rest") * F.col("p_shorter")))
        below = stored(rows.select("without", "gram", "p"), "sequence-probabilities")
        part = below.select("without", F.lit(size).alias("size"), "gram", F.lit(False).alias("context"), F.log("p").alias("value")).unionByName(
            contexts.select("without", F.lit(size - 1).alias("size"), F.col("before").alias("gram"), F.lit(True).alias("context"),
                            F.log("rest").alias("value")))
        known = part if known is None else known.unionByName(part)
    values = F.array(*[F.max(F.when(F.col("without") == k, F.col("value"))) for k in range(FOLDS + 1)])
    return stored(known.groupBy("size", "context", "gram").agg(values.alias("values")), "language-model")


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct sequences of each block."""
    for one in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        grams, _ = _distinct(_unpacked(one)["text"])
        for at in range(0, len(grams), _SLAB):
            part = grams[at:at + _SLAB].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), one["block"][0].as_py())), pa.array(part)],
                                             names=["block", "gram"])


def log_probabilities(grams: DataFrame, model: DataFrame) -> DataFrame:
    """Of the last character of each sequence, given those before it, by each model.

    ``grams`` has distinct sequences in ``gram``; ``values`` is added.  A
    sequence that a model does not know gets the value of the sequence without
    its first character, weighted by its context.  At most 65,536 sequences
    share a context or a shorter sequence, so no key is hot.
    """
    below = None
    for size in range(1, ORDER + 1):
        asked = grams if size == ORDER else grams.select(F.col("gram").bitwiseAND((1 << 16 * size) - 1).alias("gram")).distinct()
        own = model.where(~F.col("context") & (F.col("size") == size)).select("gram", F.col("values").alias("own"))
        rest = model.where(F.col("context") & (F.col("size") == size - 1)).select(F.col("gram").alias("before"), F.col("values").alias("rest"))
        rows = (asked.join(own.hint("merge"), "gram", "left").withColumn("before", F.shiftrightunsigned("gram", 16))
                .join(rest.hint("merge"), "before", "left"))
        if size == 1:
            rows = rows.withColumn("less", F.array_repeat(F.lit(-math.log(0x10000)), FOLDS + 1))
        else:
            rows = rows.withColumn("shorter", F.col("gram").bitwiseAND((1 << 16 * (size - 1)) - 1)).join(below.hint("merge"), "shorter")
        value = [F.coalesce(F.get("own", F.lit(k)), F.coalesce(F.get("rest", F.lit(k)), F.lit(0.0)) + F.get("less", F.lit(k)))
                 for k in range(FOLDS + 1)]
        rows = rows.select("gram", F.array(*value).alias("values"))
        below = rows.select(F.col("gram").alias("shorter"), F.col("values").alias("less"))
    return rows


def _score(block: pa.Table, known: pa.Table) -> pa.Table:
    """Sums of log probabilities for each row of a block."""
    rows, grams = _unpacked(block), known["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    grams, values = grams[order], np.column_stack([known[f"v{k}"].to_numpy()[order] for k in range(FOLDS + 1)])
    folds = rows["fold"].to_numpy()
    total, unseen, size = np.zeros(len(folds)), np.zeros(len(folds)), np.zeros(len(folds), np.int64)
    for codes, owner in _joined(rows["text"]):
        first, last, at = owner[0], owner[-1] + 1, np.searchsorted(grams, codes)
        total[first:last] += np.bincount(owner - first, values[at, 0])
        unseen[first:last] += np.bincount(owner - first, values[at, folds[owner]])
        size[first:last] += np.bincount(owner - first)
    return rows.select(["doc_id", "lang", "text_hash"]).append_column("n_chars", pa.array(size)).append_column(
        "perplexity", pa.array(np.exp(-total / size))).append_column("unseen", pa.array(np.exp(-unseen / size)))


def perplexity(blocks: DataFrame, model: DataFrame) -> DataFrame:
    """Perplexity per character of every whole text in packed documents.

    Returns one row per document: ``doc_id``, ``lang``, ``text_hash``,
    ``n_chars`` (with the end of the text), ``perplexity``, and ``unseen``, the
    perplexity under the model without the text's fold.  A null text counts as
    empty.
    """
    asked = stored(blocks.select("block", "rows").mapInArrow(_asked, "block long, gram long"), "block-sequences")
    found = log_probabilities(stored(asked.select("gram").distinct(), "sequences"), model)
    known = asked.join(found.hint("merge"), "gram").select(
        "block", "gram", *[F.get("values", F.lit(k)).cast("float").alias(f"v{k}") for k in range(FOLDS + 1)])
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.select("block", "rows").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        _score, f"doc_id {id_type}, lang string, text_hash long, n_chars long, perplexity double, unseen double")


def highest_usual(scored: DataFrame) -> DataFrame:
    """Highest perplexity that a long text of each language may have, from the quantiles of ``unseen`` in the given rows."""
    low, high = (F.percentile_approx(F.log("unseen"), q, 10_000) for q in USUAL)
    spread = scored.agg((high - low).alias("spread")).first().spread
    doubt = DOUBT * F.lit(spread).cast("double") / F.sqrt(F.count("*"))
    return scored.groupBy("lang").agg(F.exp(high + MARGIN * (high - low) + doubt).alias("highest"))


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity of every document and whether it passes for its language.

    ``trusted`` has the ``doc_id`` of documents to learn from.  Returns one
    row per input row: ``doc_id``, ``lang``, ``text_hash``, ``n_chars``,
    ``perplexity``, ``highest`` and ``kept``.  A language without trusted
    documents can't be judged, nor can a null one: the bound is null there and
    the documents are kept.  Texts without a character are always rejected.
    Texts may be of any length.
    """
    blocks = packed(docs)
    scored = stored(perplexity(blocks, train(blocks, trusted)), "perplexities")
    trusted = trusted.select("doc_id").distinct().hint("merge")
    usual = stored(scored.where("n_chars > 1").join(trusted, "doc_id", "left_semi"), "trusted-perplexities")
    leeway = F.exp(CHANCE / F.sqrt("n_chars"))
    passes = F.coalesce(F.col("perplexity") <= F.col("highest") * leeway, F.lit(True))
    by_language = F.broadcast(highest_usual(usual))  # one row for each language
    return (scored.join(by_language, "lang", "left")
            .select("doc_id", "lang", "text_hash", "n_chars", "perplexity", "highest",
                    ((F.col("n_chars") > 1) & passes).alias("kept")))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that people have labelled as good."""
    return load(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good, and which documents pass."""
    return judge(load(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir)).drop("text_hash")


def drop_poor(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents, all columns as they were."""
    return without(docs, judge(docs, trusted).where("not kept"))
