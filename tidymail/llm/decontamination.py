"""Benchmark passages in training texts.

The windows of the benchmark's words go to every task as a hash set of fixed
size: a window's hash picks a slot and one of the 64 marks in it.  Each
document is scanned once, and only windows whose mark is set leave the scan,
with their words, to be verified by an exact join with the benchmark's
windows.  A larger benchmark sets more marks and sends more windows to the
join, but never makes the set larger or the result different.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower
case.  An item shorter than a window is one window of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.llm.tables import load, stored, text_hash, without

#: Consecutive words that count as a copied passage.
WINDOW = 13
#: Slots of the hash set, a power of two.  The set has one row of two numbers
#: for each slot in use, so it never takes more than some 50 MB of a task's process.
SLOTS = 1 << 20

#: The words of a window, joined by blanks.
_GRAM = "array_join(slice(words, i + 1, length), ' ')"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _hash_set_place(slots: int) -> list[Column]:
    """Slot and mark of the window of ``length`` words that starts after ``i`` of ``words``.

    Five words, spread evenly over the window, stand for all of it.
    """
    spread = ", ".join(f"get(words, i + cast((length - 1) * {k} div 4 as int))" for k in range(5))
    hashed = f"xxhash64(length, {spread})"
    return [F.expr(f"if(i >= 0 and i + length <= n_words, {hashed}, null)").alias("hash"),
            F.expr(f"hash & {slots - 1}L").alias("slot"), F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, 58) as int))").alias("mark")]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, slots: int = SLOTS) -> DataFrame:
    """Distinct windows of the items: ``item_id``, ``length``, ``gram`` (words joined by blanks), ``slot`` and ``mark``."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    cut = items.where("n_words > 0").withColumn("length", F.least("n_words", F.lit(window))).select(
        "*", F.explode(F.expr("sequence(0, n_words - length)")).alias("i"))
    return cut.select("item_id", "length", F.expr(_GRAM).alias("gram"), *_hash_set_place(slots)).drop("hash").distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slots: int = SLOTS) -> DataFrame:
    """Which words of each document lie in a passage of the benchmark.

    Returns one row per document row: ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``spans`` (start and
    length in words of every occurrence) and ``item_ids`` (sorted as text).
    Null texts have no words.  Windows of items without an id count as hits
    but name no item.  An empty benchmark hits nothing.  Very long texts are
    scanned whole; only their copied windows are held together in one row.
    """
    windows = stored(benchmark_windows(benchmark, window, slots), "benchmark-windows")
    lengths = [row[0] for row in windows.select("length").distinct().collect()] or [window]
    hash_set = F.broadcast(windows.groupBy("slot").agg(F.bit_or("mark").alias("marks")))
    scanned = (docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), words(F.col("text")).alias("words"),
                           F.monotonically_increasing_id().alias("row_no"))
               .withColumn("n_words", F.size("words")))
    # Place -1 stands for the document itself, so that documents without hits stay.
    places = (scanned.select("*", F.explode_outer(F.expr("sequence(-1, n_words - 1)")).alias("i"))
              .select("*", F.explode_outer(F.array(*map(F.lit, lengths))).alias("length")))
    places = places.select("*", *_hash_set_place(slots)).join(hash_set, "slot", "left")
    found = places.where(f"(marks & mark) != 0 or (i = -1 and length = {lengths[0]})").select(
        "doc_id", "text_hash", "n_words", "row_no", "i", F.expr("if(i < 0, 0, length)").alias("length"),
        F.expr(f"if(i < 0, cast(row_no as string), {_GRAM})").alias("gram"))
    verified = found.join(windows.select("gram", "length", "item_id", F.lit(True).alias("known")), ["gram", "length"], "left")
    span = F.when(F.col("known"), F.struct(F.col("i").alias("start"), "length"))
    covered = ("aggregate(spans, named_struct('hit', 0L, 'end', 0), (so_far, s) -> named_struct("
               "'hit', so_far.hit + greatest(0, s.start + s.length - greatest(s.start, so_far.end)),"
               " 'end', greatest(so_far.end, s.start + s.length)), so_far -> so_far.hit)")
    return (verified.groupBy("row_no")
            .agg(F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"),
                 F.first("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_set(span)).alias("spans"),
                 F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
            .select("doc_id", "text_hash", "n_words", F.expr(covered).alias("n_hit"), "spans", "item_ids"))


def contaminated(passages: DataFrame) -> Column:
    """A document is contaminated when at least a twentieth of its words are copied."""
    return (passages["n_hit"] > 0) & (20 * passages["n_hit"] >= passages["n_words"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is copied from the benchmark, and from which items."""
    found = find_passages(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        contaminated(found).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents, all columns as they were."""
    found = find_passages(docs, benchmark)
    return without(docs, found.where(contaminated(found)))
