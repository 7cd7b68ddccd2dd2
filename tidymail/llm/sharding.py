"""Shards that each hold the same mixture of sources.

Rows are shuffled within each source by a seeded hash and ranked; the rank
divided by the size of the source is a row's place between 0 and 1.  In the
order of these places every stretch holds all sources in proportion, so the
order is cut into shards of equal row counts.  Each source starts at a seeded
offset of its own, a fraction of a rank, so that many sources of one or two
rows spread over all shards instead of meeting at the same few places.

Both rankings work on small buckets: rows are counted per bucket, running
totals give where each bucket begins, and only rows of one bucket are sorted
together.  A source with a third of all rows is spread over all its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymail.llm.tables import load

#: Buckets of each ranking, for each source and over all rows.
BUCKETS = 4096


def _ranked(rows: DataFrame, group: list[str], bucket: Column, order: list[str], rank: str, total: str) -> DataFrame:
    """Add the rank from 0 within ``group`` by (bucket, order), and the rows of the group."""
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
                           F.sum("_rows").over(whole).alias(total))
    within = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)) - 1
    return (rows.withColumn("_within", within).join(starts, [*group, "_bucket"])
            .withColumn(rank, F.col("_start") + F.col("_within"))
            .drop("_bucket", "_start", "_within"))


def interleave(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal rows into ``shards`` shards with equal row counts and equal mixtures.

    ``rows`` has ``doc_id``, ``source``, ``size`` and ``text_crc32``.  Returns
    them with ``shard`` and ``slot``, the row's place in its shard, from 0
    without gaps.  Row counts of shards differ by one at most.  Null sources
    form one source.  Rows that are equal in all columns are interchangeable.
    With fewer rows than shards some shards are empty.
    """
    rows = rows.select("doc_id", "source", "size", "text_crc32").withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "_mix": F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")})
    rows = _ranked(rows, ["_source"], F.shiftrightunsigned("_mix", 52), ["_mix", "doc_id", "text_crc32", "size"],
                   "_rank", "_source_rows")
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source"), 11) / F.lit(float(1 << 53))
    rows = rows.withColumn("_place", (F.col("_rank") + offset) / F.col("_source_rows"))
    rows = rows.withColumn("_all", F.lit(0))
    rows = _ranked(rows, ["_all"], F.floor(F.col("_place") * BUCKETS), ["_place", "_mix", "_source", "doc_id"],
                   "_position", "_total")
    shard = F.expr(f"_position * {shards} div _total")
    first = F.expr(f"(shard * _total + {shards} - 1) div {shards}")
    return (rows.withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col("_position") - first).cast("long"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight training shards of equal row counts, each with the corpus's mixture of sources.

    ``size`` is the text's UTF-8 bytes plus one; a null text has no bytes.
    ``law`` names what holds for the shards, here equal row counts, and
    ``grown_shard`` is null because adding a shard deals all rows anew.
    """
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents as one folder per shard, each in slot order, under ``path`` (which must be new).

    ``assigned`` is the result of :func:`interleave`; ``doc_id`` must tell rows apart.
    """
    placed = docs.join(assigned.select("doc_id", "shard", "slot"), "doc_id")
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
