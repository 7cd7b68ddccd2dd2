"""Continuous cleaning of contact records, and running rule totals.

Cleaning keeps no state between rows, so the stream is the batch transform
applied to each micro-batch, appended to a file sink whose commit log gives
exactly-once output across restarts.  Rule totals are a streaming
aggregation whose state lives in the checkpoint; every trigger rewrites the
small totals table with the current counts, so a replayed batch cannot count
a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.operators.audit import FINISH_FLAGS, audit_rules
from tidymail.operators.clean import clean_addresses
from tidymail.operators.rules import NO_RULE
from tidymail.sources.scratch import new_work_dir
from tidymail.streaming.sources import read_table_stream


def start_clean_stream(source: DataFrame, line1: str, line2: str, sink: str, checkpoint: str,
                       available_now: bool = True, keep: list[str] | None = None):
    """Start appending cleaned rows of a streaming DataFrame to Parquet files at ``sink``."""
    rows = source.select(*keep) if keep else source
    cleaned = clean_addresses(rows, line1, line2)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def rule_labels(audited: DataFrame) -> DataFrame:
    """One row per (record, rule label that counts it)."""
    labels = [F.when(F.col("step_b") != NO_RULE, F.col("step_b")),
              F.when(F.col("step_c") != NO_RULE, F.col("step_c"))]
    labels += [F.when(F.col(flag), F.lit(rule)) for rule, flag in FINISH_FLAGS]
    exploded = audited.select(F.explode(F.array(*labels)).alias("rule"))
    return exploded.where(F.col("rule").isNotNull())


def start_rule_totals_stream(source: DataFrame, line1: str, line2: str, sink: str, checkpoint: str,
                             available_now: bool = True):
    """Start a running count of records per rule label, kept as a table at ``sink``."""
    audited = audit_rules(source, line1, line2, [])
    totals = rule_labels(audited).groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(sink)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_clean_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean mail_contacts as a stream into an appended table; return that table."""
    work = new_work_dir(spark, "stream-clean")
    source = read_table_stream(spark, tables_dir, "mail_contacts")
    query = start_clean_stream(source, "line1", "line2", f"{work}/out", f"{work}/checkpoint",
                               keep=["contact_id", "loaded_at", "line1", "line2"])
    query.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def stream_rule_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-rule totals over mail_contacts read as a stream; the final totals."""
    work = new_work_dir(spark, "stream-totals")
    source = read_table_stream(spark, tables_dir, "mail_contacts").select("line1", "line2")
    query = start_rule_totals_stream(source, "line1", "line2", f"{work}/totals", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/totals")
