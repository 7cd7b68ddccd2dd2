"""Change events as a stream: exactly-once pass-through and a merged target table.

De-duplication keeps each change_id in state only until the watermark on
received_at passes it, so the remembered keys stay bounded however long the
stream runs.

The upsert merges each micro-batch into a table that is split by contact: a
batch writes only its own events, on the parts they belong to, as version
batch id + 1.  A batch replayed after a restart finds its version committed,
so no event is applied twice or lost, and a late, older event never overwrites
a newer one.  Versions that are no longer needed are removed on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidymail.operators.address_table import AddressTable
from tidymail.operators.history import base_state, event_state, live_rows
from tidymail.plans.versions import with_clean_lines
from tidymail.sources.scratch import new_work_dir
from tidymail.sources.tables import read_table
from tidymail.streaming.sources import read_table_stream


def dedupe_changes(changes: DataFrame, delay: str = "1 day") -> DataFrame:
    """Drop resent copies of change events (same change_id) from a stream."""
    return changes.withWatermark("received_at", delay).dropDuplicatesWithinWatermark(["change_id"])


def start_dedupe_stream(source: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    writer = (dedupe_changes(source).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def start_upsert_stream(changes: DataFrame, target: AddressTable, checkpoint: str,
                        available_now: bool = True, keep_versions: int = 3):
    """Merge each micro-batch of change events into ``target``, whose version 0 must hold the starting state."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        target.commit(event_state(batch), batch_id + 1)
        target.expire(keep_versions)

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_dedupe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """contact_changes read as a stream, each distinct change passed on once."""
    work = new_work_dir(spark, "stream-dedupe")
    query = start_dedupe_stream(read_table_stream(spark, tables_dir, "contact_changes"),
                                f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def stream_upsert_cleaned_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cleaned addresses after streaming every change event into the table."""
    work = new_work_dir(spark, "stream-upsert")
    target = AddressTable(spark, f"{work}/target")
    target.commit(base_state(read_table(spark, tables_dir, "mail_contacts")), 0)
    query = start_upsert_stream(read_table_stream(spark, tables_dir, "contact_changes"), target, f"{work}/checkpoint")
    query.awaitTermination()
    return with_clean_lines(live_rows(target.state()))
