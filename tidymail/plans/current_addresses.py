"""Jobs that keep the table of current addresses and tell partners what changed in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.operators.address_table import AddressTable
from tidymail.operators.deliveries import daily_changes, deliver, delivered, utc_day
from tidymail.operators.history import base_state, event_state, live_rows
from tidymail.sources.scratch import new_work_dir
from tidymail.sources.tables import read_table

KEPT_VERSIONS = 3


def expire_table_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of the current addresses after each month of changes, of which only the newest three stay.

    Each month of received events is one commit.  Afterwards the other
    versions are removed, with all files that only they needed.  Returns every
    month, whether its version is kept, and the contacts read back from it.
    """
    events = read_table(spark, tables_dir, "contact_changes")
    month = F.trunc(utc_day(F.col("received_at")), "month")
    months = [row.month for row in events.select(month.alias("month")).distinct().orderBy("month").collect()]
    table = AddressTable(spark, new_work_dir(spark, "current-addresses"))
    table.commit(base_state(read_table(spark, tables_dir, "mail_contacts")), 0)
    for number, first in enumerate(months, 1):
        table.commit(event_state(events.where(month == F.lit(first))), number)
    table.expire(KEPT_VERSIONS)
    kept = [n for n in table.versions() if n > 0]
    result = spark.createDataFrame([(day, n in kept, n) for n, day in enumerate(months, 1)], "month date, kept boolean, number int")
    counts = spark.createDataFrame([], "number int, contacts long")
    for n in kept:
        counts = counts.unionByName(live_rows(table.state(n)).agg(F.count("*").alias("contacts")).select(F.lit(n).alias("number"), "contacts"))
    return result.join(counts, "number", "left").select("month", "kept", "contacts")


def publish_address_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily changes of current addresses, delivered for every day on which events arrived."""
    events = read_table(spark, tables_dir, "contact_changes")
    root = new_work_dir(spark, "address-deliveries")
    deliver(daily_changes(read_table(spark, tables_dir, "mail_contacts"), events),
            events.select(utc_day(F.col("received_at")).alias("day")), root)
    return delivered(spark, root)
