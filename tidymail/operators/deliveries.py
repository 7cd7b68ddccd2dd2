"""Daily changes of current addresses, delivered so that each day can be read alone.

A delivery is one run that writes one or more days.  Its data goes to
``data/delivery=<n>/day=<d>`` and, once complete, the days it covers are
listed under ``days``.  Delivering a day again adds a newer delivery for that
day alone, which readers then take instead of the older one.  A stopped
delivery is not listed and therefore never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymail.operators.clean import clean_addresses
from tidymail.operators.history import base_state, event_state, latest_by

PUBLISHED = ("clean_line1", "clean_line2", "city", "state", "zip")
_CHANGES = ("day date, contact_id long, change string, clean_line1 string, clean_line2 string, city string,"
            " state string, zip string")


def utc_day(ts: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_changes(contacts: DataFrame, events: DataFrame) -> DataFrame:
    """For each UTC day of arrival, the contacts whose current cleaned address then differs from the day before.

    Events of a contact are first reduced to the newest of each day, so a busy
    contact has one row a day at most.  A running maximum over these gives the
    state after each day; only states that replaced another one are cleaned.
    """
    arrived = event_state(events, utc_day(F.col("received_at")).alias("day"))
    newest = latest_by(arrived, ["contact_id", "day"], F.col("version"))
    states = base_state(contacts).withColumn("day", F.lit(None).cast("date")).unionByName(newest)
    by_day = Window.partitionBy("contact_id").orderBy(F.col("day").asc_nulls_first())
    so_far = by_day.rowsBetween(Window.unboundedPreceding, -1)
    moved = states.select("*", F.max("version").over(so_far).alias("before"), F.lead("day").over(by_day).alias("next_day"))
    moved = moved.where("(before is null or version > before) and (day is not null or next_day is not null)")
    cleaned = clean_addresses(moved.select("contact_id", "day", "deleted", "line1", "line2", "city", "state", "zip"), "line1", "line2")
    shown = cleaned.select("contact_id", "day", F.when(~F.col("deleted"), F.struct(*PUBLISHED)).alias("new"))
    compared = shown.withColumn("old", F.lag("new").over(by_day)).where("day is not null and not (new <=> old)")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return compared.select("day", "contact_id", change.alias("change"), "new.*")


def _delivered_days(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema("day date, delivery int").parquet(f"{root}/days")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "day date, delivery int")


def deliver(changes: DataFrame, days: DataFrame, root: str) -> None:
    """Write the rows of ``changes`` for ``days`` (column ``day``) as the newest delivery of those days.

    Days without changes are delivered too, as empty ones.  One delivery at a time.
    """
    spark = changes.sparkSession
    days = days.select("day").distinct()
    number = (_delivered_days(spark, root).agg(F.max("delivery")).first()[0] or 0) + 1
    path = f"{root}/data/delivery={number}"
    (changes.join(days, "day", "left_semi").hint("rebalance", "day")
     .write.mode("overwrite").partitionBy("day").parquet(path))
    days.coalesce(1).write.mode("append").parquet(f"{root}/days/delivery={number}")


def delivered(spark: SparkSession, root: str) -> DataFrame:
    """The changes of all delivered days, each from its newest delivery; filter on ``day`` to read one day alone."""
    newest = _delivered_days(spark, root).groupBy("day").agg(F.max("delivery").alias("delivery"))
    rows = spark.read.schema(f"{_CHANGES}, delivery int").parquet(f"{root}/data")
    return rows.join(newest, ["day", "delivery"]).select("day", "contact_id", "change", *PUBLISHED)
