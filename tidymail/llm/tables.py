"""Reading the document tables, storing intermediate results, taking rows out.

Every operator takes a table with ``doc_id`` and ``text`` (some also ``lang``
or ``source``), selects only the columns it needs, and returns its own columns
beside ``doc_id``.  Further columns of the input can therefore never clash.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.sources.scratch import new_work_dir
from tidymail.sources.tables import table_path


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``, as it is."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not the work
    before it, and every later use sees the same rows.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """The same, split by the hash of ``key`` into as many buckets as the session shuffles into.

    Joins and groups by that column then read the stored rows in place and
    shuffle only the other side.
    """
    spark = df.sparkSession
    name = "stored_" + uuid.uuid4().hex
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", new_work_dir(spark, purpose)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # forgets the name; the files stay
    return table


def text_hash(text: Column) -> Column:
    """64-bit hash of a text; with ``doc_id`` it tells rows apart even where ids repeat."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text hash are not in ``unwanted``.

    ``unwanted`` has the columns ``doc_id`` and ``text_hash``.  It grows with
    the documents, so it is never broadcast.
    """
    gone = unwanted.select(F.col("doc_id").alias("_gone_id"), F.col("text_hash").alias("_gone_hash")).hint("merge")
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_gone_id"])
                     & (text_hash(docs["text"]) == gone["_gone_hash"]), "left_anti")


def keep_one(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay for their group, all columns as they were.

    ``marked`` has ``doc_id``, ``text_hash`` and ``keep_id``, the doc_id that
    stays, for every row.  A row that occurs more than once stays once.
    """
    marked = stored(marked.groupBy("doc_id", "text_hash", "keep_id").agg(F.count("*").alias("rows")), "marked-rows")
    keeper = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    repeated = marked.where(keeper & (F.col("rows") > 1)).select("doc_id", "text_hash")
    left = without(docs, marked.where(~keeper))
    if repeated.isEmpty():
        return left
    key = text_hash(F.col("text"))
    single = left.withColumn("_hash", key).join(repeated.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_same")),
                                                F.expr("doc_id <=> _id and _hash = _same"), "left_semi")
    return without(left, repeated).unionByName(single.dropDuplicates(["doc_id", "_hash"]).drop("_hash"))
