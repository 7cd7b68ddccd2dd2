"""Reading a table as a stream of arriving files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidymail.sources.tables import table_path


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they arrive.

    A table stored as a folder streams its files; a table stored as one file
    streams that file from its parent folder.
    """
    path = table_path(tables_dir, name)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = static.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").lstrip("."))
    if single_file:
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
