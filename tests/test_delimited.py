"""Very long fields, and folders named in several ways."""

import pytest
from pyspark.sql import functions as F

from tidymail.functions.delimited import decode_fields, split_fields


def test_long_quoted_field(spark):
    value = 'a "quoted", part ' * 6000
    escaped = value.replace('"', '\\"')
    line = f'1,"{escaped}",end'
    df = spark.createDataFrame([(line, ",")], "line string, sep string")
    got = df.select(decode_fields(split_fields(F.col("line"), F.col("sep"))).alias("f")).first().f
    assert got == ["1", value, "end"]
