"""Streaming jobs end with the same tables as their batch counterparts."""

import tempfile
from collections import Counter

import pytest

from tests.compare import spark_rows
from tidymail.operators.address_table import AddressTable
from tidymail.plans import contacts, reports
from tidymail.streaming import contacts as st


def test_stream_clean_matches_batch(spark, tables_01):
    assert Counter(spark_rows(st.stream_clean_contacts(spark, tables_01))) == \
        Counter(spark_rows(contacts.clean_addresses(spark, tables_01)))


def test_stream_rule_totals_match_batch(spark, tables_01):
    want = Counter()
    for _, rule, rows in spark_rows(reports.rule_totals_by_account(spark, tables_01)):
        want[rule] += rows
    got = dict(spark_rows(st.stream_rule_totals(spark, tables_01)))
    assert got == dict(want)


def test_restart_neither_loses_nor_repeats(spark, tables_01):
    work = tempfile.mkdtemp(prefix="tidymail-restart-")
    staged = f"{work}/tables"
    df = spark.read.parquet(f"{tables_01}/mail_contacts.parquet")
    first, second = df.randomSplit([1.0, 1.0], seed=3)
    first.write.parquet(f"{staged}/mail_contacts.parquet/a")
    schema = df.schema
    source = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(
        f"{staged}/mail_contacts.parquet")
    out, ck = f"{work}/out", f"{work}/ck"
    st.start_clean_stream(source, "line1", "line2", out, ck,
                          keep=["contact_id", "loaded_at", "line1", "line2"]).awaitTermination()
    # Run again with nothing new, then after more rows have landed.
    st.start_clean_stream(source, "line1", "line2", out, ck,
                          keep=["contact_id", "loaded_at", "line1", "line2"]).awaitTermination()
    second.write.parquet(f"{staged}/mail_contacts.parquet/b")
    st.start_clean_stream(source, "line1", "line2", out, ck,
                          keep=["contact_id", "loaded_at", "line1", "line2"]).awaitTermination()
    assert Counter(spark_rows(spark.read.parquet(out))) == \
        Counter(spark_rows(contacts.clean_addresses(spark, tables_01)))


def test_unreadable_versions_are_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="nosuchstore"):
        AddressTable(spark, "nosuchstore://somewhere").versions()
    assert AddressTable(spark, str(tmp_path)).versions() == []
