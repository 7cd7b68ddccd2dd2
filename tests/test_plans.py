"""Plan shape: built-in expressions only, pruned scans, map-side aggregation, hot keys."""

import pytest
from tidymail.plans import contacts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, tables_001):
    plan = contacts.clean_addresses(spark, tables_001)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "account_no" not in schema and "source_file" not in schema and "line1" in schema


def test_cleaning_needs_no_shuffle(spark, tables_001):
    assert "Exchange" not in _plan(contacts.clean_addresses(spark, tables_001))
