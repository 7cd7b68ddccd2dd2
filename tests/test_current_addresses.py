"""The versioned address table and daily deliveries, against SQL and with interrupted runs."""

import datetime as dt
import os

import pytest

from tests.compare import assert_same
from tidymail.operators.deliveries import daily_changes, deliver, delivered
from tidymail.plans import current_addresses as jobs
from tidymail.plans import current_addresses_sql as sql

PAIRS = [(jobs.expire_table_snapshots, sql.KEPT_MONTHS_SQL), (jobs.publish_address_changes, sql.DAILY_CHANGES_SQL)]
EVENT = ("change_id long, contact_id long, op string, line1 string, line2 string, city string, state string, zip string,"
         " changed_at timestamp, received_at timestamp")
CONTACT = ("contact_id long, line1 string, line2 string, city string, state string, zip string, loaded_at timestamp")


@pytest.mark.parametrize("job,statement", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, folder, job, statement):
    tables = os.path.join(data_dir, folder)
    assert_same(job(spark, tables), statement, tables)


def _event(change_id, contact, op, line, changed, received):
    """A made-up event; times are in hours."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    line = None if op == "delete" else line
    return (change_id, contact, op, line, None, None, None, None,
            start + dt.timedelta(hours=changed), start + dt.timedelta(hours=received))


def _files(root):
    return {os.path.relpath(os.path.join(folder, f), root) for folder, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_changes_that_cancel_out_or_come_late_are_not_published(spark):
    loaded = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    contacts = spark.createDataFrame([(i, "1 MAIN ST", None, None, None, None, loaded) for i in (1, 2, 3)], CONTACT)
    events = [_event(1, 1, "update", "2 OAK AVE", 1, 1), _event(2, 1, "update", "1 MAIN ST", 2, 2),  # cancel out
              _event(3, 2, "delete", None, 30, 30), _event(4, 2, "update", "9 OLD RD", 3, 60),  # the second is late
              _event(5, 9, "insert", "5 NEW ST", 1, 1), _event(6, 9, "delete", None, 26, 26), _event(5, 9, "insert", "5 NEW ST", 1, 1)]
    got = daily_changes(contacts, spark.createDataFrame(events, EVENT)).collect()
    assert sorted((r.day.day, r.contact_id, r.change, r.clean_line1) for r in got) == [
        (1, 9, "insert", "5 NEW ST"), (2, 2, "delete", None), (2, 9, "delete", None)]


def test_delivering_a_day_again_replaces_only_that_day(spark, tmp_path):
    root, schema = str(tmp_path), "day date, contact_id long, change string, clean_line1 string, clean_line2 string, city string, state string, zip string"

    def rows(*pairs):
        return spark.createDataFrame([(dt.date(2026, 1, d), c, "delete", None, None, None, None, None) for d, c in pairs], schema)

    def days(*numbers):
        return spark.createDataFrame([(dt.date(2026, 1, d),) for d in numbers], "day date")

    deliver(rows((1, 1), (2, 2), (3, 3)), days(1, 2, 3), root)
    deliver(rows((1, 9), (2, 5), (2, 6)), days(2), root)
    deliver(rows((1, 9)), days(3), root)  # nothing changed on this day after all
    assert sorted((r.day.day, r.contact_id) for r in delivered(spark, root).collect()) == [(1, 1), (2, 5), (2, 6)]
