"""Late events of a stream against comparing all events, however they are divided into batches."""

import random
import tempfile

import pytest

from tests.compare import assert_same
from tidymail.plans.versions_sql import LATE_ARRIVALS_SQL
from tidymail.streaming.late import start_late_stream, stream_late_change_events


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_arrivals_match_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(stream_late_change_events(spark, tables), LATE_ARRIVALS_SQL, tables)


def test_any_division_and_restarts_give_the_same_rows(spark):
    """Made-up events of a few contacts, many at the same moment, some sent twice."""
    rnd = random.Random(7)
    events = sorted({i: (rnd.randrange(30), i, i % 3, rnd.randrange(30)) for i in range(150)}.values())
    events = sorted([*events, *rnd.sample(events, 40)], key=lambda e: e[0])
    want = set()
    for received, i, contact, changed in events:
        newest = max((c for r, _, k, c in events if k == contact and r < received), default=-1)
        if newest > changed:
            want.add((i, contact, newest))
    schema = "received int, change_id long, contact_id long, changed int"
    for cuts in ([], [70], sorted(rnd.sample(range(1, 190), 5))):
        work = tempfile.mkdtemp(prefix="tidymail-late-")
        for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(events)], strict=True)):
            spark.createDataFrame(events[a:b], schema).selectExpr(
                "change_id", "contact_id", "timestamp_seconds(changed) changed_at", "timestamp_seconds(received) received_at").coalesce(1).write.parquet(
                f"{work}/in/part={n}")
            source = spark.readStream.schema("change_id long, contact_id long, changed_at timestamp, received_at timestamp").parquet(f"{work}/in/part=*")
            start_late_stream(source, f"{work}/out", f"{work}/checkpoint").awaitTermination()
        got = spark.read.parquet(f"{work}/out").selectExpr("change_id", "contact_id", "unix_seconds(newest_changed_at)").collect()
        assert sorted(map(tuple, got)) == sorted(want)
