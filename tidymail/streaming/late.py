"""Late change events, flagged as they arrive.

An event is late if an earlier arrival of the same contact already had a newer
change.  Events arrive in order of ``received_at``, so it is enough to remember
the newest change seen so far.  Events received at the same moment don't make
each other late, and a resent copy must not be flagged twice; for that, the
state also holds the newest change before the latest moment, and which late
events came at that moment.  It stays this small however many events a contact has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidymail.sources.scratch import new_work_dir
from tidymail.streaming.sources import read_table_stream

_NEVER = np.iinfo(np.int64).min
#: Latest moment of arrival, newest change before it and up to it (microseconds), late events at it.
_STATE = "received long, before long, newest long, flagged array<long>"
_FLAGGED = "change_id long, contact_id long, changed long, received long, newest long"


def flag_arrivals(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The late ones among a contact's new events, with the newest change that arrived before each."""
    events = pd.concat(chunks).sort_values("received", kind="stable")
    at, before, newest, flagged = state.get if state.exists else (_NEVER, _NEVER, _NEVER, [])
    received, changed = events["received"].to_numpy(), events["changed"].to_numpy()
    # The newest change up to each event, and for each event up to the last one received earlier.
    so_far = np.append(newest, np.maximum(np.maximum.accumulate(changed), newest))
    events["newest"] = np.where(received == at, before, so_far[np.searchsorted(received, received)])
    late = events[events["newest"] > events["changed"]].drop_duplicates("change_id")
    late = late[~((late["received"] == at) & late["change_id"].isin(flagged))]
    last = int(received[-1])
    now = late.loc[late["received"] == last, "change_id"].tolist()
    state.update((last, int(events["newest"].iloc[-1]), int(so_far[-1]), [*(flagged if last == at else []), *now]))
    yield late.assign(contact_id=key[0])[["change_id", "contact_id", "changed", "received", "newest"]]


def late_arrivals(changes: DataFrame) -> DataFrame:
    """Late events of a stream of change events that arrives in order of ``received_at``, each once."""
    events = changes.select("change_id", "contact_id", F.unix_micros("changed_at").alias("changed"), F.unix_micros("received_at").alias("received"))
    late = events.groupBy("contact_id").applyInPandasWithState(flag_arrivals, _FLAGGED, _STATE, "append", GroupStateTimeout.NoTimeout)
    return late.select("change_id", "contact_id", F.timestamp_micros("changed").alias("changed_at"),
                       F.timestamp_micros("received").alias("received_at"), F.timestamp_micros("newest").alias("newest_changed_at"))


def start_late_stream(changes: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append late events to the table ``sink``; a restart with the same ``checkpoint`` goes on where it stopped."""
    writer = late_arrivals(changes).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def stream_late_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late change events after contact_changes has been read as a stream."""
    work = new_work_dir(spark, "stream-late")
    start_late_stream(read_table_stream(spark, tables_dir, "contact_changes"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/out")
