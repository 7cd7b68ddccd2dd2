"""A stored table of current addresses with versions, split into parts by contact.

Every commit writes only the changed contacts, as a new layer on the parts
they belong to, and a list of the layers that make up the new version.  Parts
without changes are not touched.  In a part with too many layers, the changes
are merged into one layer; its first layer, with most of the contacts, is not
written again.  Reading merges the layers of each contact with the order-independent
register of ``operators.history``, so late events never win over newer ones.

Folders under ``root``: ``data/<name>/part=<p>`` holds layers and
``versions/version=<n>`` the list for version n.  A version exists as soon as
its list does; nothing that is written is ever changed.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.operators.history import STATE_SCHEMA, merge_state

_STATE = ("contact_id long, line1 string, line2 string, city string, state string, zip string, updated_at timestamp,"
          " version struct<kind:int, ts:timestamp, change_id:long>, deleted boolean")
_PART = re.compile(r"/part=(\d+)/[^/]*$")


class AddressTable:
    """The table at ``root``, for one writer at a time.

    New layers are split into ``parts`` parts, by default as many as the
    session has shuffle partitions, so that one part fits a task; later runs
    may choose another number.  ``max_layers`` bounds the layers of a part.
    Versions that other writers add later are not seen by this object.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int | None = None, max_layers: int = 8):
        self.spark, self.root, self.max_layers = spark, root.rstrip("/"), max_layers
        self.parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._lists: dict[int, list[tuple[int, str]]] | None = None
        #: Folders that this object began to write; only these are ever removed.
        self._made: set[str] = set()

    def _versions(self) -> dict[int, list[tuple[int, str]]]:
        """The layers (part, folder) of every version."""
        if self._lists is None:
            try:
                rows = self.spark.read.schema("part int, folder string, version long").parquet(f"{self.root}/versions").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []  # nothing has been committed yet
            self._lists = {row.version: [] for row in rows}
            for row in rows:
                if row.folder:
                    self._lists[row.version].append((row.part, row.folder))
        return self._lists

    def versions(self) -> list[int]:
        return sorted(self._versions())

    def _write(self, state: DataFrame, version: int) -> list[tuple[int, str]]:
        """Write the latest state of each contact in ``state`` as one layer on every part it belongs to."""
        folder = f"data/{version}-{uuid.uuid4().hex}"
        self._made.add(folder)
        part = F.pmod(F.xxhash64("contact_id"), F.lit(self.parts)).cast("int")
        (merge_state(state).withColumn("part", part).repartition(self.parts, "part")
         .write.partitionBy("part").parquet(f"{self.root}/{folder}"))
        files = self.spark.read.schema(f"{_STATE}, part int").parquet(f"{self.root}/{folder}").inputFiles()
        return [(part, folder) for part in sorted({int(_PART.search(file)[1]) for file in files})]

    def _read(self, layers: list[tuple[int, str]]) -> DataFrame:
        if not layers:
            return self.spark.createDataFrame([], _STATE)
        return self.spark.read.schema(_STATE).parquet(*[f"{self.root}/{folder}/part={part}" for part, folder in layers])

    def commit(self, state: DataFrame, version: int) -> None:
        """Merge register rows (see ``operators.history``) into the table, as a new version.

        Versions must grow.  One that is not newer than the latest has been
        committed by an earlier attempt, and is left as it is.
        """
        known = self.versions()
        if known and version <= known[-1]:
            return
        layers = list(self._versions()[known[-1]]) if known else []
        layers += self._write(state.select(*STATE_SCHEMA), version)
        crowded = {part for part, count in Counter(part for part, _ in layers).items() if count > self.max_layers}
        if crowded:
            first = set(dict(reversed(layers)).items()) if self.max_layers > 1 else set()
            changes = {layer for layer in layers if layer[0] in crowded and layer not in first}
            merged = self._write(self._read(sorted(changes)), version)
            layers = [layer for layer in layers if layer not in changes] + merged
        self._record(version, layers)

    def _record(self, version: int, layers: list[tuple[int, str]]) -> None:
        """Make the version visible.  The row without a folder stands for the version itself."""
        self._made.add(f"versions/version={version}")
        rows = self.spark.createDataFrame([(-1, ""), *layers], "part int, folder string").coalesce(1)
        rows.write.mode("append").parquet(f"{self.root}/versions/version={version}")
        self._versions()[version] = layers

    def state(self, version: int | None = None) -> DataFrame:
        """Register state of a version, the latest by default: one row per contact, deleted ones included."""
        return merge_state(self._read(self._versions()[self.versions()[-1] if version is None else version]))

    def _remove(self, folder: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def expire(self, keep: int) -> None:
        """Remove all but the newest ``keep`` versions, and the layers that no remaining version reads.

        Layers of stopped commits go too.  Only what this object wrote is
        removed; versions from earlier runs stay readable.  A version's list
        goes before its layers, so a cleanup that stops halfway harms no
        remaining version, and calling it again finishes the work.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        for version in self.versions()[:-keep]:
            if f"versions/version={version}" in self._made:
                self._versions().pop(version)
        needed = {f"versions/version={version}" for version in self._versions()}
        needed |= {folder for layers in self._versions().values() for _, folder in layers}
        for folder in sorted(self._made - needed, key=lambda name: (name.startswith("data/"), name)):
            self._remove(folder)
            self._made.discard(folder)
