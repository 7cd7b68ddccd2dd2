"""Removal of passages that an earlier document, or an earlier part of the same one, already has.

Every window of some consecutive words is hashed, and the hashes meet in
buckets.  There each window learns where it occurred first.  Neighbouring
windows that first occurred side by side are one passage, whose words are then
fetched from that earlier place.

Documents lie in blocks.  The passages that a block may repeat are compiled into
an Aho-Corasick automaton over words, one for each block, and all its documents
stream through it.  So every removed word is covered by a passage found word by
word; hashes only propose what to look for.  A block holds an automaton of its
own passages, never of all, so work grows with the text alone.

A window is missed only if its 64-bit hash is also that of a different, earlier
window.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.llm.tables import load, stored

#: Words of a passage that is long enough to be removed.
WINDOW = 20
#: Bytes of text that lie in one block.
BLOCK = 1 << 22
#: Fewest buckets of windows.  The bucket stands for eight bits of the hash, which therefore don't travel.
BUCKETS = 256

_PRIME, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ a >> np.uint64(32)) * _PRIME + b
    x = (x ^ x >> np.uint64(29)) * _OTHER
    return x ^ x >> np.uint64(32)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbours, from those of runs half as long."""
    if size == 1:
        return words
    half = window_hashes(words, size // 2)
    pairs = _combined(half[:max(0, len(half) - size // 2)], half[size // 2:])
    return _combined(pairs[:max(0, len(pairs) - 1)], words[size - 1:]) if size % 2 else pairs


def _blocks(docs: DataFrame, block: int) -> DataFrame:
    """Documents packed into blocks of bounded size, each one value, in order of ``doc_id`` within a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            part = np.cumsum(size) // block
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    rows = batch.slice(start, end - start).sort_by("doc_id")
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as out:
                        out.write_batch(rows)
                    yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["docs"])

    packed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "docs binary")
    return stored(packed.select(F.monotonically_increasing_id().alias("block"), "docs"), "document-blocks")


class Block:
    """The words of a block's documents, one after the other."""

    def __init__(self, packed: bytes):
        rows = pa.ipc.open_stream(packed).read_all()
        self.ids = rows.column("doc_id").to_pylist()
        self.documents = [(text.as_py() or "").encode().split() for text in rows.column("text")]
        self.ends = np.cumsum([len(d) for d in self.documents])

    def words(self, start: int, size: int) -> list[bytes]:
        """Some words of one document, by their place in the block."""
        at = int(np.searchsorted(self.ends, start, "right"))
        start -= int(self.ends[at]) - len(self.documents[at])
        return self.documents[at][start:start + size]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all windows in the block, and their hashes."""
        known: dict[bytes, int] = {}
        each = np.fromiter((known.get(w) or known.setdefault(w, xxhash.xxh64_intdigest(w)) for d in self.documents for w in d),
                           np.uint64, int(self.ends[-1]))
        left = np.repeat(self.ends, [len(d) for d in self.documents]) - np.arange(len(each))
        places = np.flatnonzero(left >= size)
        return places, window_hashes(each, size)[places] if len(places) else each[:0]


def _first(hashes: np.ndarray) -> np.ndarray:
    """For each window, the number of the first one with the same hash."""
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])[:len(order)]
    out = np.empty(len(order), np.int64)
    out[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as compressed differences, equal bytes of all numbers together."""
    steps = np.diff(numbers.astype(np.int64), prepend=np.int64(0))
    return pa.compress(np.ascontiguousarray(steps.reshape(-1, 1).view(np.uint8).T), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.cumsum(np.ascontiguousarray(places.T).view(np.int64).ravel())


def _window_packets(blocks: DataFrame, size: int, buckets: int) -> DataFrame:
    """The distinct windows of every block, packed into one row for each bucket."""
    names = ["bucket", "block", "size", "hashes", "places", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, packed in _values(batches, "block", "docs"):
            block = Block(packed)
            places, hashes = block.windows(size)
            own = _first(hashes) == np.arange(len(hashes))
            places, hashes = places[own], hashes[own]
            ids = np.array([_LEAST if i is None else i for i in block.ids], np.int64)[np.searchsorted(block.ends, places, "right")]
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            short = (hashes // np.uint64(buckets)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
            order = np.argsort(bucket, kind="stable")
            present, first = np.unique(bucket[order], return_index=True)
            cuts = [*first.tolist(), len(order)]
            parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), pa.array([number] * len(present), pa.int64()), pa.array([len(p) for p in parts], pa.int64()),
                 *(pa.array(column, pa.binary()) for column in (
                     [short[p].tobytes() for p in parts], [_packed(places[p]) for p in parts], [_packed(ids[p]) for p in parts]))],
                names=names)

    return blocks.mapInArrow(run, "bucket long, block long, size long, hashes binary, places binary, ids binary")


_LEAST = -1 << 63


def _values(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Rows of large values, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(batch.column(name)[i].as_py() for name in names)


def _repeats(table: pa.Table) -> pa.Table:
    """For the windows of a bucket that another block has in an earlier document: where they are, and the first such place."""
    sizes = table.column("size").to_pylist()
    packed = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint8).reshape(-1, 7)
    hashes = np.zeros((len(packed), 8), np.uint8)
    hashes[:, :7] = packed
    hashes = hashes.view("<u8").ravel()
    places, ids = (np.concatenate([_unpacked(p, n) for p, n in zip(table.column(c).to_pylist(), sizes, strict=True)]) for c in ("places", "ids"))
    block = np.repeat(table.column("block").to_numpy(), sizes)
    # Few windows occur in several blocks; only those need their order.
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    some = order[np.append(same, False) | np.append(False, same)] if len(order) > 1 else order[:0]
    some = some[np.lexsort((block[some], ids[some], hashes[some]))]
    new = np.append(True, hashes[some][1:] != hashes[some][:-1])[:len(some)]
    source = some[np.flatnonzero(new)][np.cumsum(new) - 1][~new] if len(some) else some
    some = some[~new]
    order = np.lexsort((places[some], block[some]))
    some, source = some[order], source[order]
    present, first = np.unique(block[some], return_index=True)
    cuts = [*first.tolist(), len(some)]
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    return pa.table({"block": pa.array(present, pa.int64()), "size": pa.array(np.diff(cuts), pa.int64()),
                     "places": pa.array([_packed(places[some[p]]) for p in parts], pa.binary()),
                     "sources": pa.array([_packed(block[source[p]]) for p in parts], pa.binary()),
                     "starts": pa.array([_packed(places[source[p]]) for p in parts], pa.binary())})


def _runs(places: np.ndarray, *sources: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First windows and lengths of the runs in which place and source go on side by side."""
    goes_on = np.diff(places) == 1
    for k, source in enumerate(sources):
        goes_on &= np.diff(source) == (k == 0)
    first = np.flatnonzero(np.append(True, ~goes_on)[:len(places)])
    return first, np.diff(np.append(first, len(places)))


def _wanted(table: pa.Table, size: int) -> pa.Table:
    """The passages that a block may repeat, as places in the blocks that had them first."""
    sizes = table.column("size").to_pylist()
    places, sources, starts = (np.concatenate([_unpacked(p, n) for p, n in zip(table.column(c).to_pylist(), sizes, strict=True)])
                               for c in ("places", "sources", "starts"))
    order = np.argsort(places)
    first, length = _runs(places[order], starts[order], sources[order])
    at = order[first]
    found = np.unique(np.stack([sources[at], starts[at], length + size - 1]), axis=1)
    return pa.table({"block": pa.array(np.full(found.shape[1], table.column("block")[0].as_py()), pa.int64()),
                     "source": pa.array(found[0]), "start": pa.array(found[1]), "words": pa.array(found[2])})


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted passages of a block."""
    for number, packed, wanted in _values(batches, "block", "docs", "wanted"):
        block = Block(packed)
        for at in range(0, len(wanted), 10_000):
            part = wanted[at:at + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(part), pa.int64()), pa.array([w["start"] for w in part], pa.int64()),
                 pa.array([w["words"] for w in part], pa.int64()),
                 pa.array([b" ".join(block.words(w["start"], w["words"])).decode() for w in part], pa.string())],
                names=["source", "start", "words", "passage"])


def repeated_words(block: Block, passages: list[str], size: int) -> np.ndarray:
    """Which words of a block are covered by the given earlier passages, or by earlier ones of its own."""
    places, hashes = block.windows(size)
    source = _first(hashes)
    again = np.flatnonzero(source != np.arange(len(source)))
    first, length = _runs(places[again], places[source[again]])
    own = {(int(places[source[again[i]]]), int(n) + size - 1) for i, n in zip(first, length, strict=True)}
    numbers: dict[bytes, int] = {}
    after: dict[tuple[int, ...], int] = {}  # where a passage was first; it is repeated wherever it starts later

    def add(words: list[bytes], start: int) -> None:
        key = tuple(numbers.setdefault(w, len(numbers) + 1) for w in words)
        after[key] = min(start, after.get(key, start))

    for passage in passages:
        add(passage.encode().split(), -1)
    for start, n in own:
        add(block.words(start, n), start)
    edges = np.zeros(int(block.ends[-1]) + 1, np.int64)
    if after:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, start in after.items():
            automaton.add_word(key, (len(key), start))
        automaton.make_automaton()
        for words, end in zip(block.documents, block.ends.tolist(), strict=True):
            begin = end - len(words)
            for last, (n, start) in automaton.iter(tuple([numbers.get(w, 0) for w in words])) if len(words) >= size else ():
                if begin + last + 1 - n > start:
                    edges[begin + last + 1 - n] += 1
                    edges[begin + last + 1] -= 1
    return np.cumsum(edges[:-1]) > 0


def strip_repeats(docs: DataFrame, size: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Remove every word that lies in a window of ``size`` words which also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further ahead in
    the same one.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed``, and ``kept``, the other words joined by one space.  Words are
    separated by ASCII white space.  Null and empty texts have none.  Of
    repeated rows one counts as the first; a null doc_id comes before all
    others.  Texts may be of any length.  An empty table gives an empty result.
    """
    blocks = _blocks(docs, block)
    buckets = max(BUCKETS, blocks.count())
    repeats = _window_packets(blocks, size, buckets).groupBy("bucket").applyInArrow(
        _repeats, "block long, size long, places binary, sources binary, starts binary")
    wanted = stored(repeats.groupBy("block").applyInArrow(lambda table: _wanted(table, size), "block long, source long, start long, words long"),
                    "wanted-passages")
    lists = wanted.groupBy("source").agg(F.collect_set(F.struct("start", "words")).alias("wanted"))
    passages = blocks.join(lists.withColumnRenamed("source", "block").hint("merge"), "block").select("block", "docs", "wanted").mapInArrow(
        _fetch, "source long, start long, words long, passage string")
    given = wanted.join(passages.hint("merge"), ["source", "start", "words"]).groupBy("block").agg(F.collect_set("passage").alias("passages"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed, passages in _values(batches, "docs", "passages"):
            own = Block(packed)
            kept = np.split(~repeated_words(own, passages or [], size), own.ends[:-1])
            left = [b" ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k]).decode()
                    for words, keep in zip(own.documents, kept, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.ids, pa.int64()), pa.array([len(d) for d in own.documents], pa.int64()),
                 pa.array([len(k) - int(k.sum()) for k in kept], pa.int64()), pa.array(left, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return blocks.join(given.hint("merge"), "block", "left").select("docs", "passages").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of 20 words, with a digest of what is left."""
    return strip_repeats(load(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
