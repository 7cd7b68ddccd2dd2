"""Texts that share nearly all of their word shingles.

The join is exact and has three steps.

1.  Documents that may be similar are brought together.  All shingles are put
    in one order, the rarest first.  Two similar sets differ in few shingles, so
    a shingle that both have is among the first few of each.  Texts with such a
    shingle in common are linked, and the components of these links are groups
    that no similar pair crosses.  Passages that many documents share come last
    in the order and bring nobody together.
2.  Within a group a T-occurrence search finds the similar texts.  An inverted
    index lists the texts of every shingle.  For a text, its short lists are
    merged with a heap; texts found often enough there are looked up in the
    long lists by binary search, which stops as soon as the required overlap is
    reached or out of reach (the DivideSkip method).
3.  Similar texts are joined to components.

Texts with equal sets are one node throughout.  A group too large for one task
is dealt into blocks.  Blocks are searched on their own, then the texts that
served as centres of their blocks among each other, and finally every text that
is not yet in the group's main component against all blocks.  Only pairs that
are already in one component are left out, so no component is missed.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymail.llm.tables import keep_one, load, stored, text_hash
from tidymail.operators.linking import star_components

#: Shingles, counted for each text, that one task searches together.
BLOCK = 1_000_000
#: Shingles that one task counts together.
BUCKET = 250_000
#: A shingle is common if this share of the texts has it, and this many at least.
COMMON_SHARE, COMMON_TEXTS = 0.001, 8
#: How much cheaper merging an entry is than looking one up.
MERGE_COST = 0.01

_WORDS_KEPT = 300_000
_TURN = 1_000_000
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ x >> np.uint64(32)) * _PRIME
    x = (x ^ x >> np.uint64(29)) * _OTHER
    return x ^ x >> np.uint64(32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str | None, size: int, hashes: dict) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text.

    Words are separated by ASCII white space, with A-Z in lower case.  Fewer
    words than ``size`` are one shingle; no words, none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(each))
    out = (each[:len(each) - width + 1] + np.uint64(width)) * _PRIME
    for k in range(1, width):
        out += each[k:k + len(out)]
        out *= _PRIME
        out ^= out >> np.uint64(32)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


def _distinct_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nodes, set sizes and all shingles of a task's distinct sets, in turns of about a million shingles."""
    hashes, seen, nodes, sets, held = _WordHashes(), set(), [], [], 0
    for batch in batches:
        for text in batch.column("text"):
            own = shingles(text.as_py(), size, hashes)
            node = _node(own)
            if node is None or node in seen:
                continue
            seen.add(node)
            nodes.append(node)
            sets.append(own)
            held += len(own)
            if held >= _TURN:
                yield np.array(nodes), np.array([len(s) for s in sets]), np.concatenate(sets)
                nodes, sets, held = [], [], 0
    if nodes:
        yield np.array(nodes), np.array([len(s) for s in sets]), np.concatenate(sets)


def _among(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Which shingles are in the sorted array ``common``."""
    if not len(common):
        return np.zeros(len(own), bool)
    return common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own


def _common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted shingles that a notable share of all texts has.

    Each task names those that are common among its own texts, and their counts
    are added up.  There are at most ``1 / COMMON_SHARE`` times as many as a text
    has on average, however many texts there are, so every task can hold them.
    They only affect the order of shingles, never which texts are similar.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, _, all_shingles in _distinct_sets(batches, size):
            found, texts = np.unique(all_shingles, return_counts=True)
            often = texts >= max(COMMON_TEXTS, COMMON_SHARE * len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(texts[often])], names=["shingle", "texts"])

    least = max(COMMON_TEXTS, COMMON_SHARE * docs.count())
    counts = docs.select("text").mapInArrow(run, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    found = counts.where(F.col("texts") >= least).select("shingle").toArrow().column("shingle")
    return np.sort(found.to_numpy().view(np.uint64))


def leading(count: int, percent: int) -> int:
    """How many of the first shingles of a set hold one of any similar set.

    A similar set lacks at most (100 - percent) % of the shingles.
    """
    return count * (100 - percent) // 100 + 1


def _sketch(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """What is needed of every document beside its shingles.

    ``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (hash of the set, null
    if empty), ``spare`` (rare shingles beyond the leading ones) and ``filling``
    (common shingles among the leading ones, where there are too few rare ones).
    """
    def profile(own: np.ndarray) -> tuple[int, int | None, int, np.ndarray]:
        often = own[_among(own, common)]
        spare = len(own) - len(often) - leading(len(own), percent)
        return len(own), _node(own), spare, often[:max(0, -spare)].view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = [profile(shingles(t, size, hashes)) for t in part.column("text").to_pylist()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *columns],
                                                 names=["doc_id", "text_hash", "n_shingles", "node", "spare", "filling"])

    texts = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {id_type}, text_hash long, n_shingles long, node long, spare long, filling array<long>")


def _node(own: np.ndarray) -> int | None:
    return int(_mixed(_mixed(own * _OTHER).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0]) if len(own) else None


def _packed(found: np.ndarray) -> np.ndarray:
    """The upper 48 bits of every hash, as rows of six bytes."""
    return found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]


def _unpacked(packed: bytes) -> np.ndarray:
    """Hashes from their upper 48 bits; the lower bits are 0."""
    found = np.zeros((len(packed) // 6, 8), np.uint8)
    found[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return found.view("<i8").ravel()


def _shared_shingles(docs: DataFrame, size: int, common: np.ndarray, buckets: int) -> DataFrame:
    """``node``, ``shingle`` and ``texts`` (how many nodes have it) of rare shingles that two nodes or more have.

    Each task packs its shingles into one row for each bucket of the hash range,
    so that little beside the hashes is shuffled.  Only the upper 48 bits of a
    shingle travel.  Two shingles that agree in these and in their bucket count
    as one, which can only bring more texts together to be compared.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, sizes, found in _distinct_sets(batches, size):
            rare = ~_among(found, common)
            node, found = np.repeat(nodes, sizes)[rare], found[rare]
            bucket = (_mixed(found) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            present, first = np.unique(bucket[order], return_index=True)
            bounds = pa.array(np.append(first, len(found)), pa.int32())
            packed = _packed(found[order])
            yield pa.RecordBatch.from_arrays(
                [pa.array(present), pa.ListArray.from_arrays(bounds, pa.array(node[order])),
                 pa.array([packed[a:b].tobytes() for a, b in pairwise(bounds.to_pylist())], pa.binary())],
                names=["bucket", "nodes", "shingles"])

    def count(table: pa.Table) -> pa.Table:
        node = table.column("nodes").combine_chunks().flatten().to_numpy()
        found = _unpacked(b"".join(table.column("shingles").to_pylist()))
        order = np.lexsort((node, found))
        node, found = node[order], found[order]
        new = np.append(True, found[1:] != found[:-1])
        distinct = new | np.append(True, node[1:] != node[:-1])  # copies of a text may come from several tasks
        node, found, new = node[distinct], found[distinct], new[distinct]
        texts = np.diff(np.append(np.flatnonzero(new), len(found)))
        texts = np.repeat(texts, texts)
        return pa.table({"node": node[texts > 1], "shingle": found[texts > 1], "texts": texts[texts > 1]})

    dealt = docs.select("text").mapInArrow(deal, "bucket long, nodes array<long>, shingles binary")
    return dealt.groupBy("bucket").applyInArrow(count, "node long, shingle long, texts long")


def _candidate_links(docs: DataFrame, sketch: DataFrame, size: int, common: np.ndarray) -> DataFrame:
    """Links between nodes that have a leading shingle in common, each to the smallest node with that shingle."""
    nodes = sketch.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("spare").alias("spare"), F.first("filling").alias("filling"))
    nodes = stored(nodes, "shingle-sets")
    total = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    shared = _shared_shingles(docs, size, common, total // BUCKET + 1)
    # Shingles that no other text has come first in the order, so places are counted from its end.
    from_end = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle")))
    rare = shared.withColumn("from_end", from_end).join(nodes.select("node", "spare"), "node").where("from_end > spare")
    keys = stored(rare.select("node", "shingle").unionByName(nodes.select("node", F.explode("filling").alias("shingle"))), "leading-shingles")
    least = stored(keys.groupBy("shingle").agg(F.min("node").alias("least")), "first-texts")
    return keys.join(least, "shingle").where("node != least").select(F.col("node").alias("a"), F.col("least").alias("b")).distinct()


class Index:
    """Inverted lists of the texts of a block: for each shingle, the places of the texts that have it, in order."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = [len(s) for s in sets], percent
        shingle = np.concatenate(sets)
        order = np.argsort(shingle, kind="stable")
        self.shingles, first = np.unique(shingle[order], return_index=True)
        self.bounds = np.append(first, len(shingle))
        self.places = memoryview(np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order])

    def similar(self, own: np.ndarray) -> list[int]:
        """Places of all texts similar to the set ``own``."""
        size, percent = len(own), self.percent
        least = -(-percent * size // 100)  # any similar set shares so many
        at = np.minimum(np.searchsorted(self.shingles, own), len(self.shingles) - 1)
        at = at[self.shingles[at] == own]
        if len(at) < least:
            return []
        at = at[np.argsort(self.bounds[at + 1] - self.bounds[at], kind="stable")]
        lists = list(zip(self.bounds[at].tolist(), self.bounds[at + 1].tolist(), strict=True))
        longest = lists[-1][1] - lists[-1][0]
        aside = min(least - 1, int(least / (MERGE_COST * math.log2(longest + 1) + 1)))
        short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
        out, place, count = [], -1, 0
        for found in [*heapq.merge(*(self.places[a:b].tolist() for a, b in short)), -1]:
            if found == place:
                count += 1
                continue
            if place >= 0 and count >= least - aside:
                # 100 shared >= percent (size + other - shared)
                needed = -(-percent * (size + self.sizes[place]) // (100 + percent))
                if self._reaches(place, needed - count, long):
                    out.append(place)
            place, count = found, 1
        return out

    def _reaches(self, place: int, needed: int, lists: list[tuple[int, int]]) -> bool:
        """Whether the text at ``place`` is in ``needed`` of the lists."""
        for left in range(len(lists), 0, -1):
            if needed <= 0 or needed > left:
                break
            start, end = lists[left - 1]
            at = bisect_left(self.places, place, start, end)
            needed -= at < end and self.places[at] == place
        return needed <= 0


def search_block(nodes: list[int], sets: list[np.ndarray], visits: list[bool], percent: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Links between similar texts of a block, and the texts that were looked up.

    Visiting texts are looked up among the others.  Without visitors, texts
    are looked up until all others are in one component: a missing link could
    then only join what is joined already.
    """
    members = [i for i, v in enumerate(visits) if not v]
    links, asked = [], []
    if not members:
        return links, asked
    index = Index([sets[i] for i in members], percent)
    if len(members) < len(nodes):
        for i, visiting in enumerate(visits):
            if visiting:
                links += [(nodes[i], nodes[members[k]]) for k in index.similar(sets[i])]
        return links, asked
    parent = list(range(len(nodes)))
    weight = [1] * len(nodes)
    largest = 0

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    waiting = list(range(len(nodes)))
    while waiting:
        skipped = []
        for i in waiting:
            if weight[root(largest)] > 1 and root(i) == root(largest):
                skipped.append(i)
                continue
            asked.append(nodes[i])
            for k in index.similar(sets[i]):
                if (a := root(i)) != (b := root(k)):
                    links.append((nodes[i], nodes[k]))
                    parent[b] = a
                    weight[a] += weight[b]
            if weight[root(i)] > weight[root(largest)]:
                largest = i
        # Another component may have become the largest since a text was skipped.
        waiting = [i for i in skipped if root(i) != root(largest)]
    return links, asked


def _search(blocks: DataFrame, percent: int) -> DataFrame:
    """Search every block (``part``, ``block``); returns links ``a``, ``b``, and looked-up texts as links with themselves."""
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        lists = table.column("shingles").combine_chunks()
        sets = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        links, asked = search_block(nodes, sets, table.column("visits").to_pylist(), percent)
        part = table.column("part")[0].as_py()
        pairs = [*links, *((n, n) for n in asked)]
        return pa.table({"part": pa.array([part] * len(pairs), pa.int64()), "a": pa.array([p[0] for p in pairs], pa.int64()),
                         "b": pa.array([p[1] for p in pairs], pa.int64())})

    return blocks.select("part", "block", "node", "shingles", "visits").groupBy("part", "block").applyInArrow(
        run, "part long, a long, b long")


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``part``, ``block``, ``node`` and ``shingles`` of the wanted documents, once for each node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = _WordHashes(), set()
        for batch in batches:
            fresh = [node not in seen and not seen.add(node) for node in batch.column("node").to_pylist()]
            batch = batch.filter(pa.array(fresh, pa.bool_()))
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [shingles(t, size, hashes).view(np.int64) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(sets, pa.list_(pa.int64()))],
                                                 names=["part", "block", "node", "shingles"])

    # The wanted rows grow with the documents, so they are never broadcast.
    texts = docs.select("doc_id", "text", text_hash(F.col("text")).alias("text_hash")).alias("d").join(
        wanted.alias("w").hint("merge"), F.expr("d.doc_id <=> w.doc_id and d.text_hash = w.text_hash"))
    return texts.select("text", "part", "block", "node").mapInArrow(run, "part long, block int, node long, shingles array<long>")


def _dealt(texts: DataFrame, block: int) -> DataFrame:
    """Deal every group's texts into ``blocks`` blocks that one task can hold."""
    sizes = texts.groupBy("part").agg(F.ceil(F.sum("weight") / block).cast("int").alias("blocks"))
    return texts.drop("blocks", "block").join(sizes, "part").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def _similar_links(docs: DataFrame, sketch: DataFrame, size: int, percent: int, block: int, common: np.ndarray) -> DataFrame:
    """Links ``a``, ``b`` that join all nodes with similar sets, directly or through others."""
    groups = stored(star_components(_candidate_links(docs, sketch, size, common)), "candidate-groups")
    one = sketch.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"), F.max("n_shingles").alias("weight"))
    wanted = groups.join(one, "node").select(F.col("component").alias("part"), "node", "weight", "one.doc_id", "one.text_hash")
    wanted = stored(_dealt(wanted, block), "candidates")
    sets = stored(_sets(docs, wanted, size), "candidate-shingles")
    found = stored(_search(sets.withColumn("visits", F.lit(False)), percent), "similar-texts")
    large = wanted.where("blocks > 1").select("part", "node", "weight", "blocks", "block")
    if large.isEmpty():
        return found.select("a", "b")

    def search(placed: DataFrame) -> DataFrame:
        return _search(placed.select("part", "block", "node", "visits").join(sets.select("node", "shingles"), "node"), percent)

    centres = large.join(found.where("a = b").select(F.col("a").alias("node")), "node")
    joined = stored(found.unionByName(search(_dealt(centres, block).withColumn("visits", F.lit(False)))), "similar-texts")
    label = stored(star_components(joined.select("a", "b")), "similar-components")
    labelled = stored(large.join(label, "node", "left").withColumn("component", F.coalesce("component", "node")), "labelled-candidates")
    main = labelled.groupBy("part", "component").count().groupBy("part").agg(F.max_by("component", "count").alias("component"))
    rest = labelled.join(main, ["part", "component"], "left_anti")
    # Visitors too come in turns that one task can hold.
    turns = rest.groupBy("part").agg(F.ceil(F.sum("weight") / block).cast("int").alias("turns"))
    turn = F.pmod(F.xxhash64(F.lit("turn"), "node"), F.col("turns")).cast("int")
    members = large.join(turns, "part").withColumns({"visits": F.lit(False), "turn": F.explode(F.expr("sequence(0, turns - 1)"))})
    visitors = rest.drop("component").join(turns, "part").withColumns({"visits": F.lit(True), "turn": turn}).withColumn(
        "block", F.explode(F.expr("sequence(0, blocks - 1)")))
    visited = members.unionByName(visitors).withColumn("block", F.expr("turn * blocks + block"))
    return joined.unionByName(search(visited)).select("a", "b")


def link_similar(docs: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Group texts whose shingle sets overlap by ``percent`` of their union or more, directly or through others.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``
    and ``component_id``, the smallest doc_id of the group.  Texts without
    words, and null, are linked with nothing.  Repeated rows are in one group.
    A null doc_id ranks above all others.
    """
    common = _common_shingles(docs, size)
    sketch = stored(_sketch(docs, size, percent, common), "shingle-sketches")
    filled = sketch.where("node is not null")
    links = stored(_similar_links(docs, filled, size, percent, block, common), "similar-links")
    label = stored(star_components(links), "near-duplicate-nodes")
    rows = sketch.select("doc_id", "text_hash", "n_shingles", "node").join(label, "node", "left").withColumn(
        "group", F.coalesce("component", "node"))
    rows = stored(rows.select("doc_id", "text_hash", "n_shingles", "group"), "near-duplicate-rows")
    least = stored(rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id")), "near-duplicate-groups")
    return rows.join(least, "group", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 90 % of their three-word shingles, as groups."""
    return link_similar(load(spark, tables_dir, "documents"), size=3, percent=90).drop("text_hash")


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first document (by doc_id) of each group of similar ones, all columns as they were."""
    linked = link_similar(docs, size, percent)
    return keep_one(docs, linked.select("doc_id", "text_hash", F.col("component_id").alias("keep_id")))
