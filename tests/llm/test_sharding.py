"""Shards of equal size and mixture."""

from collections import Counter, defaultdict

from tidymail.llm.sharding import interleave, write_shards
from tests.llm.rows import documents

SCHEMA = "doc_id long, source string, size long, text_crc32 long, slot string, _rank int"


def _deal(spark, rows, shards=8, seed=0):
    return interleave(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), shards, seed).collect()


def test_every_shard_matches_the_mixture(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 7}", i % 50 + 1, i * 31) for i in range(5003)]
    got = _deal(spark, rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(sizes.values()) == len(rows) and {r.doc_id for r in got} == set(range(5003))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    total = Counter(r.source for r in got)
    for (_, source), n in Counter((r.shard, r.source) for r in got).items():
        assert abs(n - total[source] / 8) <= 2


def test_sources_of_one_row_spread_over_all_shards(spark):
    rows = [(i, "large" if i < 6000 else f"own-{i}", 1, i) for i in range(8000)]
    small = Counter(r.shard for r in _deal(spark, rows) if r.source != "large")
    assert len(small) == 8 and all(175 <= n <= 325 for n in small.values())


def test_the_seed_decides_the_order(spark):
    rows = [(i, "a", 1, i) for i in range(200)]
    place = [{r.doc_id: (r.shard, r.slot) for r in _deal(spark, rows, seed=s)} for s in (1, 1, 2)]
    assert place[0] == place[1] != place[2]


def test_odd_rows(spark):
    rows = [(None, None, 1, 0), (None, None, 1, 0), (1, "", 1, 0), (1, "", 1, 0), (2, None, 5, 9)]
    got = _deal(spark, rows)
    assert len(got) == 5 and all(r.slot == 0 for r in got)
    assert _deal(spark, []) == []


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = documents(spark, [(i, f"text {i}") for i in range(20)]).drop("shard")
    rows = docs.selectExpr("doc_id", "source", "1L as size", "0L as text_crc32")
    write_shards(docs, interleave(rows, 4), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(r.shard for r in back.collect()) == {0: 5, 1: 5, 2: 5, 3: 5}
