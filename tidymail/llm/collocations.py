"""Phrases whose words occur together more often than by chance.

Every word of a text starts a suffix: the words from there on, up to the end of
the clause and at most as many as a phrase may have.  Equal beginnings of
suffixes are occurrences of the same phrase, so sorting the suffixes counts all
phrases at once.  A multikey quicksort does this word by word: it splits the
suffixes three ways around a word; those with an equal word are a phrase, their
number is its count, and they are sorted on by the next word.  Parts with too
few suffixes to hold a frequent phrase are abandoned.

Suffixes are dealt to tasks by their leading words, so that all occurrences of a
phrase meet.  Leading words that start a notable share of all suffixes would
fill one task; such suffixes are dealt by one more word, and the counts of the
few phrases this divides are added up afterwards.  Before anything is shuffled,
each task combines its equal suffixes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymail.llm.tables import load, stored

#: Words of the longest phrase.
LONGEST = 5
#: Occurrences that a phrase needs.
LEAST = 100
#: Phrases returned for each language.
TOP = 2000
#: Suffixes that one task sorts together.
BUCKET = 2_000_000
#: Leading words are divided if so many suffixes, and this share of all, start with them.
HEAVY, HEAVY_SHARE = 100_000, 0.0001

#: Words that a task looks at at a time.  Their numbers take 21 bits, so that three fit into a 64-bit key.
_TURN = 1 << 20
_BITS = np.uint64(21)
_SEGMENT = 1 << 20
#: Stands for the end of a clause; no UTF-8 text contains this byte.
_END = b"\xff"
_CHARACTERS = bytes(0xFF if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BETWEEN_WORDS = re.compile(rb"[ \t\xff]")
_PRIME, _OTHER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _PRIME
    x = (x ^ x >> np.uint64(29)) * _OTHER
    return x ^ x >> np.uint64(32)


class _Numbers(dict):
    """Numbers of words in order of appearance; the end of a clause is 0."""

    def __init__(self):
        super().__init__({_END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _segments(text: str) -> Iterator[bytes]:
    """The text in pieces of bounded size, cut between words, with clause ends as words of their own."""
    data = text.encode().translate(_CHARACTERS)
    start = 0
    while start < len(data):
        cut = _BETWEEN_WORDS.search(data, start + _SEGMENT)
        end = cut.start() if cut else len(data)
        yield data[start:end].replace(_END, b" \xff ")
        start = end


class _Turn:
    """Distinct suffixes of some texts of one language, sorted, with their number of occurrences."""

    def __init__(self, lang: str, numbers: _Numbers, parts: list[np.ndarray], left: int = 0):
        """The last ``left`` words only follow others; they start no suffix."""
        self.lang, self.words = lang, list(numbers)
        following = np.concatenate([*parts, np.zeros(LONGEST, np.uint64)])
        size = len(following) - LONGEST - left
        columns = [following[:size]]
        for k in range(1, LONGEST):
            columns.append(np.where(columns[-1] == 0, columns[-1], following[k:size + k]))
        columns = [c[columns[0] != 0] for c in columns]
        key = columns[0] << _BITS + _BITS | columns[1] << _BITS | columns[2]
        rest = columns[3] << _BITS | columns[4]
        order = np.lexsort((rest, key))
        key, rest = key[order], rest[order]
        new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (rest[1:] != rest[:-1]))[:len(key)])
        self.columns = np.stack([c[order[new]] for c in columns])
        self.times = np.diff(np.append(new, len(key)))

    def prefixes(self) -> Iterator[np.ndarray]:
        """Hashes of the language with the first word, the first two words, and so on."""
        known = np.array([xxhash.xxh64_intdigest(w) for w in self.words], np.uint64)
        value = np.full(self.columns.shape[1], xxhash.xxh64_intdigest(self.lang.encode()), np.uint64)
        for column in self.columns:
            value = _mixed(value + known[column])
            yield value


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[_Turn]:
    held: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            for segment in _segments(text.as_py() or ""):
                words = segment.split()
                if size + len(words) > _TURN and size:
                    # The last words of this text so far are followed by words of the next turn.
                    last = []
                    if lang in held:
                        known, parts = list(held[lang][0]), held[lang][1]
                        last = [known[i] for i in np.concatenate(parts)[1 - LONGEST:].astype(int)]
                    yield from (_Turn(k, *turn, left=len(last) if k == lang else 0) for k, turn in held.items())
                    held, size, words = {}, 0, last + words
                numbers, parts = held.setdefault(lang, (_Numbers(), []))
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words)))
                size += len(words)
            if lang in held:
                held[lang][1].append(np.zeros(1, np.uint64))
    yield from (_Turn(k, *turn) for k, turn in held.items())


def _leading_words(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Sorted hashes of leading words that start very many suffixes, and the number of all suffixes.

    Each task names those that are common in its own texts; their counts are
    added up.  At most ``LONGEST / HEAVY_SHARE`` can start such a share of all
    suffixes, however much text there is, so every task can hold them.  They
    only decide where suffixes are sorted, never what is counted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn in _turns(batches):
            if not len(turn.times):
                continue
            size = int(turn.times.sum())
            found, times = [np.zeros(1, np.uint64)], [np.array([size])]
            for prefix, column in zip(turn.prefixes(), turn.columns[:-1], strict=False):
                first = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1]))
                often = np.add.reduceat(turn.times, first)
                common = (often >= max(LEAST, HEAVY_SHARE * size)) & (column[first] != 0)
                found.append(prefix[first][common])
                times.append(often[common])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(times))], names=["prefix", "n"])

    counts = stored(texts.mapInArrow(run, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n")), "leading-words")
    total = counts.where("prefix = 0").agg(F.sum("n")).first()[0] or 0
    heavy = counts.where((F.col("prefix") != 0) & (F.col("n") >= max(HEAVY, HEAVY_SHARE * total))).select("prefix").toArrow()
    return np.sort(heavy.column("prefix").to_numpy().view(np.uint64)), total


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers as compressed bytes, equal places of all numbers together."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").reshape(-1, 1).view(np.uint8).T), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd", asbytes=True), np.uint8).reshape(4, size)
    return np.ascontiguousarray(places.T).view("<u4").ravel()


def _dealt(texts: DataFrame, heavy: np.ndarray, buckets: int) -> DataFrame:
    """Suffixes packed into one row for each turn and bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn in _turns(batches):
            key = np.zeros(len(turn.times), np.uint64)
            leading = np.zeros(len(turn.times), np.uint8)  # words that decided the bucket
            for k, prefix in enumerate(turn.prefixes(), 1):
                waiting = leading == 0
                if k < LONGEST and len(heavy):
                    waiting &= heavy[np.minimum(np.searchsorted(heavy, prefix), len(heavy) - 1)] != prefix
                key[waiting], leading[waiting] = prefix[waiting], k
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            present, first = np.unique(bucket[order], return_index=True)
            for number, (a, b) in zip(present.tolist(), pairwise([*first.tolist(), len(order)]), strict=True):
                own = order[a:b]
                used, columns = np.unique(turn.columns[:, own], return_inverse=True)
                columns = columns + (used[0] != 0)  # 0 stays the end of a clause
                words = b" ".join(turn.words[i] for i in used.tolist() if i)
                row = (number, turn.lang, b - a, words, _packed(columns.ravel()), _packed(turn.times[own]), _packed(leading[own]))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

    schema = pa.schema([("bucket", pa.int64()), ("lang", pa.string()), ("size", pa.int64()), ("words", pa.binary()),
                        ("columns", pa.binary()), ("times", pa.binary()), ("leading", pa.binary())])
    return texts.mapInArrow(run, "bucket long, lang string, size long, words binary, columns binary, times binary, leading binary")


def frequent_prefixes(columns: list[np.ndarray], times: np.ndarray, leading: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Sort suffixes by multikey quicksort and count the phrases they begin with.

    ``columns`` has the language and then the words of all suffixes as numbers,
    0 after the last word.  Returns (a suffix, words of the phrase, count) for
    every phrase with ``least`` occurrences, and for those divided over buckets,
    which have fewer words than ``leading``.
    """
    found, waiting = [], [(np.arange(len(times)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        words = columns[depth][rows]
        middle = words[len(words) // 2]
        for part in (rows[words < middle], rows[words > middle]):
            if len(part) and (times[part].sum() >= least or leading[part].max() > depth):
                waiting.append((part, depth))
        if middle == 0 and depth:
            continue
        equal = rows[words == middle]
        count = int(times[equal].sum())
        if count >= least or leading[equal].max() > depth:
            found.append((int(equal[0]), depth, count))
            if depth + 1 < len(columns):
                waiting.append((equal, depth + 1))
    return found


def _sort_bucket(table: pa.Table, least: int) -> pa.Table:
    numbers, langs, parts = _Numbers(), {}, []
    for row in table.to_pylist():
        known = np.array([0, *map(numbers.__getitem__, row["words"].split(b" "))], np.int32)
        columns = known[_unpacked(row["columns"], row["size"] * LONGEST)].reshape(LONGEST, -1)
        lang = np.full((1, row["size"]), langs.setdefault(row["lang"], len(langs)), np.int32)
        parts.append((np.concatenate([lang, columns]), _unpacked(row["times"], row["size"]), _unpacked(row["leading"], row["size"])))
    columns, times, leading = (np.concatenate(p, axis=-1) for p in zip(*parts, strict=True))
    found = frequent_prefixes(list(columns), times.astype(np.int64), leading.astype(np.uint8), least)
    words, names = list(numbers), list(langs)
    return pa.table({"lang": pa.array([names[columns[0, i]] for i, _, _ in found], pa.string()),
                     "phrase": pa.array([b" ".join(words[w] for w in columns[1:k + 1, i]).decode() for i, k, _ in found], pa.string()),
                     "size": pa.array([k for _, k, _ in found], pa.int32()), "f": pa.array([n for _, _, n in found], pa.int64())})


def count_phrases(docs: DataFrame, least: int = LEAST, bucket: int = BUCKET) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (its words) and ``f`` (its occurrences) of all phrases with ``least`` occurrences.

    The empty phrase stands for the language: ``f`` is its number of words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    heavy, total = _leading_words(texts)
    found = _dealt(texts, heavy, total // bucket + 1).groupBy("bucket").applyInArrow(
        lambda table: _sort_bucket(table, least), "lang string, phrase string, size int, f long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0))


def mine(docs: DataFrame, least: int = LEAST, top: int = TOP, bucket: int = BUCKET) -> DataFrame:
    """The phrases of each language that stand out most from what their parts would do by chance.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its two parts at the cut with the lowest score), ``n`` (words
    of the language) and ``score``, ``1000 a n / (l r)`` rounded down.  A phrase
    that occurs only inside a longer one is left out.  A null language is
    ``und``; null and empty texts have no words; texts may be of any length.
    Repeated rows count each time.  Ties go to the more frequent phrase, then
    the first by bytes.  An empty table gives an empty result.
    """
    counts = stored(count_phrases(docs, least, bucket), "phrase-counts")
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))

    def part(first: str, size: str) -> str:
        return f"array_join(slice(words, {first}, {size}), ' ')"

    cuts = phrases.select("lang", "phrase", "size", "a", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(part("1", "k")).alias("first"), F.expr(part("k + 1", "size - k")).alias("rest"))
    known = counts.where("size >= 1")
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
            .join(F.broadcast(counts.where("size = 0").select("lang", F.col("f").alias("n"))), "lang"))  # one row for each language
    # Whole decimals of up to 38 digits hold these products exactly.
    score = F.expr("(cast(a * 1000 as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(1, size - 1), i -> transform(sequence(2, least(size - 1, size - i + 1)),"
                   f" j -> {part('i', 'j')})))")
    inside = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = lowest.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # Each part of a language keeps its own best first, so that no task sorts a whole language.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading phrases of each language of the documents."""
    return mine(load(spark, tables_dir, "documents"))
