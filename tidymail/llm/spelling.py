"""Spelling variants of frequent words, by a trie over letter counts.

Words that differ by one inserted, deleted or replaced letter have nearly the
same letters.  The alphabet is dealt into groups, and a word is described by
how many letters of each group it has.  A trie arranges the words by these
counts, one group after the other.  A search walks down it depth first and may
be one letter over in one group and one letter under in one; the words at the
leaves it reaches are then compared letter by letter.

One edit leaves the first three letters of a word as they were, or the last
three.  So there is a trie for each such beginning and each such end, and these
tries are spread over the tasks.  Where one would hold too many words, its first
levels are spread too: a word is stored at its own counts there, and looked up
at every place that one letter more or less can lead to.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.llm.tables import load, stored

#: Groups of letters; those in none of them are the last group.
GROUPS = tuple("enitrsaodluhcgbmpfvk")
#: Words that one trie and one task store, as long as there are levels left to spread them over.
SHARD = 40_000
#: Words are examined from this length and number of occurrences on.
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: Letters that are left alone at one of the ends by an edit, as words have twice as many and one more.
END = 3
#: Levels of a trie that can be spread.
SPREAD = 8
#: Words that a trie keeps together without telling them apart by further counts.
LEAF = 8
#: How many times as frequent as a variant its usual form is.
RATIO = 10
#: One in so many words of a document is taken with a letter missing, as if mistyped.
SLIP = 31

_SEPARATOR = 32
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else _SEPARATOR for b in range(256))
_GROUP = bytes(next((g for g, letters in enumerate(GROUPS) if chr(b) in letters), len(GROUPS)) for b in range(256))
#: Distinct words that a task counts before it passes them on, and characters of a text it looks at at a time.
_HELD, _SEGMENT = 500_000, 1 << 22


def document_words(text: str | None) -> Counter:
    """How often each run of letters up to U+00FF occurs, as Latin-1 bytes with only A-Z in lower case."""
    found, rest = Counter(), b""
    for at in range(0, len(text or ""), _SEGMENT):
        part = rest + text[at:at + _SEGMENT].encode("latin-1", "replace").translate(_LOWER)
        words = part.split()
        # The last word may go on in the next segment.
        rest = words.pop() if words and part[-1] != _SEPARATOR else b""
        found.update(words)
    if rest:
        found[rest] += 1
    return found


def mistyped(word: bytes, start: int) -> bytes:
    """``word``, in one of ``SLIP`` cases without one letter; ``start`` is the checksum of what identifies the document."""
    chosen = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
    if chosen % SLIP:
        return word
    at = chosen % len(word)
    return word[:at] + word[at + 1:]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts, for words that are long and frequent enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()),
                                               pa.array(held.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in document_words(text.as_py()).items():
                    if len(word) >= LEAST_LENGTH and len(word := mistyped(word, start)) >= LEAST_LENGTH:
                        held[word] += n
                if len(held) >= _HELD:
                    yield counted()
                    held.clear()
        yield counted()

    found = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def letter_counts(word: bytes) -> tuple[int, ...]:
    """How many letters of each group a word has."""
    groups = word.translate(_GROUP)
    return tuple(map(groups.count, range(len(GROUPS) + 1)))


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether exactly one inserted, deleted or replaced letter tells two words apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    half = len(a) // 2
    if a[:half] != b[:half] and a[len(a) - half:] != b[len(b) - half:]:
        return False  # one edit leaves one of the halves as it was
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class CountTrie:
    """Words arranged by their letter counts, one level for each group of letters."""

    def __init__(self, words: list[bytes]):
        self.root = self._arranged([(letter_counts(w), w) for w in words], 0)

    def _arranged(self, words: list[tuple[tuple[int, ...], bytes]], level: int) -> dict | list:
        if len(words) <= LEAF or level > len(GROUPS):
            return [w for _, w in words]
        parts: dict[int, list] = {}
        for counts, word in words:
            parts.setdefault(counts[level], []).append((counts, word))
        return {count: self._arranged(part, level + 1) for count, part in parts.items()}

    def reachable(self, counts: tuple[int, ...]) -> list[bytes]:
        """All words with the same counts, but for one letter too many and one too few at most, and perhaps some more."""
        found, waiting = [], [(self.root, 0, 1, 1)]
        while waiting:
            node, level, over, under = waiting.pop()
            if isinstance(node, list):
                found += node
                continue
            count = counts[level]
            if count in node:
                waiting.append((node[count], level + 1, over, under))
            if over and count + 1 in node:
                waiting.append((node[count + 1], level + 1, 0, under))
            if under and count - 1 in node:
                waiting.append((node[count - 1], level + 1, over, 0))
        return found


def _search(table: pa.Table) -> pa.Table:
    """Near words of all words that come to some tries, among those stored there."""
    places: dict[str, list[tuple[bytes, int, bool]]] = {}
    for place, word, n, visits in zip(*(table.column(c).to_pylist() for c in ("place", "word", "n", "visits")), strict=True):
        places.setdefault(place, []).append((word.encode("latin-1"), n, visits))
    rows = []
    for place, words in places.items():
        times = {w: n for w, n, visits in words if not visits}
        trie = CountTrie(list(times))
        for word, _, _ in words:
            near = [w for w in trie.reachable(letter_counts(word)) if one_edit_apart(word, w)]
            if place.startswith("-"):  # those with the same beginning too were found there
                near = [w for w in near if w[:END] != word[:END]]
            if near:
                best = min(near, key=lambda w: (-times[w], w))
                rows.append((word.decode("latin-1"), len(near), best.decode("latin-1"), times[best]))
    columns = zip(*rows, strict=True) if rows else ([], [], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)],
                    names=["word", "n_near", "form", "form_n"])


def _spread(words: DataFrame, shard: int) -> tuple[DataFrame, int]:
    """``words`` with their two ends and first letter counts, and how many levels of the tries are spread."""
    counts = [F.length("word") - F.length(F.replace("word", F.lit(letter), F.lit(""))) for letter in GROUPS[:SPREAD]]
    ends = F.array(F.concat(F.substring("word", 1, END), F.lit("-")), F.concat(F.lit("-"), F.substring("word", -END, END)))
    placed = stored(words.select("word", "n", F.explode(ends).alias("end"), F.array(*counts).alias("counts")), "letter-counts")
    for levels in range(SPREAD + 1):
        fullest = placed.groupBy("end", F.slice("counts", 1, levels)).count().agg(F.max("count")).first()[0] or 0
        if fullest <= shard:
            break
    return placed, levels


def near_words(words: DataFrame, shard: int = SHARD) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word (``form``, ``form_n``) of all words that have one."""
    placed, levels = _spread(words, shard)
    moves = [[0] * levels]
    for i in range(levels):
        moves += [[step * (k == i) for k in range(levels)] for step in (1, -1)]
        moves += [[(k == i) - (k == j) for k in range(levels)] for j in range(levels) if j != i]
    steps = F.array(*[F.array(*map(F.lit, move)).cast("array<int>") for move in moves])
    placed = placed.select("word", "n", "end", F.slice("counts", 1, levels).alias("own"), F.explode(steps).alias("step")).select(
        "word", "n", "end", F.zip_with("own", "step", lambda a, b: a + b).alias("at"), F.exists("step", lambda s: s != 0).alias("visits"))
    placed = placed.where(~F.exists("at", lambda c: c < 0)).select("word", "n", "visits", F.concat("end", F.array_join("at", ",")).alias("place"))
    tasks = 2 * words.count() // shard + 1
    found = placed.withColumn("task", F.pmod(F.xxhash64("place"), F.lit(tasks))).groupBy("task").applyInArrow(
        _search, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def group_variants(docs: DataFrame, shard: int = SHARD) -> DataFrame:
    """The usual form of every word of the whole texts, and what the usual forms lead to.

    Returns one row per examined word: ``word``, ``form`` (its most frequent
    near word, if that is ``RATIO`` times as frequent; else null), ``root`` (the
    last form that following ``form`` leads to, or the word itself), ``n``,
    ``n_near`` and ``form_n``.  Of equally frequent near words the first in
    code-point order counts.  Null and empty texts have no words; a text may be
    of any length.  Repeated rows count each time.  An empty table gives an
    empty result.
    """
    words = stored(count_words(docs), "word-counts")
    joined = words.join(near_words(words, shard), "word", "left")
    usual = F.col("form_n") >= RATIO * F.col("n")
    rows = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"),
                                F.when(usual, F.col("form_n")).alias("form_n")), "usual-forms")
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is RATIO times as frequent as the one before, so no 64-bit count
    # allows for more than 18 steps; every round doubles the steps taken.
    for _ in range(5):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with their usual spelling."""
    return group_variants(load(spark, tables_dir, "documents"))
