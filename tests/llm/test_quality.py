"""The language model against a direct computation, and rejection of noise."""

import math
import random
from collections import Counter

import pytest

from tests.llm.rows import documents
from tidymail.llm import quality as q

TEXTS = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog and the mat", "", None, "the the the"]


def _model(texts):
    """Interpolated modified Kneser-Ney probabilities, written directly from the definition."""
    padded = ["\x02" * 3 + (t or "") + "\x03" for t in texts]
    counts = {4: Counter(t[i:i + 4] for t in padded for i in range(len(t) - 3))}
    for n in (3, 2, 1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    off = {}
    for n, own in counts.items():
        of = Counter(own.values())
        if of[1] and of[2] and of[3]:
            y = of[1] / (of[1] + 2 * of[2])
            found = [1 - 2 * y * of[2] / of[1], 2 - 3 * y * of[3] / of[2], 3 - 4 * y * of[4] / of[3]]
            off[n] = [min(max(d, 0.01), k + 0.99) for k, d in enumerate(found)]
        else:
            off[n] = [0.5, 0.75, 0.9]

    def p(gram):
        n = len(gram)
        if n == 0:
            return 1 / 0x10000
        after = {g: c for g, c in counts[n].items() if g[:-1] == gram[:-1]}
        if not after:
            return p(gram[1:])
        total = sum(after.values())
        rest = sum(off[n][min(c, 3) - 1] for c in after.values()) / total
        c = after.get(gram, 0)
        return max(c - (off[n][min(c, 3) - 1] if c else 0), 0) / total + rest * p(gram[1:])

    def perplexity(text):
        t = "\x02" * 3 + (text or "") + "\x03"
        return math.exp(-sum(math.log(p(t[i:i + 4])) for i in range(len(t) - 3)) / (len(t) - 3))

    return perplexity


def _trained(spark):
    docs = documents(spark, list(enumerate(TEXTS)))
    return q.train(q.packed(docs), docs)


@pytest.mark.parametrize("block_size", [q.BLOCK_SIZE, 100])
def test_perplexities_match_the_definition(spark, monkeypatch, block_size):
    monkeypatch.setattr(q, "BLOCK_SIZE", block_size)
    model = _trained(spark)
    asked = [*TEXTS, "the cat sat on the dog", "zzz é漢🎉", "the cat sat on the mat"]
    docs = documents(spark, [(i % 7, t, None if i == 2 else "en") for i, t in enumerate(asked)] + [(1, TEXTS[1])])
    got = sorted((r.doc_id, r.perplexity) for r in q.perplexity(q.packed(docs), model).collect())
    expected = _model(TEXTS)
    want = sorted([*((i % 7, expected(t)) for i, t in enumerate(asked)), (1, expected(TEXTS[1]))])
    assert [i for i, _ in got] == [i for i, _ in want]
    assert [p for _, p in got] == pytest.approx([p for _, p in want], rel=1e-3)


def test_noise_goes_and_clean_text_stays(spark):
    rnd = random.Random(3)
    words = ["river", "stone", "and", "the", "of", "morning", "light", "water", "over", "slow"]
    rows = [(i, " ".join(rnd.choice(words) for _ in range(rnd.randrange(5, 200))), "en") for i in range(300)]
    noise = [(1000 + i, "".join(rnd.choice("$%&*#@!QXZ") for _ in range(200)), "en") for i in range(10)]
    odd = [(2000, None, "en"), (2001, "", None), (2002, "the slow river", None), (None, "the water of light", "xx")]
    docs = documents(spark, rows + noise + odd)
    left = q.drop_poor(docs, spark.range(200).withColumnRenamed("id", "doc_id"))
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted([*(str(r[0]) for r in rows), "2002", "None"])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long")
    assert q.judge(documents(spark, []), none).count() == 0
    assert [r.kept for r in q.judge(documents(spark, [(1, "text")]), none).collect()] == [True]


def test_no_part_of_the_model_passes_through_the_driver(spark, monkeypatch):
    model, blocks = _trained(spark), q.packed(documents(spark, [(1, TEXTS[0])]))

    def fail(*_):
        raise AssertionError("rows of the model came to the driver")

    with monkeypatch.context() as patch:
        patch.setattr(type(model), "collect", fail)
        patch.setattr(type(spark.sparkContext), "broadcast", fail)
        scored = q.perplexity(blocks, model)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("CartesianProduct", "NestedLoop", "Broadcast"))
    assert "Bucketed: true" in plan
    assert scored.count() == 1


def test_clean_text_of_a_language_with_five_trusted_documents_stays(spark):
    rnd = random.Random(5)

    def texts(letters, count):
        words = ["".join(rnd.choice(letters) for _ in range(rnd.randrange(2, 9))) for _ in range(300)]
        return [" ".join(rnd.choice(words) for _ in range(150)) for _ in range(count)]

    large = [(i, t, "en") for i, t in enumerate(texts("etaoinshrdlu", 60))]
    small = [(100 + i, t, "fr") for i, t in enumerate(texts("éàçèùbcfgmpqv", 25))]
    noise = [(200, "".join(rnd.choice("$%&*#@!QXZ") for _ in range(900)), "fr")]
    trusted = spark.createDataFrame([(r[0],) for r in large[:50] + small[:5]], "doc_id long")
    kept = {r.doc_id: r.kept for r in q.judge(documents(spark, large + small + noise), trusted).collect()}
    assert [i for i, k in kept.items() if not k] == [200]


def test_languages_without_trusted_documents_are_not_judged(spark):
    english = [(i, "the river and the stone of the morning light " * (1 + i % 5), "en") for i in range(40)]
    others = [(100, "éàçèùb cfgmpqv çàé " * 20, "fr"), (101, "unlike anything $%&*#@!QXZ" * 9, None), (102, "", "fr")]
    judged = {r.doc_id: r for r in q.judge(documents(spark, english + others), spark.range(30).withColumnRenamed("id", "doc_id")).collect()}
    assert judged[100].kept and judged[101].kept and not judged[102].kept
    assert judged[100].highest is None and judged[1].highest is not None


def test_very_long_text_matches_the_definition(spark):
    docs = documents(spark, [(1, TEXTS[0] * 40)])
    whole = q.perplexity(q.packed(docs), _trained(spark)).first().perplexity
    assert whole == pytest.approx(_model(TEXTS)(TEXTS[0] * 40), rel=1e-3)


def test_registered_columns(spark, tables_001):
    df = q.document_quality(spark, tables_001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema] == [
        ("doc_id", "bigint"), ("lang", "string"), ("n_chars", "bigint"), ("perplexity", "double"), ("highest", "double"), ("kept", "boolean")]
    rows = df.collect()
    texts = spark.read.parquet(f"{tables_001}/documents.parquet")
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in texts.select("doc_id").collect())
    assert sum(r.kept for r in rows) > 0.7 * len(rows)
