"""The whole pipeline on made-up documents whose fate is known."""

import random

import corpus_pipeline
from tests.llm.rows import documents


def test_each_stage_takes_effect(spark, tmp_path):
    rnd = random.Random(8)
    words = [a + b for a in ("ri", "sto", "mor", "li", "wa") for b in ("ver", "ne", "ning", "ght", "ter", "lo")]

    def prose(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    good = [(i, prose(150)) for i in range(60)]
    item = prose(30)
    planted = [(100, "".join(rnd.choice("$%&#@") for _ in range(300))), (101, good[0][1]), (102, good[1][1] + " more"),
               (103, prose(20) + " " + item), (104, None), (105, "")]
    documents(spark, good + planted).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    texts = dict(good + planted)
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(1, 60)) | {101}
    assert all(texts[i] == t for i, t in got.items())
