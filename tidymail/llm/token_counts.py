"""Token counts of documents, remembered by content.

The cache is a table of content digest, tokenizer digest and count.  Documents
are looked up by the digest of their text; only texts that no one has counted
with this tokenizer are encoded, each once however often it occurs, and their
counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.llm.byte_bpe import WORDS, ByteBpe
from tidymail.llm.tables import load
from tidymail.sources.scratch import new_work_dir

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"
#: Texts encoded at a time.
BATCH = 256
#: Texts with more characters are counted by our own encoder, as tiktoken fails at runs of about a million blanks.
LONG = 500_000


@cache
def _counter(spec: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts as the tokenizer's own library does."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=spec)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    try:
        bpe = ByteBpe(spec.decode())
    except ValueError:
        from tokenizers import Tokenizer

        other = Tokenizer.from_str(spec.decode())
        other.no_truncation()
        other.no_padding()
        return lambda texts: [len(e.ids) for e in other.encode_batch(texts, add_special_tokens=False)]
    import tiktoken  # the same ids for a plain byte-level BPE, in a quarter of the time

    own = tiktoken.Encoding("own", pat_str=WORDS, special_tokens=bpe.added, mergeable_ranks={
        s: i for i, s in bpe.strings.items() if i not in bpe.added.values()})
    return lambda texts: [len(own.encode(t, allowed_special="all")) if len(t) <= LONG else len(bpe.encode(t)) // 4 for t in texts]


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """Count the tokens of every text, encoding only texts that ``cache_dir`` lacks.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``.  Null counts as the empty text, which has no tokens.  Texts
    may be of any length.
    ``cache_dir`` need not exist; it grows by the texts counted here.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        spec = file.read()
    kind, tokenizer = os.path.splitext(tokenizer_file)[1], hashlib.sha256(spec).hexdigest()
    shared = spark.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value, kind)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                yield pa.RecordBatch.from_arrays(
                    [part.column("content"), pa.array([tokenizer] * part.num_rows, pa.string()),
                     pa.array(count(part.column("text").to_pylist()), pa.int64())],
                    names=["content", "tokenizer", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    missing = texts.select("content", "text")
    try:
        known = _known(spark, cache_dir, tokenizer)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        missing = missing.join(known, "content", "left_anti")
    missing.dropDuplicates(["content"]).mapInArrow(run, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    return (texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
            .join(_known(spark, cache_dir, tokenizer), "content").drop("content"))


def _known(spark: SparkSession, cache_dir: str, tokenizer: str) -> DataFrame:
    """Counts of this tokenizer, one row per content even if two jobs have counted it at the same time."""
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == tokenizer)
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None,
                          cache_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names,
    unless another file is given.  Without ``cache_dir`` the cache begins
    empty, in the shared working folder.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(load(spark, tables_dir, "documents"), file, cache_dir or new_work_dir(spark, "token-counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
