"""Licences in documents, by digests of entire texts.

A licence is the same licence whatever its case, punctuation, line breaks,
copyright holder and spelling variants.  With these removed, equal texts have
equal digests, so known licences are found by one hash join.  Each document is
looked up as a whole, for files that are a licence, and by its lines and
paragraphs, for notices that name one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.llm.licence_texts import LICENCES, NOTICES, forms
from tidymail.llm.tables import load

#: Spellings that mean the same in licences; the second one is used.
SAME_WORDS = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
              ("copyright owner", "copyright holder"), ("acknowledgement", "acknowledgment"), ("judgement", "judgment"),
              ("organisation", "organization"), ("authorisation", "authorization"), ("merchantibility", "merchantability"),
              ("wilful", "willful"), ("per cent", "percent"), ("and or", "or"), ("https", "http")]
#: A copyright statement: from the start of a line to its end, or to where permission is given or a licence is named.
COPYRIGHT = (r"(?m)^[^\w\n]*(?:copyright[^\w\n]*(?:\(c\)|©|\d{4}|by\b|yyyy|year\b)|\(c\)[^\w\n]*\d{4}|©).*?"
             r"(?=$|\b(?:(?:released|licen[sc]ed|distributed) under|th(?:is|e) [a-z ]{4,12} is |permission (?:is hereby|to use)"
             r"|redistribution and use|spdx-))")


def canonical(text: Column) -> Column:
    """A text without the differences that do not matter, still in its lines.

    Statements of copyright (the word or sign, then a year, a sign or "by")
    are taken out, but not a notice after them in the same line; the word
    elsewhere, as in "copyright notice", stays.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(F.regexp_replace(text, r"\ball rights reserved\b", ""), COPYRIGHT, "")
    text = F.regexp_replace(text, r"[^\n\p{L}\p{N}]+", " ")
    for variant, usual in SAME_WORDS:
        text = F.replace(text, F.lit(variant), F.lit(usual))
    return text


def as_one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def known_licences(spark: SparkSession, licences: dict[str, str] = LICENCES, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """``licence``, ``whole`` (a full text rather than a notice) and ``digest`` of every known text."""
    rows = [(k, True, t) for k, text in licences.items() for t in forms(k, text)] + [(k, False, t) for k, texts in notices.items() for t in texts]
    known = spark.createDataFrame(rows, "licence string, whole boolean, text string")
    # Some thousand digests, however many documents there are.
    return F.broadcast(known.select("licence", "whole", F.sha2(as_one_line(canonical(F.col("text"))), 256).alias("digest")).distinct())


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Known licences that a document consists of, or names in a line or paragraph of its own.

    Returns one row per document, licence and kind: ``doc_id``, ``licence``,
    ``whole`` (the entire document is this licence) and ``times``.  Null and
    empty texts have none.  Repeated rows are counted together.
    """
    texts = docs.select("doc_id", canonical(F.col("text")).alias("text"))
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit(False).alias("whole"), F.trim(line).alias("text")))
    # A paragraph of one line is looked up as that line.
    wrapped = F.filter(F.transform(F.split("text", r"\n\s*\n"), lambda part: F.trim(part, F.lit(" \n"))), lambda part: part.contains("\n"))
    paragraphs = F.transform(wrapped, lambda part: F.struct(F.lit(False).alias("whole"), as_one_line(part).alias("text")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), as_one_line(F.col("text")).alias("text")))
    units = texts.select("doc_id", F.explode(F.concat(whole, lines, paragraphs)).alias("unit")).where("unit.text != ''")
    digests = units.select("doc_id", F.col("unit.whole").alias("whole"), F.sha2("unit.text", 256).alias("digest"))
    return digests.join(known, ["whole", "digest"]).groupBy("doc_id", "licence", "whole").agg(F.count("*").alias("times"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents consist of or name."""
    return find_licences(load(spark, tables_dir, "documents"), known_licences(spark))
