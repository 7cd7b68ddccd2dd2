"""Small document tables made up for the tests, with odd rows."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, print string, words string"


def documents(spark, rows):
    """A document table from (doc_id, text[, lang[, source]]), with extra columns named like inner ones."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "web",
             len(r[1] or ""), 7, "x", None) for r in rows]
    return spark.createDataFrame(full, SCHEMA)
