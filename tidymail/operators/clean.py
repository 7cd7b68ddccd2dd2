"""Table-level cleaning: bind the address columns and append the cleaned pair.

``clean_addresses`` is the main transform.  It keeps every input column in
place, one row out per row in, and appends ``clean_line1`` and ``clean_line2``.
``legacy_layout`` adds the older single-string output (``ArbAddress``) and its
comma split (``addrLine1``, ``addrLine2``) used by existing downstream files.

Both are narrow projections of built-in expressions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymail.operators.rules import clean_pair

CLEAN_COLUMNS = ("clean_line1", "clean_line2")
LEGACY_COLUMNS = ("ArbAddress", "addrLine1", "addrLine2")


def bind_column(columns: list[str], name: str) -> str:
    """The input column whose name equals ``name`` ignoring case.

    The first such column wins; a missing column raises ``ValueError``.
    """
    for column in columns:
        if column.lower() == name.lower():
            return column
    raise ValueError(f"address column {name!r} not found among {columns}")


def check_result_names(columns: list[str], results: tuple[str, ...]) -> None:
    """Raise when an input column already carries a result name (ignoring case)."""
    taken = {c.lower() for c in columns}
    clash = [r for r in results if r.lower() in taken]
    if clash:
        raise ValueError(f"input already has result column(s) {clash}")


def fill_nulls(line: Column) -> Column:
    """A null line reads as the empty string."""
    return F.coalesce(line, F.lit(""))


def pack_lines(out1: Column, out2: Column) -> Column:
    """The legacy single string: line 1, a comma, line 2, with no escaping."""
    return F.concat(out1, F.lit(","), out2)


def unpack_lines(packed: Column) -> tuple[Column, Column]:
    """The first two comma-separated pieces of a packed string.

    A comma inside line 1 therefore moves its tail into the second piece and
    drops line 2; this is the legacy behaviour that downstream files rely on.
    """
    pieces = F.split(packed, ",")
    return F.coalesce(F.get(pieces, 0), F.lit("")), F.coalesce(F.get(pieces, 1), F.lit(""))


def clean_addresses(df: DataFrame, line1: str, line2: str) -> DataFrame:
    """Append ``clean_line1`` and ``clean_line2`` to every row of ``df``.

    ``line1`` and ``line2`` name the address columns, ignoring case.  Input
    columns stay as they are, nulls included; the results are never null.
    """
    c1 = bind_column(df.columns, line1)
    c2 = bind_column(df.columns, line2)
    check_result_names(df.columns, CLEAN_COLUMNS)
    return clean_pair(df, F.col(f"`{c1}`"), F.col(f"`{c2}`"), *CLEAN_COLUMNS)


def legacy_layout(df: DataFrame, line1: str, line2: str) -> DataFrame:
    """Append ``ArbAddress``, ``addrLine1`` and ``addrLine2`` to every row of ``df``."""
    check_result_names(df.columns, LEGACY_COLUMNS + CLEAN_COLUMNS)
    cleaned = clean_addresses(df, line1, line2)
    packed = pack_lines(F.col("clean_line1"), F.col("clean_line2"))
    with_packed = cleaned.select(*[F.col(f"`{c}`") for c in df.columns], packed.alias("ArbAddress"))
    first, second = unpack_lines(F.col("ArbAddress"))
    return with_packed.select("*", first.alias("addrLine1"), second.alias("addrLine2"))
