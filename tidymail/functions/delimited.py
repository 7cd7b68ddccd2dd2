"""Splitting delimited text lines into fields, as Spark column expressions.

Lines are quoted CSV-style: a field that holds the delimiter or a double
quote is enclosed in double quotes, and a quote inside it is escaped with a
backslash.  The delimiter may differ from row to row (it is a column), so one
expression parses every feed of a landing table in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field: quotes around any text where a backslash escapes the next character.
# Possessive runs keep the matcher from going one call deeper for every character.
QUOTED_FIELD = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def field_pattern(sep: Column) -> Column:
    """Regex whose group 1 matches each field; a field starts at the line start or after ``sep``."""
    quoted_sep = F.concat(F.lit(r"\Q"), sep, F.lit(r"\E"))
    return F.concat(
        F.lit("(?s)(?<=^|"), quoted_sep, F.lit(")(" + QUOTED_FIELD + "|(?:(?!"),
        quoted_sep, F.lit(").)*)"),
    )


def split_fields(line: Column, sep: Column) -> Column:
    """The raw fields of ``line`` (quotes still on), in order; a delimiter inside quotes does not split.

    A line without any quote is simply cut at its delimiters, which is several
    times cheaper.  Escaping a delimiter only works for one that is a single
    character and neither a letter nor a digit.
    """
    simple = ~line.contains('"') & (F.length(sep) == 1) & ~sep.rlike("[0-9A-Za-z]")
    return F.when(simple, F.split(line, F.concat(F.lit("\\"), sep))).otherwise(
        F.regexp_extract_all(line, field_pattern(sep), 1))


def decode_field(field: Column) -> Column:
    """The value of one raw field.

    Enclosing quotes are removed and ``\\"`` becomes ``"``; an empty field is
    null, quoted or not, and all other text (spaces, the word NULL, leading
    zeros) is kept as typed.
    """
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    decoded = F.when(quoted & (F.length(field) > 2), F.regexp_replace(inner, r'\\"', '"')).when(~quoted & (field != ""), field)
    return F.when(~field.startswith('"'), F.when(field != "", field)).otherwise(decoded)


def decode_fields(fields: Column) -> Column:
    return F.transform(fields, decode_field)


def is_blank(line: Column) -> Column:
    """True for an empty line or one of white space only."""
    return line.rlike(r"(?U)^\s*$")


def header_names(fields: Column) -> Column:
    """Column names from a decoded header line.

    A missing name becomes ``_c<i>``; a name that occurs more than once,
    ignoring case, gets its 0-based position appended at every occurrence.
    """
    named = F.transform(fields, lambda n, i: F.when(n.isNull() | (n == ""), F.concat(F.lit("_c"), i.cast("string"))).otherwise(n))
    return F.transform(
        named,
        lambda n, i: F.when(
            F.size(F.filter(named, lambda m: F.lower(m) == F.lower(n))) > 1,
            F.concat(n, i.cast("string")),
        ).otherwise(n),
    )


def fit_width(values: Column, width: Column) -> Column:
    """``values`` padded with nulls or cut to exactly ``width`` entries."""
    n = F.size(values)
    padding = F.array_repeat(F.lit(None).cast("string"), F.greatest(width - n, F.lit(0)))
    return F.when(n == width, values).when(n > width, F.slice(values, 1, width)).otherwise(F.concat(values, padding))
