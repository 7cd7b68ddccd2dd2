"""Per-line features that the cleaning rules test, as Spark column expressions.

Every function returns a ``Column`` built from built-in Spark functions, so
the work stays inside the JVM and needs no Python worker.

Dictionary words are found by splitting the upper-cased line into words and
testing each word against a literal set (``IN`` becomes a hash-set lookup),
which is much cheaper than one large alternation regex.  The functions that
use a word set take the *name* of the column they read.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymail.functions.vocabulary import directional_words, street_type_words

# A word is a maximal run of Unicode letters, decimal digits and underscore.
WORD_PATTERN = r"[\p{L}\p{Nd}_]+"
# Words and the separators between them, so that joining them gives the line back.
PIECE_PATTERN = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+"
# Maximal runs of ASCII digits: house numbers, boxes, units, ordinals.
DIGITS_PATTERN = "[0-9]+"
# "Letters" in the rules' sense: character codes 65 to 122, which also covers
# the six ASCII punctuation characters between Z and a.
LETTERS_PATTERN = "[A-z]"
# Suffixes removed by the numbered-street test, anywhere in the text.
ORDINAL_PATTERN = "ST|ND|RD|TH"
# Markers the rules look for, case-sensitively.
PO_BOX = "PO BOX"
ATTENTION = " ATT "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_numbers(line: Column | str) -> Column:
    """All maximal ASCII digit runs of a line, in order, as text; [] for null."""
    return F.coalesce(
        F.regexp_extract_all(_col(line), F.lit(DIGITS_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def has_digit(line: Column | str) -> Column:
    """True when the line holds an ASCII digit."""
    return _col(line).rlike(DIGITS_PATTERN)


def has_letters(line: Column | str) -> Column:
    """True when the line holds a character with code 65 to 122."""
    return _col(line).rlike(LETTERS_PATTERN)


def first_number(numbers: Column) -> Column:
    """Text of the first digit run, or null."""
    return F.get(numbers, 0)


def last_number(numbers: Column) -> Column:
    """Text of the last digit run, or null."""
    return F.try_element_at(numbers, F.lit(-1))


def words(line: Column | str) -> Column:
    """Words of the upper-cased line."""
    return F.regexp_extract_all(F.upper(_col(line)), F.lit(WORD_PATTERN), 0)


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@lru_cache(maxsize=None)
def sql_set(words: tuple[str, ...]) -> str:
    return "(" + ", ".join(sql_string(w) for w in words) + ")"


def quote_name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


# The word sets are written into SQL text and parsed once per expression: the
# optimizer turns ``IN`` with many literals into a hash-set lookup, and one
# parse is far cheaper than building hundreds of literal columns one by one.

def find_street_types(words_column: str) -> Column:
    """Street-type words among the words in column ``words_column``, in order, repeats kept."""
    return F.expr(f"filter({quote_name(words_column)}, w -> w IN {sql_set(street_type_words())})")


def find_directionals(words_column: str) -> Column:
    """Every compass word among the words in column ``words_column``, in order."""
    return F.expr(f"filter({quote_name(words_column)}, w -> w IN {sql_set(directional_words())})")


def find_directional(words_column: str) -> Column:
    """The first compass word among the words in column ``words_column``, or null."""
    return F.get(find_directionals(words_column), 0)


def locate(line: Column | str, text: str) -> Column:
    """1-based position of the first case-sensitive occurrence of ``text``; 0 if absent."""
    return F.instr(_col(line), text)


def locate_po_box(line: Column | str) -> Column:
    """Position of the exact text ``PO BOX``, 0 when absent."""
    return locate(line, PO_BOX)


def is_numbered_street(line_column: str) -> Column:
    """True when the line in column ``line_column`` is only numbers, street types and ordinals.

    The upper-cased line loses every whole street-type word, then every
    ``ST``, ``ND``, ``RD`` and ``TH`` in one left-to-right pass; the line is a
    numbered street when nothing with a character code 65 to 122 is left.
    """
    return F.expr(numbered_street_sql(line_column))


def numbered_street_sql(line_column: str) -> str:
    """The test of ``is_numbered_street`` as SQL text over column ``line_column``."""
    pieces = f"regexp_extract_all(upper({quote_name(line_column)}), {sql_string(PIECE_PATTERN)}, 0)"
    kept = f"array_join(filter({pieces}, p -> NOT p IN {sql_set(street_type_words())}), '')"
    rest = f"regexp_replace({kept}, {sql_string(ORDINAL_PATTERN)}, '')"
    return f"(NOT ({rest} RLIKE {sql_string(LETTERS_PATTERN)}))"


def trim_to_anchor(line: Column | str, anchor: Column) -> Column:
    """The line from the first occurrence of ``anchor`` (a substring) to its end."""
    line = _col(line)
    return F.substr(line, F.instr(line, anchor))
