"""A corrected cleaning mode, for users who want quality over compatibility.

The standard rules keep several legacy behaviours (see ``rules``).  This mode
fixes them, on the same two input lines:

* numbers and street types are located by real word positions, not by
  substring search; an ordinal such as ``42ND`` is never a house number, and
  a fraction (``123 1/2``) or range (``100-110``) is one number;
* the street starts at the house number nearest before the first street-type
  word, or at a unit given before it, so a company or department prefix goes
  but a unit stays (``125 MAIN ST APT 5``, ``APT 5, 125 MAIN ST``) and a compass
  word never stops the cut;
* a line or a text before a box with a number but no such street, such as
  ``123 BROADWAY``, ``HIGHWAY 61`` or ``APT 4``, is kept as it is;
* PO boxes (``PO BOX``, ``P.O. Box``, ``POB``, ``Post Office Box``) and
  attention notes (``ATT``, ``ATTN:``, ``Attention``) are found in any case; a
  note goes only if no number follows it;
* both lines get the same rules; the street goes first, then other text with
  a number, then boxes, and repeated parts are dropped.  If more than two parts
  remain, the parts of each line stay together;
* when nothing is found, the trimmed input lines are returned.

Like the standard mode it trims and never rewrites, and it is built from
Spark expressions only (one ``aggregate`` pass over the words of a line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymail.functions.features import PIECE_PATTERN, WORD_PATTERN, quote_name, sql_set, sql_string
from tidymail.functions.vocabulary import street_type_words
from tidymail.operators.clean import bind_column, check_result_names
from tidymail.operators.rules import seal

PREFIX = "_tmc_"
BOX_PATTERN = r"(?i)(?<![\p{L}\p{Nd}_])(P\.?\s*O\.?\s*BOX|POST\s+OFFICE\s+BOX|POB)(?![\p{L}\p{Nd}_])"
ATTENTION_PATTERN = r"(?i)[\s,;]+(ATTN|ATT|ATTENTION)(?![\p{L}\p{Nd}_])[^0-9]*$"
_END = r"(?![\p{L}\p{Nd}_])"
BOX_PIECE = BOX_PATTERN + r"[\s#:]*[\p{L}\p{Nd}_-]*"
UNIT_WORDS = "APT|APARTMENT|SUITE|STE|UNIT|BLDG|BUILDING|FLOOR|RM|ROOM|LOT|SPACE|TRLR|TRAILER"
UNIT_PIECE = (r"(?i)(?:(?:\b(?:" + UNIT_WORDS + r")\b[.\s#]*|#\s*)[0-9]+[A-Z]?|[0-9]+(?:ST|ND|RD|TH)\s+(?:FLOOR|FL))" + _END)
# A house number may be spelled out (``ONE MAIN PLAZA``).
HOUSE_NUMBER = r"(?i)(?:ONE|TWO|THREE|FOUR|FIVE|SIX|SEVEN|EIGHT|NINE|TEN)" + _END + r"|(?i)[0-9]+[A-Z]?(?:\s*-\s*[0-9]+[A-Z]?)?(?:[\s-]+[0-9]+/[0-9]+)?" + _END
CORRECTED_COLUMNS = ("fixed_line1", "fixed_line2")


def _c(name: str) -> str:
    return PREFIX + name


def street_start(line_column: str) -> Column:
    """1-based position where the street begins; 0 if the line has no number before a street-type word.

    One pass over the pieces of the line keeps the position of the latest house
    number seen and stops at the first street-type word that follows one.  A
    number right before that word names the street (``123 W 5 ST``) if there is
    another before it.
    """
    pattern = "|".join(f"(?:{p})" for p in (BOX_PIECE, UNIT_PIECE, HOUSE_NUMBER, PIECE_PATTERN))
    pieces = f"regexp_extract_all({quote_name(line_column)}, {sql_string(pattern)}, 0)"
    vocab = sql_set(street_type_words())
    number, unit = (f"p RLIKE {sql_string('^(?:' + x + ')$')}" for x in (HOUSE_NUMBER, UNIT_PIECE))
    word = f"p RLIKE {sql_string(WORD_PATTERN)}"
    here = "CASE WHEN acc.unit > 0 THEN acc.unit ELSE acc.pos END"
    step = (f"(acc, p) -> named_struct("
            f"'pos', acc.pos + length(p), "
            f"'unit', CASE WHEN acc.unit = 0 AND {unit} THEN acc.pos ELSE acc.unit END, "
            f"'before', CASE WHEN {number} THEN acc.hn ELSE acc.before END, "
            f"'hn', CASE WHEN {number} THEN {here} ELSE acc.hn END, "
            f"'near', CASE WHEN {number} THEN true WHEN {word} THEN false ELSE acc.near END, "
            f"'cut', CASE WHEN acc.cut = 0 AND acc.hn > 0 AND upper(p) IN {vocab} "
            f"THEN CASE WHEN acc.near AND acc.before > 0 THEN acc.before ELSE acc.hn END ELSE acc.cut END)")
    start = "named_struct('pos', 1, 'unit', 0, 'before', 0, 'hn', 0, 'near', false, 'cut', 0)"
    return F.expr(f"aggregate({pieces}, {start}, {step}, acc -> acc.cut)")


def _trim(x: Column) -> Column:
    return F.regexp_replace(x, r"^[\s,;]+|[\s,;]+$", "")


def _parts(df: DataFrame, line: str, tag: str) -> DataFrame:
    """What one line holds, as working columns, empty if it is not there.

    ``<tag>_street``, ``<tag>_plain`` (text with a number but no such street),
    ``<tag>_box``, and ``<tag>_all`` (from the first of them to the end).
    """
    staged = df.select("*", street_start(line).alias(_c(tag + "_cut")),
                       F.regexp_instr(F.col(line), F.lit(BOX_PATTERN), 0).alias(_c(tag + "_boxpos")))
    cut, box, text = F.col(_c(tag + "_cut")), F.col(_c(tag + "_boxpos")), F.col(line)
    to_end = F.length(text) + 1
    street = F.when(cut > 0, _trim(F.substr(text, cut, F.when(box > cut, box - cut).otherwise(to_end)))).otherwise("")
    before_box = _trim(F.when(box > 0, F.substr(text, F.lit(1), box - 1)).otherwise(text))
    plain = F.when((cut == 0) & before_box.rlike("[0-9]"), before_box).otherwise("")
    boxed = F.when(box > 0, _trim(F.substr(text, box, F.when(cut > box, cut - box).otherwise(to_end)))).otherwise("")
    first = F.when(plain != "", 1).when((cut > 0) & (box > 0), F.least(cut, box)).otherwise(F.greatest(cut, box))
    whole = F.when(first > 0, _trim(F.substr(text, first, to_end))).otherwise("")
    return staged.select("*", street.alias(_c(tag + "_street")), plain.alias(_c(tag + "_plain")),
                         boxed.alias(_c(tag + "_box")), whole.alias(_c(tag + "_all")))


def _no_attention(x: Column) -> Column:
    return _trim(F.regexp_replace(x, ATTENTION_PATTERN, ""))


def corrected_clean(df: DataFrame, line1: str, line2: str) -> DataFrame:
    """Append ``fixed_line1`` and ``fixed_line2``: the corrected cleaned pair."""
    if any(c.startswith(PREFIX) for c in df.columns):
        raise ValueError(f"input columns use the reserved prefix {PREFIX!r}")
    c1 = bind_column(df.columns, line1)
    c2 = bind_column(df.columns, line2)
    check_result_names(df.columns, CORRECTED_COLUMNS)
    staged = df.select("*", F.coalesce(F.col(f"`{c1}`"), F.lit("")).alias(_c("in1")),
                       F.coalesce(F.col(f"`{c2}`"), F.lit("")).alias(_c("in2")))
    staged = staged.select("*", _no_attention(F.col(_c("in1"))).alias(_c("a1")),
                           _no_attention(F.col(_c("in2"))).alias(_c("a2")))
    staged = _parts(_parts(staged, _c("a1"), "l1"), _c("a2"), "l2")
    parts = F.array(*[F.col(_c(f"{line}_{part}")) for part in ("street", "plain", "box") for line in ("l1", "l2")])
    staged = staged.select("*", F.array_distinct(F.filter(parts, lambda x: x != "")).alias(_c("found")))
    found = F.col(_c("found"))
    first = F.get(found, 0)
    # Other parts count unless they repeat the first as whole words.
    rest = F.filter(found, lambda x, i: (i > 0) & ~F.concat(F.lit(" "), F.upper(first), F.lit(" "))
                    .contains(F.concat(F.lit(" "), F.upper(x), F.lit(" "))))
    staged = staged.select("*", rest.alias(_c("rest")))
    rest = F.col(_c("rest"))
    nothing, many = F.size(found) == 0, F.size(rest) > 1
    swapped = (F.col(_c("l1_street")) == "") & (F.col(_c("l2_street")) != "")
    whole1, whole2 = F.col(_c("l1_all")), F.col(_c("l2_all"))
    out1 = (F.when(nothing, _trim(F.col(_c("in1")))).when(many & swapped, whole2).when(many, whole1).otherwise(first))
    out2 = (F.when(nothing, _trim(F.col(_c("in2")))).when(many & swapped, whole1).when(many, whole2)
            .otherwise(F.coalesce(F.get(rest, 0), F.lit(""))))
    return seal(staged, [F.col(f"`{c}`") for c in df.columns],
                [out1.alias(CORRECTED_COLUMNS[0]), out2.alias(CORRECTED_COLUMNS[1])])
