"""Cleaning jobs over the ``mail_contacts`` table.

Each function takes a SparkSession and the folder that holds the tables and
returns a DataFrame; nothing is collected.  All of them are narrow: one scan,
projections of built-in expressions, no shuffle.

The per-rule views (``street_before_po_box`` ... ``fall_back_to_input``) show
the state just before and just after one rule, for every record, so that a
change to a rule can be checked on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.functions import features as fx
from tidymail.operators.clean import clean_addresses as clean_table
from tidymail.operators.clean import legacy_layout, pack_lines, unpack_lines
from tidymail.operators.corrected import corrected_clean
from tidymail.operators.rules import cleaning_trace, tc
from tidymail.sources.tables import read_table

KEY = ("contact_id", "loaded_at")


def contacts(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Key, address lines and any ``extra`` columns of ``mail_contacts``."""
    return read_table(spark, tables_dir, "mail_contacts").select(*KEY, "line1", "line2", *extra)


def traced_contacts(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return cleaning_trace(contacts(spark, tables_dir, *extra), "line1", "line2")


def clean_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact record with its cleaned pair of mailing lines appended."""
    return clean_table(contacts(spark, tables_dir), "line1", "line2")


def clean_addresses_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact record in the legacy layout: ArbAddress, addrLine1, addrLine2."""
    return legacy_layout(contacts(spark, tables_dir), "line1", "line2")


def corrected_clean_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact record cleaned in the corrected mode (legacy quirks fixed)."""
    fixed = corrected_clean(contacts(spark, tables_dir), "line1", "line2")
    return fixed.select(*KEY, "line1", "line2", F.col("fixed_line1").alias("clean_line1"),
                        F.col("fixed_line2").alias("clean_line2"))


# Features of the raw lines -------------------------------------------------

def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address lines as the rules read them: null becomes the empty string."""
    df = contacts(spark, tables_dir)
    return df.select(*KEY, F.coalesce("line1", F.lit("")).alias("in1"),
                     F.coalesce("line2", F.lit("")).alias("in2"))


def extract_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit runs of each address line, the anchors of every trimming rule."""
    df = contacts(spark, tables_dir)
    return df.select(*KEY, fx.extract_numbers("line1").alias("numbers1"),
                     fx.extract_numbers("line2").alias("numbers2"))


def has_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each line holds a letter in the rules' sense (codes 65 to 122)."""
    df = contacts(spark, tables_dir)
    return df.select(*KEY,
                     F.coalesce(fx.has_letters("line1"), F.lit(False)).alias("letters1"),
                     F.coalesce(fx.has_letters("line2"), F.lit(False)).alias("letters2"))


def _with_words(df: DataFrame) -> DataFrame:
    """Add the words of each line (null read as empty) as columns w1 and w2."""
    return df.select(*KEY, fx.words(F.coalesce("line1", F.lit(""))).alias("w1"),
                     fx.words(F.coalesce("line2", F.lit(""))).alias("w2"))


def find_street_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street-type words of each line, in order, with repeats."""
    df = _with_words(contacts(spark, tables_dir))
    return df.select(*KEY, fx.find_street_types("w1").alias("types1"),
                     fx.find_street_types("w2").alias("types2"))


def find_directional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first compass word of each line, or null."""
    df = contacts(spark, tables_dir)
    words = df.select(*KEY, fx.words("line1").alias("w1"), fx.words("line2").alias("w2"))
    return words.select(*KEY, fx.find_directional("w1").alias("dir1"),
                        fx.find_directional("w2").alias("dir2"))


def locate_po_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of the exact text PO BOX in each line, 0 when absent."""
    df = contacts(spark, tables_dir)
    return df.select(
        *KEY,
        F.coalesce(fx.locate_po_box("line1"), F.lit(0)).cast("bigint").alias("box_pos1"),
        F.coalesce(fx.locate_po_box("line2"), F.lit(0)).cast("bigint").alias("box_pos2"),
    )


def is_numbered_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each line is only numbers, street types and ordinal suffixes."""
    df = contacts(spark, tables_dir).select(*KEY, F.coalesce("line1", F.lit("")).alias("l1"),
                                            F.coalesce("line2", F.lit("")).alias("l2"))
    return df.select(*KEY, fx.is_numbered_street("l1").alias("numbered1"),
                     fx.is_numbered_street("l2").alias("numbered2"))


def trim_to_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line 1 cut at its last number, which is located by substring search."""
    df = contacts(spark, tables_dir).select(
        *KEY, "line1", fx.last_number(fx.extract_numbers("line1")).alias("anchor1"))
    return df.select(*KEY, "anchor1",
                     F.when(F.col("anchor1").isNotNull(),
                            fx.trim_to_anchor("line1", F.col("anchor1"))).alias("trimmed1"))


def pack_lines_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned pair and its legacy packed string."""
    df = clean_addresses(spark, tables_dir)
    return df.select(*KEY, "clean_line1", "clean_line2",
                     pack_lines(F.col("clean_line1"), F.col("clean_line2")).alias("packed"))


def unpack_lines_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed string split back into the legacy addrLine1 and addrLine2."""
    df = pack_lines_view(spark, tables_dir)
    first, second = unpack_lines(F.col("packed"))
    return df.select(*KEY, "packed", first.alias("addrLine1"), second.alias("addrLine2"))


# Step A --------------------------------------------------------------------

def choose_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working primary line of every record (rule R1)."""
    return traced_contacts(spark, tables_dir).select(*KEY, tc("pri").alias("pri"))


def drop_repeated_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working primary and secondary lines of every record (rules R1, R2)."""
    return traced_contacts(spark, tables_dir).select(*KEY, tc("pri").alias("pri"),
                                                     tc("sec").alias("sec"))


# Steps B and C -------------------------------------------------------------

def _rule_view(traced: DataFrame, step: str, labels: tuple[str, ...],
               first: str, second: str, with_branch: bool = False) -> DataFrame:
    fires = tc(step).isin(*labels)
    cols = [*KEY, fires.alias("fires")]
    if with_branch:
        cols.append(F.when(fires, F.substring(tc(step), 3, 1)).alias("branch"))
    cols += [F.when(fires, tc(first)).alias("out1"), F.when(fires, tc(second)).alias("out2")]
    return traced.select(*cols)


def street_before_po_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R3: a PO box primary line with a street on the secondary line."""
    return _rule_view(traced_contacts(spark, tables_dir), "step_b", ("R3a", "R3b"), "b1", "b2")


def trim_to_po_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R4: a primary line holding PO BOX is cut to start at the box."""
    return _rule_view(traced_contacts(spark, tables_dir), "step_b", ("R4",), "b1", "b2")


def keep_directional_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R5: a primary line with a compass word is kept whole."""
    return _rule_view(traced_contacts(spark, tables_dir), "step_b", ("R5",), "b1", "b2")


def trim_numbered_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R6: a numbered-street primary line starts at its first number."""
    return _rule_view(traced_contacts(spark, tables_dir), "step_b", ("R6",), "b1", "b2")


def trim_named_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R7: a named-street primary line is cut at its last or first number."""
    return _rule_view(traced_contacts(spark, tables_dir), "step_b", ("R7a", "R7b"),
                      "b1", "b2", with_branch=True)


def secondary_po_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R8: a secondary line with PO BOX before its first number adds the box."""
    return _rule_view(traced_contacts(spark, tables_dir), "step_c", ("R8",), "c1", "c2")


def secondary_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R9: a secondary line with a street type adds its text from the last number."""
    return _rule_view(traced_contacts(spark, tables_dir), "step_c", ("R9",), "c1", "c2")


# Step D --------------------------------------------------------------------

def _before_after(traced: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    return traced.select(*KEY, tc(before[0]).alias("before1"), tc(before[1]).alias("before2"),
                         tc(after[0]).alias("after1"), tc(after[1]).alias("after2"))


def blank_letterless_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R10: the first result line is emptied when it has no letter."""
    return _before_after(traced_contacts(spark, tables_dir), ("c1", "c2"), ("r10_1", "r10_2"))


def drop_contained_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R11: the second result line is emptied when it repeats the first."""
    return _before_after(traced_contacts(spark, tables_dir), ("r10_1", "r10_2"), ("r11_1", "r11_2"))


def strip_attention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R12: the first result line is cut before ' ATT '."""
    return _before_after(traced_contacts(spark, tables_dir), ("r11_1", "r11_2"), ("r12_1", "r12_2"))


def promote_second_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R13: the second result line moves up when the first is empty."""
    return _before_after(traced_contacts(spark, tables_dir), ("r12_1", "r12_2"), ("r13_1", "r13_2"))


def fall_back_to_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule R14: when nothing is left, the input lines are returned as they came."""
    return _before_after(traced_contacts(spark, tables_dir), ("r13_1", "r13_2"), ("out1", "out2"))
