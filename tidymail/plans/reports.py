"""Quality reports over the cleaned contact table.

They show where cleaning trims or loses text, which rules fire, how cleaned
addresses repeat across contacts and accounts, and word statistics.  Every
aggregation here is algebraic (counts, sums, sketches), so Spark combines
partial results before the shuffle and a very large account costs one small
partial row per task rather than one huge task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidymail.functions import features as fx
from tidymail.functions.vocabulary import directional_abbreviations, street_type_abbreviations
from tidymail.operators.audit import audit_rules, rule_counts
from tidymail.operators.clean import clean_addresses as clean_table
from tidymail.operators.clean import pack_lines, unpack_lines
from tidymail.operators.normalize import literal_map, normalize_line, standardize_line
from tidymail.operators.rules import clean_pair
from tidymail.plans.contacts import KEY, clean_addresses, contacts

DIGIT = "[0-9]"


def _cleaned(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return clean_table(contacts(spark, tables_dir, *extra), "line1", "line2")


def _normalized(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    df = _cleaned(spark, tables_dir, *extra)
    return df.select(*df.columns, normalize_line(F.col("clean_line1")).alias("norm1"),
                     normalize_line(F.col("clean_line2")).alias("norm2"))


# Rule audits ---------------------------------------------------------------

def rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record labelled with the rules that decided or changed its result."""
    return audit_rules(contacts(spark, tables_dir), "line1", "line2", list(KEY))


def rule_totals_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per account and rule label."""
    audited = audit_rules(contacts(spark, tables_dir, "account_no"), "line1", "line2",
                          ["account_no"])
    return rule_counts(audited, ["account_no"])


def fallback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records for which cleaning found nothing and returned the input lines."""
    audited = audit_rules(contacts(spark, tables_dir, "account_no"), "line1", "line2",
                          [*KEY, "account_no", "line1", "line2"])
    return audited.where("fell_back").select(*KEY, "account_no", "line1", "line2")


def change_rate_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: records, records that cleaning changed, and their share."""
    df = _cleaned(spark, tables_dir, "account_no")
    changed = ((F.col("clean_line1") != F.coalesce("line1", F.lit("")))
               | (F.col("clean_line2") != F.coalesce("line2", F.lit(""))))
    agg = df.groupBy("account_no").agg(F.count(F.lit(1)).alias("rows"),
                                       F.sum(changed.cast("long")).alias("changed_rows"))
    return agg.select("account_no", "rows", "changed_rows",
                      (F.col("changed_rows") / F.col("rows")).cast("double").alias("share"))


# Lost and moved text -------------------------------------------------------

def dropped_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose cleaned lines lost a number the input lines had."""
    df = _cleaned(spark, tables_dir)
    numbers = F.concat(fx.extract_numbers("line1"), fx.extract_numbers("line2"))
    lost = F.array_distinct(F.filter(
        numbers,
        lambda n: ~(F.col("clean_line1").contains(n) | F.col("clean_line2").contains(n))))
    return df.select(*KEY, lost.alias("lost")).where(F.size("lost") > 0)


def repeat_cleaning_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose cleaned lines change again when cleaned a second time."""
    once = _cleaned(spark, tables_dir).select(
        *KEY, F.col("clean_line1").alias("c1"), F.col("clean_line2").alias("c2"))
    twice = clean_pair(once, F.col("c1"), F.col("c2"), "a1", "a2")
    return twice.where((F.col("a1") != F.col("c1")) | (F.col("a2") != F.col("c2")))


def comma_split_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records where the legacy comma packing moved or dropped cleaned text."""
    df = _cleaned(spark, tables_dir)
    first, second = unpack_lines(pack_lines(F.col("clean_line1"), F.col("clean_line2")))
    legacy = df.select(*KEY, "clean_line1", "clean_line2",
                       first.alias("addrLine1"), second.alias("addrLine2"))
    return legacy.where((F.col("addrLine1") != F.col("clean_line1"))
                        | (F.col("addrLine2") != F.col("clean_line2")))


def removed_prefix_top(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The most common leading texts removed from line 1, such as company names."""
    df = _cleaned(spark, tables_dir)
    in1 = F.coalesce(F.col("line1"), F.lit(""))
    c1 = F.col("clean_line1")
    trimmed = (c1 != "") & (F.length(c1) < F.length(in1)) & in1.endswith(c1)
    prefix = normalize_line(F.substr(in1, F.lit(1), F.length(in1) - F.length(c1)))
    counts = (df.where(trimmed).select(prefix.alias("prefix")).where(F.col("prefix") != "")
              .groupBy("prefix").agg(F.count(F.lit(1)).alias("rows")))
    # A top-k report: only the k best rows reach the single final task.
    ranked = counts.orderBy(F.col("rows").desc(), F.col("prefix").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("prefix").asc()))
    return ranked.select("prefix", "rows", rank.cast("int").alias("rank"))


# Words ---------------------------------------------------------------------

def _word_counts(df: DataFrame, found, abbreviations: dict[str, str]) -> DataFrame:
    words = df.select(fx.words(F.coalesce("line1", F.lit(""))).alias("w1"),
                      fx.words(F.coalesce("line2", F.lit(""))).alias("w2"))
    counts = (words.select(F.explode(F.concat(found("w1"), found("w2"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))
    lookup = literal_map(abbreviations)
    return counts.select("word", "occurrences", F.try_element_at(lookup, F.col("word")).alias("abbreviation"))


def street_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each street-type word across all address lines."""
    return _word_counts(contacts(spark, tables_dir), fx.find_street_types,
                        street_type_abbreviations())


def directional_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each compass word across all address lines."""
    return _word_counts(contacts(spark, tables_dir), fx.find_directionals,
                        directional_abbreviations())


def standardize_street_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with street-type and compass words rewritten to abbreviations."""
    df = clean_addresses(spark, tables_dir)
    return df.select(*KEY, "clean_line1", "clean_line2",
                     standardize_line(F.col("clean_line1")).alias("std_line1"),
                     standardize_line(F.col("clean_line2")).alias("std_line2"))


# Repeated addresses --------------------------------------------------------

def distinct_cleaned_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct normalised cleaned address, with its records and contacts."""
    df = _normalized(spark, tables_dir)
    return df.groupBy("norm1", "norm2").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("contact_id").alias("contacts"))


def shared_addresses_across_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised cleaned addresses with a number that two or more accounts use."""
    df = _normalized(spark, tables_dir, "account_no").where(F.col("norm1").rlike(DIGIT))
    agg = df.groupBy("norm1", "norm2").agg(F.countDistinct("account_no").alias("accounts"),
                                           F.count(F.lit(1)).alias("rows"))
    return agg.where(F.col("accounts") >= 2)


# Approximate statistics ----------------------------------------------------

def approx_distinct_lines_by_account(spark: SparkSession, tables_dir: str,
                                     lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct normalised first lines per account.

    An HLL sketch per account is built map-side and merged after the shuffle,
    so a very large account ships one sketch of a few kilobytes per task.  The
    sketch counts exactly while it holds few values and has a relative error
    near 1.6 % (lgConfigK 12) beyond that.
    """
    df = _normalized(spark, tables_dir, "account_no")
    # Empty lines are not counted, but their account still gets a row.
    line = F.when(F.col("norm1") != "", F.col("norm1"))
    sketches = df.groupBy("account_no").agg(F.hll_sketch_agg(line, lg_config_k).alias("sk"))
    return sketches.select("account_no",
                           F.hll_sketch_estimate("sk").cast("double").alias("distinct_lines"))


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Per account: records, and approximate median and 95th percentile of line-1 length."""
    df = _cleaned(spark, tables_dir, "account_no").select(
        "account_no", F.length("clean_line1").alias("len"))
    agg = df.groupBy("account_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("len", [0.5, 0.95], accuracy).alias("q"))
    return agg.select("account_no", "rows", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p95"))
