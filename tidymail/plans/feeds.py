"""Batch cleaning of delimited feeds landed as raw text lines.

``feed_specs`` describes each incoming feed (delimiters, header mode, address
column names, input and output folders) and ``feed_lines`` holds the text of
its files, one row per line.  All feeds are parsed, validated and cleaned in
one distributed pass: quote-aware splitting is a column expression whose
delimiter is itself a column, headers are small per-file rows joined back by
(feed, file), and the cleaning is the same narrow projection as for contacts.

Every feed has its own columns, delimiter and output folder.  The cleaned rows
of all feeds are first written once to a staging table; then one job writes all
``Data`` folders from it and another one all ``Header`` folders, so the number
of jobs doesn't grow with the feeds.  Output paths are resolved under an
``output_root`` prefix (a mount point, bucket or working folder).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.functions.delimited import (
    decode_fields,
    fit_width,
    header_names,
    is_blank,
    split_fields,
)
from tidymail.operators.audit import fell_back
from tidymail.operators.clean import LEGACY_COLUMNS, clean_addresses, pack_lines, unpack_lines
from tidymail.operators.rules import cleaning_trace, seal, tc
from tidymail.sources import delimited
from tidymail.sources.scratch import new_work_dir
from tidymail.sources.tables import read_table

RESULT_NAMES = [c.lower() for c in LEGACY_COLUMNS]
# Feed outputs written at the same time.
WRITE_THREADS = 8
# Output lines are formatted for widths that are multiples of this.
WIDTH_STEP = 8


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One row per feed: a small control table, read as it is.
    return read_table(spark, tables_dir, "feed_specs")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "feed_lines")
    specs = _specs(spark, tables_dir).select("feed_id", "data_sep", "has_header")
    return lines.join(specs, "feed_id")


def _first_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of every file; the filter on line_no reaches the Parquet scan."""
    lines = read_table(spark, tables_dir, "feed_lines").where(F.col("line_no") == 1)
    specs = _specs(spark, tables_dir).select("feed_id", "data_sep", "has_header")
    return lines.join(specs, "feed_id")


def _parse(line: Column, sep: Column) -> Column:
    return decode_fields(split_fields(line, sep))


# Headers ---------------------------------------------------------------------

def separate_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of every feed whose header comes as a file of its own."""
    return _specs(spark, tables_dir).where(~F.col("has_header")).select(
        "feed_id", header_names(_parse(F.col("header_text"), F.col("header_sep"))).alias("names"))


def file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of every file: its first line, or the feed's separate header."""
    firsts = _first_lines(spark, tables_dir)
    inline = (firsts.where(F.col("has_header"))
              .select("feed_id", "file_name",
                      header_names(_parse(F.col("raw_line"), F.col("data_sep"))).alias("names")))
    files = firsts.where(~F.col("has_header")).select("feed_id", "file_name").distinct()
    return inline.unionByName(files.join(separate_headers(spark, tables_dir), "feed_id"))


def feed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header per feed: the separate header, or the first line of its first file."""
    specs = _specs(spark, tables_dir)
    first_files = (_first_lines(spark, tables_dir).where(F.col("has_header"))
                   .groupBy("feed_id")
                   .agg(F.min_by(F.struct("raw_line", "data_sep"), F.col("file_name")).alias("h")))
    inline = first_files.select(
        "feed_id", header_names(_parse(F.col("h.raw_line"), F.col("h.data_sep"))).alias("names"))
    return specs.join(inline.unionByName(separate_headers(spark, tables_dir)), "feed_id", "left")


def _position(names: Column, name: Column) -> Column:
    """1-based position of the first name equal to ``name`` ignoring case, else null."""
    pos = F.array_position(F.transform(names, lambda n: F.lower(n)), F.lower(name)).cast("int")
    return F.when(pos > 0, pos)


def validate_feed_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the batch job may run for each feed, and why not."""
    return _checked(feed_headers(spark, tables_dir)).select("feed_id", "runnable", "reason")


def _checked(h: DataFrame) -> DataFrame:
    """Feed headers with the run checks: ``runnable`` and the failed check as ``reason``."""
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    missing = _position(names, F.col("line1_column")).isNull() | \
        _position(names, F.col("line2_column")).isNull()
    clash = F.exists(names, lambda n: F.lower(n).isin(RESULT_NAMES))
    data = F.regexp_replace("data_path", "/+$", "")
    out = F.regexp_replace("output_path", "/+$", "")
    overlap = (data == out) | out.startswith(F.concat(data, F.lit("/"))) | \
        data.startswith(F.concat(out, F.lit("/")))
    reason = (F.when(missing, F.lit("address column not in header"))
              .when(clash, F.lit("header already has a result column"))
              .when(overlap, F.lit("output path overlaps the input path")))
    return h.select("*", reason.isNull().alias("runnable"), reason.alias("reason"))


def bind_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and header spelling of each feed's two address columns."""
    h = feed_headers(spark, tables_dir)
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    p1 = _position(names, F.col("line1_column"))
    p2 = _position(names, F.col("line2_column"))
    return h.select("feed_id", p1.alias("line1_pos"), F.get(names, p1 - 1).alias("line1_name"),
                    p2.alias("line2_pos"), F.get(names, p2 - 1).alias("line2_name"))


def read_header_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names of each headerless feed's separate header, one row per column."""
    return separate_headers(spark, tables_dir).select("feed_id", F.posexplode("names").alias("i", "col_name")).select(
        "feed_id", (F.col("i") + 1).cast("int").alias("col_pos"), "col_name",
        F.lit("string").alias("col_type"))


# Data rows -------------------------------------------------------------------

def _data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that hold data: not blank, and not the first line of a file with an inline header."""
    return _lines(spark, tables_dir).where(
        ~is_blank(F.col("raw_line")) & ~(F.col("has_header") & (F.col("line_no") == 1)))


def data_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data row of every feed: values fitted to its file's header width."""
    rows = _data_lines(spark, tables_dir).join(file_headers(spark, tables_dir), ["feed_id", "file_name"])
    parsed = rows.select("feed_id", "file_name", "line_no", "has_header", "names",
                         _parse(F.col("raw_line"), F.col("data_sep")).alias("fields"))
    return parsed.select("feed_id", "file_name", "line_no", "has_header", "names",
                         fit_width(F.col("fields"), F.size("names")).alias("values"))


def _long(rows: DataFrame) -> DataFrame:
    exploded = rows.select("feed_id", "file_name", "line_no", "names",
                           F.posexplode("values").alias("i", "value"))
    return exploded.select("feed_id", "file_name", "line_no", (F.col("i") + 1).cast("int").alias("col_pos"),
                           F.get(F.col("names"), F.col("i")).alias("col_name"), "value")


def read_inline_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of inline-header feeds, one row per data row and column."""
    return _long(data_rows(spark, tables_dir).where("has_header"))


def read_sidecar_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of headerless feeds bound by position to the separate header's names."""
    return _long(data_rows(spark, tables_dir).where(~F.col("has_header")))


def feed_row_width_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field count differs from their feed's header width.

    The flagged lines, with their raw text, are written to a quarantine table
    in a fresh working folder; the result is read back from it.
    """
    return feed_quarantine_rows(spark, tables_dir).drop("raw_line")


def feed_quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of the data lines with a wrong field count, to be repaired and sent again."""
    quarantine = new_work_dir(spark, "width-quarantine")
    return quarantine_width_mismatches(spark, tables_dir, quarantine).select(
        "feed_id", "file_name", "line_no", "raw_line", "fields", "expected")


def _width_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _data_lines(spark, tables_dir)
    widths = feed_headers(spark, tables_dir).select("feed_id", F.size("names").cast("int").alias("expected"))
    counted = lines.join(widths, "feed_id").select(
        "feed_id", "file_name", "line_no",
        F.size(split_fields(F.col("raw_line"), F.col("data_sep"))).cast("int").alias("fields"),
        "expected", "raw_line")
    return counted.where(F.col("fields") != F.col("expected"))


def quarantine_width_mismatches(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write mismatched lines with their raw text to a quarantine table at ``out``; return it."""
    _width_mismatches(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Cleaning ----------------------------------------------------------------------

def file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width of every file's rows and positions of its two address columns."""
    specs = _specs(spark, tables_dir).select("feed_id", "line1_column", "line2_column")
    return file_headers(spark, tables_dir).join(specs, "feed_id").select(
        "feed_id", "file_name", F.size("names").alias("width"),
        _position(F.col("names"), F.col("line1_column")).alias("line1_pos"),
        _position(F.col("names"), F.col("line2_column")).alias("line2_pos"))


def bound_rows(spark: SparkSession, tables_dir: str, has_header: bool | None = None,
               layouts: DataFrame | None = None) -> DataFrame:
    """Rows of runnable feeds with all their fields and the two address lines.

    ``layouts`` holds the stored file layouts of feeds already validated;
    without it the checks run as part of the plan.  Stored layouts are small
    enough to be sent to the lines, which are then spread evenly over all
    tasks, however few or uneven the table's files are.
    """
    lines = _data_lines(spark, tables_dir)
    if has_header is not None:
        lines = lines.where(F.col("has_header") == F.lit(has_header))
    if layouts is None:
        valid = validate_feed_specs(spark, tables_dir).where("runnable").select("feed_id")
        rows = lines.join(file_layouts(spark, tables_dir).join(valid, "feed_id"), ["feed_id", "file_name"])
    else:
        rows = lines.join(layouts, ["feed_id", "file_name"]).hint("rebalance")
    parsed = rows.withColumn("fields", _parse(F.col("raw_line"), F.col("data_sep")))
    fitted = parsed.withColumn("values", fit_width(F.col("fields"), F.col("width")))
    return fitted.select(
        "feed_id", "file_name", "line_no", "has_header", "values",
        F.get(F.col("values"), F.col("line1_pos") - 1).alias("in_line1"),
        F.get(F.col("values"), F.col("line2_pos") - 1).alias("in_line2"))


def cleaned_feed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of runnable feeds with their cleaned pair of lines."""
    bound = bound_rows(spark, tables_dir).select("feed_id", "file_name", "line_no", "in_line1", "in_line2")
    return clean_addresses(bound, "in_line1", "in_line2")


def cleaned_rows(spark: SparkSession, tables_dir: str, has_header: bool | None = None,
                 layouts: DataFrame | None = None) -> DataFrame:
    """Rows of runnable feeds with the bound address fields and the legacy results.

    Also keeps ``values`` (all input fields) and ``fell_back`` for writing and
    load summaries.
    """
    bound = bound_rows(spark, tables_dir, has_header, layouts)
    traced = cleaning_trace(bound, "in_line1", "in_line2")
    packed = pack_lines(tc("out1"), tc("out2"))
    first, second = unpack_lines(packed)
    keep = [F.col(c) for c in bound.columns]
    return seal(traced, keep, [packed.alias("ArbAddress"), first.alias("addrLine1"),
                               second.alias("addrLine2"), fell_back().alias("fell_back")])


_RUN_COLUMNS = ("feed_id", "file_name", "line_no", "in_line1", "in_line2", *LEGACY_COLUMNS)


# Writing -----------------------------------------------------------------------

@dataclass(frozen=True)
class FeedOutput:
    feed_id: int
    out: str
    data_sep: str
    columns: list[str]


def runnable_outputs(spark: SparkSession, tables_dir: str, output_root: str,
                     has_header: bool | None = None) -> list[FeedOutput]:
    """Output folder, delimiter and header line of each runnable feed.

    Reads the small feed_specs control table to the driver (one row per feed).
    Address columns are spelled as the feed names them; result columns follow.
    """
    h = _checked(feed_headers(spark, tables_dir)).where("runnable")
    if has_header is not None:
        h = h.where(F.col("has_header") == F.lit(has_header))
    outputs = []
    for row in h.select("feed_id", "output_path", "data_sep", "names", "line1_column",
                        "line2_column").collect():
        names = list(row.names)
        lowered = [n.lower() for n in names]
        names[lowered.index(row.line1_column.lower())] = row.line1_column
        names[lowered.index(row.line2_column.lower())] = row.line2_column
        outputs.append(FeedOutput(row.feed_id, output_root.rstrip("/") + row.output_path,
                                  row.data_sep, names + list(LEGACY_COLUMNS)))
    return outputs


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh working folder; read it back."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage_cleaned_rows(spark: SparkSession, tables_dir: str, runnable: list[int],
                       has_header: bool | None = None) -> DataFrame:
    """Write the cleaned rows of all runnable feeds once; read them back."""
    feeds = F.broadcast(spark.createDataFrame([(feed,) for feed in runnable], "feed_id long"))
    layouts = _stored(file_layouts(spark, tables_dir).join(feeds, "feed_id"), "feed-layouts")
    return _stored(cleaned_rows(spark, tables_dir, has_header, layouts), "feed-staging")


def _output_lines(staged: DataFrame, outputs: list[FeedOutput]) -> DataFrame:
    """Staged rows as lines of their feed's output: its own columns, then the three results.

    Feeds of similar width share one expression, which is made for the next
    multiple of ``WIDTH_STEP``; the delimiters it adds are cut off again.
    """
    def padded(o: FeedOutput) -> int:
        return -(-len(o.columns) // WIDTH_STEP) * WIDTH_STEP

    feeds = staged.sparkSession.createDataFrame(
        [(o.feed_id, o.data_sep, len(o.columns) - len(LEGACY_COLUMNS), padded(o), (padded(o) - len(o.columns)) * len(o.data_sep))
         for o in outputs], "feed_id long, sep string, own int, padded int, surplus int")
    rows = staged.join(F.broadcast(feeds), "feed_id").select(
        "feed_id", "sep", "padded", "surplus",
        F.concat(fit_width(F.col("values"), F.col("own")), F.array(*LEGACY_COLUMNS)).alias("fields"))
    line = F.coalesce(*[F.when((F.col("sep") == sep) & (F.col("padded") == width), delimited.csv_line(F.col("fields"), sep, width))
                        for sep, width in sorted({(o.data_sep, padded(o)) for o in outputs})])
    return rows.select("feed_id", "surplus", line.alias("line")).select(
        F.substr("line", F.lit(1), F.length("line") - F.col("surplus")).alias("value"), F.col("feed_id").alias("target"))


def write_feed_data(staged: DataFrame, outputs: list[FeedOutput], output_root: str) -> None:
    """Write the Data folders of all feeds in one job, replacing earlier ones.

    The lines of a feed are gathered in few files.  A feed without any rows
    gets an empty Data folder by a write of its own.
    """
    if not outputs:
        return
    lines = _output_lines(staged, outputs).hint("rebalance", F.col("target"))
    delimited.write_folders(lines, {o.feed_id: delimited.data_path(o.out) for o in outputs}, output_root)
    filled = {row.feed_id for row in staged.select("feed_id").distinct().collect()}
    nothing = staged.sparkSession.createDataFrame([], "value string")
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        list(pool.map(lambda o: delimited.write_data(nothing, o.out, o.data_sep), [o for o in outputs if o.feed_id not in filled]))


def write_feed_lines(spark: SparkSession, lines: dict[int, str], folders: dict[int, str], output_root: str) -> None:
    """Write one line to each feed's folder, as one file, in one job for all feeds."""
    rows = spark.createDataFrame([(line, feed) for feed, line in lines.items()], "value string, target long")
    delimited.write_folders(rows, folders, output_root)


def write_feed_headers(spark: SparkSession, outputs: list[FeedOutput], output_root: str) -> None:
    """Write the Header folders of all feeds in one job, replacing earlier ones."""
    write_feed_lines(spark, {o.feed_id: delimited.header_line(o.columns, o.data_sep) for o in outputs},
                     {o.feed_id: delimited.header_path(o.out) for o in outputs}, output_root)


def run_feeds(spark: SparkSession, tables_dir: str, output_root: str,
              has_header: bool | None = None) -> DataFrame:
    """Validate, clean and write every runnable feed; return the staged cleaned rows.

    Feeds that fail validation are reported by ``validate_feed_specs`` and
    their output is never touched.
    """
    outputs = runnable_outputs(spark, tables_dir, output_root, has_header)
    staged = stage_cleaned_rows(spark, tables_dir, [o.feed_id for o in outputs], has_header)
    write_feed_data(staged, outputs, output_root)
    write_feed_headers(spark, outputs, output_root)
    return staged


def run_job_inline_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job over every inline-header feed; returns the cleaned rows it wrote."""
    root = new_work_dir(spark, "feeds-out")
    return run_feeds(spark, tables_dir, root, has_header=True).select(*_RUN_COLUMNS)


def run_job_sidecar_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job over every headerless feed; returns the cleaned rows it wrote."""
    root = new_work_dir(spark, "feeds-out")
    return run_feeds(spark, tables_dir, root, has_header=False).select(*_RUN_COLUMNS)


def _read_lines(spark: SparkSession, outputs: list[FeedOutput], folder: str) -> DataFrame:
    """Lines of all feeds' files in one scan; the folder of a file tells its feed."""
    if not outputs:
        return spark.createDataFrame([], "feed_id bigint, value string")
    paths = [delimited._join(o.out, folder) for o in outputs]
    address = spark._jvm.org.apache.hadoop.fs.Path
    feeds = spark.createDataFrame([(o.feed_id, address(path).toUri().getRawPath()) for o, path in zip(outputs, paths, strict=True)],
                                  "feed_id bigint, folder string")
    # A file's address is scheme:path/name or scheme://host/path/name.
    own = F.regexp_extract("_metadata.file_path", r"^[^:/]+:(?://[^/]*)?(/.*)/[^/]+$", 1)
    return spark.read.text(paths).select("value", own.alias("folder")).join(feeds, "folder").select("feed_id", "value")


def write_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines written under each runnable feed's Data folder."""
    root = new_work_dir(spark, "feeds-out")
    run_feeds(spark, tables_dir, root)
    outputs = runnable_outputs(spark, tables_dir, root)
    return _read_lines(spark, outputs, "Data").select("feed_id", F.col("value").alias("data_line"))


def write_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line written under each runnable feed's Header folder; the feeds' data isn't needed for it."""
    root = new_work_dir(spark, "feeds-out")
    outputs = runnable_outputs(spark, tables_dir, root)
    write_feed_headers(spark, outputs, root)
    return _read_lines(spark, outputs, "Header").select("feed_id", F.col("value").alias("header_line"))


def rerun_replaces_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the Data folders hold after a stopped run and a complete rerun.

    The first run stops after the data files, before any header is written;
    the rerun writes both and replaces the earlier data.
    """
    root = new_work_dir(spark, "feeds-out")
    outputs = runnable_outputs(spark, tables_dir, root)
    staged = stage_cleaned_rows(spark, tables_dir, [o.feed_id for o in outputs])
    write_feed_data(staged, outputs, root)
    run_feeds(spark, tables_dir, root)
    return _read_lines(spark, outputs, "Data").select("feed_id", F.col("value").alias("data_line"))


def replace_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two writes of each runnable feed's output, next to an unrelated file.

    Reports the number of Data and Header lines after the second write and
    whether the unrelated file survived unchanged.
    """
    root = new_work_dir(spark, "feeds-out")
    outputs = runnable_outputs(spark, tables_dir, root)
    marker = "unrelated file kept by the job"
    write_feed_lines(spark, {o.feed_id: marker for o in outputs}, {o.feed_id: delimited._join(o.out, "other") for o in outputs}, root)
    run_feeds(spark, tables_dir, root)
    run_feeds(spark, tables_dir, root)
    data = _read_lines(spark, outputs, "Data").groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("data_lines"))
    header = _read_lines(spark, outputs, "Header").groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("header_lines"))
    other = _read_lines(spark, outputs, "other").groupBy("feed_id").agg(
        (F.count(F.lit(1)) == 1).alias("one"), F.min("value").alias("v"))
    kept = other.select("feed_id", (F.col("one") & (F.col("v") == marker)).alias("kept_other"))
    return data.join(header, "feed_id", "full").join(kept, "feed_id", "full").select(
        "feed_id", F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("header_lines", F.lit(0)).alias("header_lines"),
        F.coalesce("kept_other", F.lit(False)).alias("kept_other"))


def read_back_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written Data folders read back with their Header line as the separate header."""
    root = new_work_dir(spark, "feeds-out")
    run_feeds(spark, tables_dir, root)
    specs = {r.feed_id: r for r in _specs(spark, tables_dir)
             .select("feed_id", "line1_column", "line2_column").collect()}
    frames = []
    for feed in runnable_outputs(spark, tables_dir, root):
        schema = delimited.read_header_schema(spark, delimited.header_path(feed.out), feed.data_sep)
        df = delimited.read_sidecar_header(spark, delimited.data_path(feed.out), feed.data_sep, schema)
        spec = specs[feed.feed_id]
        frames.append(df.select(
            F.lit(feed.feed_id).cast("bigint").alias("feed_id"),
            F.col(f"`{spec.line1_column}`").alias("in_line1"),
            F.col(f"`{spec.line2_column}`").alias("in_line2"), *LEGACY_COLUMNS))
    fields = ("in_line1", "in_line2", *LEGACY_COLUMNS)
    out = spark.createDataFrame([], "feed_id bigint, " + ", ".join(f"{c} string" for c in fields))
    for more in frames:
        out = out.unionByName(more)
    return out


def feed_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: files, blank lines, data rows, width mismatches, runnable, fallbacks."""
    lines = _lines(spark, tables_dir)
    blank = is_blank(F.col("raw_line"))
    counts = lines.groupBy("feed_id").agg(
        F.countDistinct("file_name").alias("files"),
        F.sum(blank.cast("long")).alias("blank_lines"),
        F.sum((~blank).cast("long")).alias("non_blank"),
        F.first("has_header").alias("has_header"))
    mismatches = _width_mismatches(spark, tables_dir).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("width_mismatches"))
    fallbacks = cleaned_rows(spark, tables_dir).groupBy("feed_id").agg(
        F.sum(F.col("fell_back").cast("long")).alias("fallback_rows"))
    valid = validate_feed_specs(spark, tables_dir)
    specs = _specs(spark, tables_dir).select("feed_id", "has_header")
    joined = (specs.join(counts.drop("has_header"), "feed_id", "left")
              .join(mismatches, "feed_id", "left").join(valid, "feed_id", "left")
              .join(fallbacks, "feed_id", "left"))
    files = F.coalesce(F.col("files"), F.lit(0))
    data_rows_ = F.coalesce(F.col("non_blank"), F.lit(0)) - F.when(F.col("has_header"), files).otherwise(0)
    return joined.select(
        "feed_id", files.cast("bigint").alias("files"),
        F.coalesce("blank_lines", F.lit(0)).cast("bigint").alias("blank_lines"),
        data_rows_.cast("bigint").alias("data_rows"),
        F.coalesce("width_mismatches", F.lit(0)).cast("bigint").alias("width_mismatches"),
        "runnable",
        F.when(F.col("runnable"), F.coalesce("fallback_rows", F.lit(0))).cast("bigint").alias("fallback_rows"))
