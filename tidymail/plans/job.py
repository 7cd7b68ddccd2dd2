"""The batch job: clean the two address columns of a delimited dataset.

Usage (eight positional arguments, in this order)::

    python -m tidymail.plans.job DATA HEADER LINE1 LINE2 DATA_SEP HEADER_SEP HAS_HEADER OUT
    spark-submit --py-files tidymail.zip tidymail/plans/job.py DATA HEADER LINE1 LINE2 DATA_SEP HEADER_SEP HAS_HEADER OUT

DATA is the input folder or file pattern; HEADER a separate one-line header
file, read with HEADER_SEP (given but unused when HAS_HEADER is true); LINE1
and LINE2 name the address columns, ignoring case; HAS_HEADER is true when the
first line of every data file names the columns; OUT receives ``Data/``
(headerless part files with DATA_SEP) and ``Header/`` (one line of column
names joined by DATA_SEP).  The output has every input column, in order, then
``ArbAddress``, ``addrLine1`` and ``addrLine2``.

Any other number of arguments exits with status 1.  The columns, result-name
clashes and the overlap of OUT with DATA are checked before any output is
touched, and a rerun replaces only ``Data`` and ``Header``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymail.operators.clean import LEGACY_COLUMNS, bind_column, check_result_names, legacy_layout
from tidymail.sources import delimited

USAGE = ("usage: job DATA HEADER LINE1 LINE2 DATA_SEP HEADER_SEP HAS_HEADER OUT "
         "(eight arguments)")


class JobError(ValueError):
    """A problem with the job's arguments or input, found before any output is written."""


def parse_flag(text: str) -> bool:
    lowered = text.strip().lower()
    if lowered not in ("true", "false"):
        raise JobError(f"HAS_HEADER must be true or false, not {text!r}")
    return lowered == "true"


def load_input(spark: SparkSession, data: str, header: str, data_sep: str,
               header_sep: str, has_header: bool) -> DataFrame:
    """Read the dataset, taking column names inline or from the separate header."""
    if has_header:
        return delimited.read_inline_header(spark, data, data_sep)
    schema = delimited.read_header_schema(spark, header, header_sep)
    return delimited.read_sidecar_header(spark, data, data_sep, schema)


def prepare(spark: SparkSession, data: str, header: str, line1: str, line2: str,
            data_sep: str, header_sep: str, has_header: bool, out: str) -> tuple[DataFrame, list[str]]:
    """Resolve and check the input; return the output rows and the header names.

    Raises ``JobError`` before anything is written.
    """
    if delimited.paths_overlap(spark, data, out):
        raise JobError(f"output {out!r} overlaps input {data!r}")
    df = load_input(spark, data, header, data_sep, header_sep, has_header)
    try:
        c1 = bind_column(df.columns, line1)
        c2 = bind_column(df.columns, line2)
        check_result_names(df.columns, LEGACY_COLUMNS)
    except ValueError as err:
        raise JobError(str(err)) from err
    cleaned = legacy_layout(df, c1, c2)
    # The address columns are written under the names the caller gave.
    rename = {c1: line1, c2: line2}
    names = [rename.get(c, c) for c in df.columns] + list(LEGACY_COLUMNS)
    rows = cleaned.select(*[F.col(f"`{c}`").alias(rename.get(c, c)) for c in df.columns],
                          *LEGACY_COLUMNS)
    return rows, names


def run_job(spark: SparkSession, data: str, header: str, line1: str, line2: str,
            data_sep: str, header_sep: str, has_header: bool, out: str) -> DataFrame:
    """Clean the dataset and write ``out/Data`` and ``out/Header``; return the written rows."""
    rows, names = prepare(spark, data, header, line1, line2, data_sep, header_sep, has_header, out)
    delimited.replace_output(spark, rows, names, out, data_sep)
    return rows


def main(argv: list[str], spark: SparkSession | None = None) -> int:
    """Run the job from command-line arguments; return the process exit status."""
    if len(argv) != 8:
        print(USAGE, file=sys.stderr)
        return 1
    data, header, line1, line2, data_sep, header_sep, flag, out = argv
    try:
        has_header = parse_flag(flag)
        session = spark or SparkSession.builder.appName("tidymail-job").getOrCreate()
        run_job(session, data, header, line1, line2, data_sep, header_sep, has_header, out)
    except JobError as err:
        print(f"error: {err}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
