"""Properties of the cleaning on generated address-like lines."""

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidymail.operators.clean import clean_addresses, legacy_layout
from tidymail.plans.contacts_sql import cleaning_steps_sql

# Pieces of made-up address text, mixed at random: numbers, words, markers,
# street types, compass words, punctuation and non-ASCII letters.
PIECES = ["123", "42ND", "7", "05", "MAIN", "Oak", "ST", "Ave", "STREET", "N", "west", "PO BOX",
          "po box", " ATT ", "ATTN", "SUITE", "APT", "#", ",", ".", "-", "ACME", "Élan", "straße",
          "_", "[", "`", "C/O", "HWY", "1ST", "  ", "\t", " "]

line = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map(" ".join),
                 st.text(max_size=12))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(line, line), min_size=1, max_size=30))
def test_cleaning_properties(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)],
                               "i int, line1 string, line2 string")
    out = clean_addresses(df, "line1", "line2").collect()
    assert len(out) == len(pairs)
    for row in out:
        a, b = pairs[row.i]
        assert (row.line1, row.line2) == (a, b)
        assert row.clean_line1 is not None and row.clean_line2 is not None
        for result in (row.clean_line1, row.clean_line2):
            if result:
                assert result in (a or "") or result in (b or "")
    legacy = legacy_layout(df, "line1", "line2").collect()
    assert all(r.ArbAddress is not None and r.addrLine1 is not None and r.addrLine2 is not None
               for r in legacy)


ASCII_PIECES = [p for p in PIECES if p.isascii()]
ascii_line = st.one_of(st.none(), st.lists(st.sampled_from(ASCII_PIECES), max_size=8).map(" ".join))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ascii_line, ascii_line), min_size=1, max_size=40))
def test_cleaning_matches_sql_statement(spark, pairs):
    rows = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    con = duckdb.connect()
    con.execute("CREATE TABLE t(i INTEGER, line1 VARCHAR, line2 VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", rows)
    want = dict((i, (o1, o2)) for i, o1, o2 in
                con.execute(cleaning_steps_sql("t") + " SELECT i, out1, out2 FROM cleaned").fetchall())
    df = spark.createDataFrame(rows, "i int, line1 string, line2 string")
    got = {r.i: (r.clean_line1, r.clean_line2) for r in clean_addresses(df, "line1", "line2").collect()}
    assert got == want
