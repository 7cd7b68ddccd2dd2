"""The corrected cleaning mode on made-up lines, and its invariants on real tables."""

from pyspark.sql import functions as F

from tidymail.operators.corrected import corrected_clean
from tidymail.plans import contacts

# Made-up address pairs: (line1, line2, fixed_line1, fixed_line2).
CASES = [
    ("ACME CORP 123 MAIN ST", "", "123 MAIN ST", ""),
    ("125 MAIN ST APT 5", "", "125 MAIN ST APT 5", ""),
    ("ACME 100 42ND STREET", "", "100 42ND STREET", ""),
    ("ACME CORP 500 N MAIN ST", "", "500 N MAIN ST", ""),
    ("Dept 7 450 Oak Ave", "", "450 Oak Ave", ""),
    ("STORE 7 450 OAK ST", "", "450 OAK ST", ""),
    ("acme po box 77", "", "po box 77", ""),
    ("ACME P.O. BOX 77", "", "P.O. BOX 77", ""),
    ("123 MAIN ST PO BOX 9", "", "123 MAIN ST", "PO BOX 9"),
    ("123 MAIN ST", "88 OAK AVE STE 9", "123 MAIN ST", "88 OAK AVE STE 9"),
    ("123 MAIN ST Attn: Billing", "", "123 MAIN ST", ""),
    ("PO BOX 77", "ACME 250 W ELM RD", "250 W ELM RD", "PO BOX 77"),
    ("123 MAIN ST", "Acme 123 Main St", "123 MAIN ST", ""),
    ("PO BOX 77", "PO BOX 7", "PO BOX 77", "PO BOX 7"),
    ("ACME CORP", "BILLING", "ACME CORP", "BILLING"),
    (None, None, "", ""),
    ("HIGHWAY 61", "", "HIGHWAY 61", ""),
    ("ACME 123 1/2 MAIN ST", "", "123 1/2 MAIN ST", ""),
    ("100-110 MAIN ST", "", "100-110 MAIN ST", ""),
    ("123 BROADWAY", "PO BOX 9", "123 BROADWAY", "PO BOX 9"),
    ("PO BOX 9", "123 BROADWAY", "123 BROADWAY", "PO BOX 9"),
    ("HIGHWAY 61", "PO BOX 9", "HIGHWAY 61", "PO BOX 9"),
    ("ACME ATTN BOB 123 MAIN ST", "PO BOX 5", "123 MAIN ST", "PO BOX 5"),
    ("C/O BOB 12 OAK AVE", "APT 4", "12 OAK AVE", "APT 4"),
    ("APT 4", "12 OAK AVE", "12 OAK AVE", "APT 4"),
    ("ACME UNIT 4, 12 OAK AVE", "", "UNIT 4, 12 OAK AVE", ""),
    ("ACME 12 OAK AVE PO BOX 5", "APT 4", "12 OAK AVE PO BOX 5", "APT 4"),
    ("123 BROADWAY PO BOX 9", "", "123 BROADWAY", "PO BOX 9"),
    ("PO BOX 9 123 MAIN ST", "", "123 MAIN ST", "PO BOX 9"),
    ("ACME 123 W 5 ST", "", "123 W 5 ST", ""),
    ("ONE MICROSOFT WAY", "STE 5", "ONE MICROSOFT WAY", "STE 5"),
    ("ONE MICROSOFT WAY", "PO BOX 5", "ONE MICROSOFT WAY", "PO BOX 5"),
    ("BLDG 7 123 MAIN ST", "", "BLDG 7 123 MAIN ST", ""),
    ("5TH FLOOR, 123 MAIN ST", "", "5TH FLOOR, 123 MAIN ST", ""),
    ("LOT 7 45 HILL RD", "", "LOT 7 45 HILL RD", ""),
    ("STONE ONEIDA CO 12 OAK AVE", "", "12 OAK AVE", ""),
]


def test_corrected_cases(spark):
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _, _) in enumerate(CASES)],
                               "i int, line1 string, line2 string")
    got = {r.i: (r.fixed_line1, r.fixed_line2) for r in corrected_clean(df, "line1", "line2").collect()}
    for i, (_, _, want1, want2) in enumerate(CASES):
        assert got[i] == (want1, want2), CASES[i]


def test_invariants_on_table(spark, tables_01):
    df = contacts.corrected_clean_addresses(spark, tables_01)
    rows = df.collect()
    assert len(rows) == spark.read.parquet(f"{tables_01}/mail_contacts.parquet").count()
    for r in rows:
        assert r.clean_line1 is not None and r.clean_line2 is not None
        for out in (r.clean_line1, r.clean_line2):
            if out:
                assert out in (r.line1 or "") or out in (r.line2 or ""), r
    assert df.where(F.col("clean_line1") == "").count() < len(rows)
