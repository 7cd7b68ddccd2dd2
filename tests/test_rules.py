import pytest
from pyspark.sql import functions as F

from tests.golden_cases import CASES, LEGACY_SPLITS, STEPS
from tidymail.operators.clean import clean_addresses, legacy_layout
from tidymail.operators.rules import cleaning_trace, tc


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(c, l1, l2) for c, l1, l2, _, _ in CASES]
    return spark.createDataFrame(rows, "case_id int, line1 string, line2 string")


def test_golden_cases(golden):
    got = {r.case_id: (r.clean_line1, r.clean_line2)
           for r in clean_addresses(golden, "line1", "line2").collect()}
    want = {c: (o1, o2) for c, _, _, o1, o2 in CASES}
    wrong = {c: (got[c], want[c]) for c in want if got[c] != want[c]}
    assert not wrong


def test_columns_kept_and_nulls_stay(golden):
    out = clean_addresses(golden, "LINE1", "Line2")
    assert out.columns == ["case_id", "line1", "line2", "clean_line1", "clean_line2"]
    rows = {r.case_id: r for r in out.collect()}
    assert rows[23].line1 is None and rows[23].line2 is None
    assert rows[45].line1 == "NULL"


def test_legacy_layout(golden):
    out = {r.case_id: r for r in legacy_layout(golden, "line1", "line2").collect()}
    for c, _, _, o1, o2 in CASES:
        want = LEGACY_SPLITS.get(c, (f"{o1},{o2}", o1, o2))
        got = (out[c].ArbAddress, out[c].addrLine1, out[c].addrLine2)
        assert got == want, c


def test_steps(golden):
    traced = cleaning_trace(golden, "line1", "line2").select(
        "case_id", tc("step_b").alias("b"), tc("step_c").alias("c"))
    got = {r.case_id: (r.b, r.c) for r in traced.collect()}
    for c, want in STEPS.items():
        assert got[c] == want, c


def test_result_name_clash(spark):
    df = spark.createDataFrame([("1 A ST", "", "x")], "line1 string, line2 string, CLEAN_LINE1 string")
    with pytest.raises(ValueError):
        clean_addresses(df, "line1", "line2")


def test_missing_column(spark):
    df = spark.createDataFrame([("1 A ST", "")], "line1 string, line2 string")
    with pytest.raises(ValueError):
        clean_addresses(df, "line1", "address2")


def test_unrelated_addr1_column_passes(spark):
    df = spark.createDataFrame([("9", "1 A ST", "")], "Addr1 string, line1 string, line2 string")
    row = clean_addresses(df, "line1", "line2").collect()[0]
    assert row.Addr1 == "9" and row.clean_line1 == "1 A ST"


def test_plan_is_narrow_and_small_under_filter(golden):
    out = clean_addresses(golden, "line1", "line2")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    base = len(out._jdf.queryExecution().optimizedPlan().toString())
    filtered = out.filter(F.col("clean_line1").startswith("1"))
    grown = len(filtered._jdf.queryExecution().optimizedPlan().toString())
    assert grown < base * 1.5
