"""Contact quality reports agree with plain SQL, or with exact answers."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_rows
from tidymail.functions.vocabulary import directional_pairs, street_type_pairs
from tidymail.plans import reports as r
from tidymail.plans import reports_sql as s

PAIRS = [
    (r.rule_audit, s.RULE_LABELS_SQL),
    (r.rule_totals_by_account, s.RULE_TOTALS_SQL),
    (r.fallback_rows, s.FALLBACK_ROWS_SQL),
    (r.change_rate_by_account, s.CHANGE_RATE_SQL),
    (r.dropped_numbers, s.LOST_NUMBERS_SQL),
    (r.repeat_cleaning_changes, s.RECLEANED_SQL),
    (r.comma_split_loss, s.COMMA_SPLIT_LOSS_SQL),
    (r.removed_prefix_top, s.REMOVED_PREFIX_TOP_SQL),
    (r.street_type_counts, s.STREET_TYPE_COUNTS_SQL),
    (r.directional_counts, s.DIRECTIONAL_COUNTS_SQL),
    (r.distinct_cleaned_addresses, s.DISTINCT_CLEANED_SQL),
    (r.shared_addresses_across_accounts, s.SHARED_ACROSS_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, tables_01, job, sql):
    assert_same(job(spark, tables_01), sql, tables_01)


def test_approx_distinct_within_bounds(spark, tables_01):
    exact = dict(duckdb_rows(s.EXACT_DISTINCT_LINES_SQL, tables_01))
    est = {a: d for a, d in r.approx_distinct_lines_by_account(spark, tables_01).collect()}
    assert set(est) == set(exact)
    for account, n in exact.items():
        if n <= 10:
            assert est[account] == n
        else:
            assert abs(est[account] - n) <= 0.1 * n


def test_quantiles_are_close_ranks(spark, tables_01):
    lengths = {}
    df = r._cleaned(spark, tables_01, "account_no").select("account_no", F.length("clean_line1"))
    for account, n in df.collect():
        lengths.setdefault(account, []).append(n)
    got = r.approx_line_length_quantiles(spark, tables_01).collect()
    assert len(got) == len(lengths)
    for account, rows, p50, p95 in got:
        values = sorted(lengths[account])
        assert rows == len(values)
        for q, v in ((0.5, p50), (0.95, p95)):
            assert v in values
            lo = values.index(v)
            hi = len(values) - 1 - values[::-1].index(v)
            target = q * rows
            assert lo - 0.01 * rows - 1 <= target <= hi + 0.01 * rows + 1


def _std_python(line: str) -> str:
    street = dict(street_type_pairs())
    compass = dict(directional_pairs())
    out = []
    for piece in re.findall(r"[^\W]+|[\W]+", line):
        up = piece.upper()
        out.append(street.get(up) or compass.get(up) or piece)
    return "".join(out)


def test_rule_totals_skip_none_and_sum(spark, tables_01):
    totals = Counter()
    for _, rule, rows in r.rule_totals_by_account(spark, tables_01).collect():
        totals[rule] += rows
    assert "none" not in totals and all(v > 0 for v in totals.values())
