"""The contact quality reports restated in plain SQL for DuckDB.

Written from what each report means, over the same tables registered as
views, so that the Spark reports can be checked against them.
"""

from __future__ import annotations

from tidymail.functions.vocabulary import directional_abbreviations, street_type_abbreviations
from tidymail.plans.contacts_sql import (
    CONTACT_STEPS,
    DIRECTIONAL_WORDS_SQL,
    STREET_WORDS_SQL,
    WORD_RE,
    cleaning_steps_sql,
)

# Unicode white space, as one character class.
WHITE_SPACE_RE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                  r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")


def normalized(x: str) -> str:
    """Upper case, trimmed, inner white space runs made one space."""
    collapsed = f"regexp_replace(upper({x}), '{WHITE_SPACE_RE}', ' ', 'g')"
    return f"regexp_replace({collapsed}, '^ | $', '', 'g')"


_FLAGS = """
    (c1 <> r10_1 OR c2 <> r10_2) AS blanked,
    (r10_1 <> r11_1 OR r10_2 <> r11_2) AS dropped,
    (r11_1 <> r12_1 OR r11_2 <> r12_2) AS cut_att,
    (r12_1 <> r13_1 OR r12_2 <> r13_2) AS promoted,
    (r13_1 = '' AND r13_2 = '') AS fell_back"""

RULE_LABELS_SQL = CONTACT_STEPS + f"""
SELECT contact_id, loaded_at, rule_b AS step_b, rule_c AS step_c, {_FLAGS}
FROM cleaned"""

RULE_TOTALS_SQL = CONTACT_STEPS + f""", audited AS (
  SELECT account_no, rule_b, rule_c, {_FLAGS} FROM cleaned
), labels AS (
  SELECT account_no, rule_b AS rule FROM audited WHERE rule_b <> 'none'
  UNION ALL SELECT account_no, rule_c FROM audited WHERE rule_c <> 'none'
  UNION ALL SELECT account_no, 'R10' FROM audited WHERE blanked
  UNION ALL SELECT account_no, 'R11' FROM audited WHERE dropped
  UNION ALL SELECT account_no, 'R12' FROM audited WHERE cut_att
  UNION ALL SELECT account_no, 'R13' FROM audited WHERE promoted
  UNION ALL SELECT account_no, 'R14' FROM audited WHERE fell_back
)
SELECT account_no, rule, count(*) AS rows FROM labels GROUP BY account_no, rule"""

FALLBACK_ROWS_SQL = CONTACT_STEPS + """
SELECT contact_id, loaded_at, account_no, line1, line2 FROM cleaned
WHERE r13_1 = '' AND r13_2 = ''"""

CHANGE_RATE_SQL = CONTACT_STEPS + """
SELECT account_no, count(*) AS rows,
       sum(CASE WHEN out1 <> in1 OR out2 <> in2 THEN 1 ELSE 0 END) AS changed_rows,
       sum(CASE WHEN out1 <> in1 OR out2 <> in2 THEN 1 ELSE 0 END) / count(*) AS share
FROM cleaned GROUP BY account_no"""

LOST_NUMBERS_SQL = CONTACT_STEPS + """, runs AS (
  SELECT contact_id, loaded_at, out1, out2,
         list_concat(coalesce(regexp_extract_all(line1, '[0-9]+'), []),
                     coalesce(regexp_extract_all(line2, '[0-9]+'), [])) AS nums
  FROM cleaned
), lost AS (
  SELECT contact_id, loaded_at,
         list_filter(nums, lambda n: NOT contains(out1, n) AND NOT contains(out2, n)) AS gone
  FROM runs
)
SELECT contact_id, loaded_at,
       list_filter(gone, lambda n, i: list_position(gone, n) = i) AS lost
FROM lost WHERE len(gone) > 0"""

RECLEANED_SQL = f"""
WITH first_pass AS (
  {CONTACT_STEPS}
  SELECT contact_id, loaded_at, out1 AS c1, out2 AS c2 FROM cleaned
), second_pass AS (
  {cleaning_steps_sql("(SELECT contact_id, loaded_at, c1 AS line1, c2 AS line2 FROM first_pass)", "again_")}
  SELECT contact_id, loaded_at, line1 AS c1, line2 AS c2, out1 AS a1, out2 AS a2 FROM again_cleaned
)
SELECT * FROM second_pass WHERE a1 <> c1 OR a2 <> c2"""

COMMA_SPLIT_LOSS_SQL = CONTACT_STEPS + """, legacy AS (
  SELECT contact_id, loaded_at, out1 AS clean_line1, out2 AS clean_line2,
         coalesce(string_split(out1 || ',' || out2, ',')[1], '') AS "addrLine1",
         coalesce(string_split(out1 || ',' || out2, ',')[2], '') AS "addrLine2"
  FROM cleaned
)
SELECT * FROM legacy WHERE "addrLine1" <> clean_line1 OR "addrLine2" <> clean_line2"""

REMOVED_PREFIX_TOP_SQL = CONTACT_STEPS + f""", prefixes AS (
  SELECT {normalized("substr(in1, 1, length(in1) - length(out1))")} AS prefix
  FROM cleaned
  WHERE out1 <> '' AND length(out1) < length(in1) AND ends_with(in1, out1)
), counted AS (
  SELECT prefix, count(*) AS rows FROM prefixes WHERE prefix <> '' GROUP BY prefix
)
SELECT prefix, rows, CAST(row_number() OVER (ORDER BY rows DESC, prefix) AS INTEGER) AS rank
FROM counted ORDER BY rows DESC, prefix LIMIT 20"""


def _counts_sql(words_sql: str, abbreviations: dict[str, str]) -> str:
    pairs = ", ".join(f"('{w}', '{a}')" for w, a in abbreviations.items())
    lines = "SELECT line1 AS line FROM mail_contacts UNION ALL SELECT line2 FROM mail_contacts"
    return f"""
WITH words AS (
  SELECT unnest(list_filter(regexp_extract_all(upper(coalesce(line, '')), '{WORD_RE}'),
                            lambda w: list_contains({words_sql}, w))) AS word
  FROM ({lines})
), abbr(word, abbreviation) AS (VALUES {pairs})
SELECT w.word, count(*) AS occurrences, a.abbreviation
FROM words w JOIN abbr a USING (word) GROUP BY w.word, a.abbreviation"""


STREET_TYPE_COUNTS_SQL = _counts_sql(STREET_WORDS_SQL, street_type_abbreviations())
DIRECTIONAL_COUNTS_SQL = _counts_sql(DIRECTIONAL_WORDS_SQL, directional_abbreviations())

NORMALIZED_STEPS = CONTACT_STEPS + f""", normalized AS (
  SELECT *, {normalized("out1")} AS norm1, {normalized("out2")} AS norm2 FROM cleaned
)"""

DISTINCT_CLEANED_SQL = NORMALIZED_STEPS + """
SELECT norm1, norm2, count(*) AS rows, count(DISTINCT contact_id) AS contacts
FROM normalized GROUP BY norm1, norm2"""

SHARED_ACROSS_ACCOUNTS_SQL = NORMALIZED_STEPS + """
SELECT norm1, norm2, count(DISTINCT account_no) AS accounts, count(*) AS rows
FROM normalized WHERE regexp_matches(norm1, '[0-9]')
GROUP BY norm1, norm2 HAVING count(DISTINCT account_no) >= 2"""

EXACT_DISTINCT_LINES_SQL = NORMALIZED_STEPS + """
SELECT account_no, count(DISTINCT CASE WHEN norm1 <> '' THEN norm1 END) AS exact FROM normalized
GROUP BY account_no"""

RULE_TOTALS_OVERALL_SQL = "SELECT rule, sum(rows) AS rows FROM (" + RULE_TOTALS_SQL + ") GROUP BY rule"
