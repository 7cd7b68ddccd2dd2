"""The contact cleaning jobs restated in plain SQL for DuckDB.

These statements describe what the jobs in ``contacts`` and ``reports``
return, written directly from the rules rather than from the Spark code, so
the two can be compared on the same tables (registered as views under their
table names).  They are checks of the Spark jobs, not a second engine.
"""

from __future__ import annotations

import re

from tidymail.functions.vocabulary import directional_words, street_type_words


def _list(words: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"'{w}'" for w in words) + "]"


STREET_WORDS_SQL = _list(street_type_words())
DIRECTIONAL_WORDS_SQL = _list(directional_words())
WORD_RE = r"[\p{L}\p{Nd}_]+"
PIECE_RE = r"[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_]+"


_STEP_NAMES = ("src", "step_a2", "step_a", "feats", "step_b2", "step_b", "step_c3", "step_c2",
               "step_c", "r10", "r11", "r12", "r13", "cleaned")


def cleaning_steps_sql(source: str, prefix: str = "") -> str:
    """WITH clauses that clean ``source``(line1, line2); the last one is ``cleaned``.

    ``prefix`` is put before every clause name, so that two cleanings can be
    chained in one statement.
    """
    sql = _steps_sql(source)
    if prefix:
        for name in _STEP_NAMES:
            sql = re.sub(rf"\b{name}\b(?= AS \(|\n|$)", prefix + name, sql)
            sql = re.sub(rf"FROM {name}\b", f"FROM {prefix}{name}", sql)
    return sql


def _steps_sql(source: str) -> str:
    words = f"regexp_extract_all(upper(@), '{WORD_RE}')"
    return f"""
WITH src AS (
  SELECT *, coalesce(line1, '') AS in1, coalesce(line2, '') AS in2 FROM {source}
), step_a AS (
  SELECT *, CASE WHEN regexp_matches(in1, '[0-9]') THEN in1 ELSE in2 END AS pri FROM src
), step_a2 AS (
  SELECT *, CASE WHEN upper(pri) = upper(in2) THEN '' ELSE in2 END AS sec FROM step_a
), feats AS (
  SELECT *,
    regexp_extract_all(pri, '[0-9]+') AS p_nums,
    regexp_extract_all(sec, '[0-9]+') AS s_nums,
    list_filter({words.replace('@', 'pri')}, lambda w: list_contains({STREET_WORDS_SQL}, w)) AS p_types,
    list_filter({words.replace('@', 'pri')}, lambda w: list_contains({DIRECTIONAL_WORDS_SQL}, w))[1] AS p_dir,
    list_filter({words.replace('@', 'sec')}, lambda w: list_contains({STREET_WORDS_SQL}, w)) AS s_types,
    list_filter({words.replace('@', 'sec')}, lambda w: list_contains({DIRECTIONAL_WORDS_SQL}, w))[1] AS s_dir,
    strpos(pri, 'PO BOX') AS p_box,
    strpos(sec, 'PO BOX') AS s_box,
    NOT regexp_matches(
      regexp_replace(
        array_to_string(list_filter(regexp_extract_all(upper(pri), '{PIECE_RE}'),
                                    lambda q: NOT list_contains({STREET_WORDS_SQL}, q)), ''),
        'ST|ND|RD|TH', '', 'g'),
      '[A-z]') AS p_numbered
  FROM step_a2
), step_b AS (
  SELECT *,
    CASE
      WHEN len(p_nums) = 0 THEN 'none'
      WHEN p_box > 0 AND s_box = 0 AND len(s_nums) > 0 AND len(s_types) > 0
        THEN CASE WHEN s_dir IS NOT NULL THEN 'R3a' ELSE 'R3b' END
      WHEN p_box > 0 THEN 'R4'
      WHEN p_dir IS NOT NULL THEN 'R5'
      WHEN len(p_types) > 0 AND p_numbered THEN 'R6'
      WHEN len(p_types) > 0 AND strpos(pri, p_nums[-1]) < strpos(pri, p_types[1]) THEN 'R7a'
      WHEN len(p_types) > 0 THEN 'R7b'
      ELSE 'none'
    END AS rule_b
  FROM feats
), step_b2 AS (
  SELECT *,
    CASE rule_b
      WHEN 'R3a' THEN sec
      WHEN 'R3b' THEN substr(sec, strpos(sec, s_nums[-1]))
      WHEN 'R4' THEN substr(pri, p_box)
      WHEN 'R5' THEN pri
      WHEN 'R6' THEN substr(pri, strpos(pri, p_nums[1]))
      WHEN 'R7a' THEN substr(pri, strpos(pri, p_nums[-1]))
      WHEN 'R7b' THEN substr(pri, strpos(pri, p_nums[1]))
      ELSE ''
    END AS b1,
    CASE WHEN rule_b IN ('R3a', 'R3b') THEN substr(pri, p_box) ELSE '' END AS b2
  FROM step_b
), step_c AS (
  SELECT *,
    CASE
      WHEN len(s_nums) > 0 AND b2 = '' AND s_box > 0 AND s_box < strpos(sec, s_nums[1]) THEN 'R8'
      WHEN len(s_nums) > 0 AND b2 = '' AND len(s_types) > 0 THEN 'R9'
      ELSE 'none'
    END AS rule_c
  FROM step_b2
), step_c2 AS (
  SELECT *,
    CASE rule_c WHEN 'R8' THEN substr(sec, s_box)
                WHEN 'R9' THEN substr(sec, strpos(sec, s_nums[-1])) END AS cand
  FROM step_c
), step_c3 AS (
  SELECT *,
    CASE WHEN rule_c = 'none' THEN b1 WHEN b1 = '' THEN cand ELSE b1 END AS c1,
    CASE WHEN rule_c = 'none' THEN b2 WHEN b1 = '' THEN '' ELSE cand END AS c2
  FROM step_c2
), r10 AS (
  SELECT *, CASE WHEN regexp_matches(c1, '[A-z]') THEN c1 ELSE '' END AS r10_1, c2 AS r10_2
  FROM step_c3
), r11 AS (
  SELECT *, r10_1 AS r11_1,
    CASE WHEN upper(r10_1) = upper(r10_2) OR (r10_2 <> '' AND contains(r10_1, r10_2)) THEN ''
         ELSE r10_2 END AS r11_2
  FROM r10
), r12 AS (
  SELECT *,
    CASE WHEN strpos(r11_1, ' ATT ') > 0 THEN substr(r11_1, 1, strpos(r11_1, ' ATT ') - 1)
         ELSE r11_1 END AS r12_1,
    r11_2 AS r12_2
  FROM r11
), r13 AS (
  SELECT *,
    CASE WHEN r12_1 = '' AND r12_2 <> '' THEN r12_2 ELSE r12_1 END AS r13_1,
    CASE WHEN r12_1 = '' AND r12_2 <> '' THEN '' ELSE r12_2 END AS r13_2
  FROM r12
), cleaned AS (
  SELECT *,
    CASE WHEN r13_1 = '' AND r13_2 = '' THEN in1 ELSE r13_1 END AS out1,
    CASE WHEN r13_1 = '' AND r13_2 = '' THEN in2 ELSE r13_2 END AS out2
  FROM r13
)"""


CONTACT_STEPS = cleaning_steps_sql("mail_contacts")

CLEANED_CONTACTS_SQL = CONTACT_STEPS + """
SELECT contact_id, loaded_at, line1, line2, out1 AS clean_line1, out2 AS clean_line2 FROM cleaned"""

LEGACY_LAYOUT_SQL = CONTACT_STEPS + """
SELECT contact_id, loaded_at, line1, line2, out1 || ',' || out2 AS "ArbAddress",
       coalesce(string_split(out1 || ',' || out2, ',')[1], '') AS "addrLine1",
       coalesce(string_split(out1 || ',' || out2, ',')[2], '') AS "addrLine2"
FROM cleaned"""

PRIMARY_LINE_SQL = CONTACT_STEPS + "\nSELECT contact_id, loaded_at, pri FROM cleaned"

WORKING_LINES_SQL = CONTACT_STEPS + "\nSELECT contact_id, loaded_at, pri, sec FROM cleaned"


def _fired_sql(rule_col: str, labels: tuple[str, ...], first: str, second: str,
               branch: bool = False) -> str:
    cond = f"{rule_col} IN ({', '.join(repr(x) for x in labels)})"
    branch_col = f", CASE WHEN {cond} THEN substr({rule_col}, 3, 1) END AS branch" if branch else ""
    return CONTACT_STEPS + f"""
SELECT contact_id, loaded_at, {cond} AS fires{branch_col},
       CASE WHEN {cond} THEN {first} END AS out1, CASE WHEN {cond} THEN {second} END AS out2
FROM cleaned"""


STREET_BEFORE_PO_BOX_SQL = _fired_sql("rule_b", ("R3a", "R3b"), "b1", "b2")
TRIM_TO_PO_BOX_SQL = _fired_sql("rule_b", ("R4",), "b1", "b2")
KEEP_DIRECTIONAL_LINE_SQL = _fired_sql("rule_b", ("R5",), "b1", "b2")
TRIM_NUMBERED_STREET_SQL = _fired_sql("rule_b", ("R6",), "b1", "b2")
TRIM_NAMED_STREET_SQL = _fired_sql("rule_b", ("R7a", "R7b"), "b1", "b2", branch=True)
SECONDARY_PO_BOX_SQL = _fired_sql("rule_c", ("R8",), "c1", "c2")
SECONDARY_STREET_SQL = _fired_sql("rule_c", ("R9",), "c1", "c2")


def _before_after_sql(before: tuple[str, str], after: tuple[str, str]) -> str:
    return CONTACT_STEPS + f"""
SELECT contact_id, loaded_at, {before[0]} AS before1, {before[1]} AS before2,
       {after[0]} AS after1, {after[1]} AS after2
FROM cleaned"""


BLANK_LETTERLESS_LINE_SQL = _before_after_sql(("c1", "c2"), ("r10_1", "r10_2"))
DROP_CONTAINED_LINE_SQL = _before_after_sql(("r10_1", "r10_2"), ("r11_1", "r11_2"))
STRIP_ATTENTION_SQL = _before_after_sql(("r11_1", "r11_2"), ("r12_1", "r12_2"))
PROMOTE_SECOND_LINE_SQL = _before_after_sql(("r12_1", "r12_2"), ("r13_1", "r13_2"))
FALL_BACK_TO_INPUT_SQL = _before_after_sql(("r13_1", "r13_2"), ("out1", "out2"))

PACKED_LINES_SQL = CONTACT_STEPS + """
SELECT contact_id, loaded_at, out1 AS clean_line1, out2 AS clean_line2, out1 || ',' || out2 AS packed
FROM cleaned"""

UNPACKED_LINES_SQL = CONTACT_STEPS + """
SELECT contact_id, loaded_at, out1 || ',' || out2 AS packed,
       coalesce(string_split(out1 || ',' || out2, ',')[1], '') AS "addrLine1",
       coalesce(string_split(out1 || ',' || out2, ',')[2], '') AS "addrLine2"
FROM cleaned"""

# Features of the raw lines.
NULL_AS_EMPTY_SQL = """
SELECT contact_id, loaded_at, coalesce(line1, '') AS in1, coalesce(line2, '') AS in2
FROM mail_contacts"""

DIGIT_RUNS_SQL = """
SELECT contact_id, loaded_at,
       coalesce(regexp_extract_all(line1, '[0-9]+'), []) AS numbers1,
       coalesce(regexp_extract_all(line2, '[0-9]+'), []) AS numbers2
FROM mail_contacts"""

LETTER_FLAGS_SQL = """
SELECT contact_id, loaded_at,
       coalesce(regexp_matches(line1, '[A-z]'), false) AS letters1,
       coalesce(regexp_matches(line2, '[A-z]'), false) AS letters2
FROM mail_contacts"""

STREET_TYPE_WORDS_SQL = f"""
SELECT contact_id, loaded_at,
  list_filter(regexp_extract_all(upper(coalesce(line1, '')), '{WORD_RE}'),
              lambda w: list_contains({STREET_WORDS_SQL}, w)) AS types1,
  list_filter(regexp_extract_all(upper(coalesce(line2, '')), '{WORD_RE}'),
              lambda w: list_contains({STREET_WORDS_SQL}, w)) AS types2
FROM mail_contacts"""

FIRST_DIRECTIONAL_SQL = f"""
SELECT contact_id, loaded_at,
  list_filter(regexp_extract_all(upper(line1), '{WORD_RE}'),
              lambda w: list_contains({DIRECTIONAL_WORDS_SQL}, w))[1] AS dir1,
  list_filter(regexp_extract_all(upper(line2), '{WORD_RE}'),
              lambda w: list_contains({DIRECTIONAL_WORDS_SQL}, w))[1] AS dir2
FROM mail_contacts"""

PO_BOX_POSITIONS_SQL = """
SELECT contact_id, loaded_at,
       CAST(coalesce(strpos(line1, 'PO BOX'), 0) AS BIGINT) AS box_pos1,
       CAST(coalesce(strpos(line2, 'PO BOX'), 0) AS BIGINT) AS box_pos2
FROM mail_contacts"""


def _numbered(x: str) -> str:
    return f"""NOT regexp_matches(regexp_replace(array_to_string(list_filter(
        regexp_extract_all(upper(coalesce({x}, '')), '{PIECE_RE}'),
        lambda q: NOT list_contains({STREET_WORDS_SQL}, q)), ''), 'ST|ND|RD|TH', '', 'g'), '[A-z]')"""


NUMBERED_STREET_FLAGS_SQL = f"""
SELECT contact_id, loaded_at, {_numbered('line1')} AS numbered1, {_numbered('line2')} AS numbered2
FROM mail_contacts"""

LAST_NUMBER_CUT_SQL = """
SELECT contact_id, loaded_at, anchor1,
       CASE WHEN anchor1 IS NOT NULL THEN substr(line1, strpos(line1, anchor1)) END AS trimmed1
FROM (SELECT *, regexp_extract_all(line1, '[0-9]+')[-1] AS anchor1 FROM mail_contacts)"""
