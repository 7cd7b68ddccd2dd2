"""The fourteen cleaning rules, as a chain of narrow projections.

The rules take two free-text address lines and return a cleaned pair:

* Step A chooses the working lines (R1, R2).
* Step B cleans the primary line; the first matching rule of R3 to R7 wins.
* Step C adds text from the secondary line (R8, R9) unless R3 already did.
* Step D finishes the pair; R10 to R14 all run, in order.

The rules trim and never rewrite: kept text keeps its case and spacing, and
every non-empty result is a substring of an input line.  Some behaviours look
surprising but are deliberate, because existing consumers depend on them:

* a compass word disables trimming in R3 and R5 (the line is kept whole);
* numbers and street types are located by plain substring search, so the last
  number may be found inside an earlier one, ``Ave`` does not match ``AVE`` and
  ``ST`` is found inside ``STORE``;
* ``PO BOX`` and `` ATT `` are exact, case-sensitive literals;
* R12 runs before R13, so cleaning is not idempotent.

``cleaning_trace`` adds every intermediate state as a column, so that audits
and per-rule reports read the same computation as ``clean_addresses``.
Everything is a built-in expression: one narrow stage, no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymail.functions import features as fx
from tidymail.functions.vocabulary import directional_words, street_type_words

# Prefix of the working columns added by ``cleaning_trace``.
TRACE_PREFIX = "_tm_"

# Rule labels of steps B and C, as reported by audits.
STEP_B_LABELS = ("R3a", "R3b", "R4", "R5", "R6", "R7a", "R7b")
STEP_C_LABELS = ("R8", "R9")
NO_RULE = "none"


def t(name: str) -> str:
    """Name of a working column."""
    return TRACE_PREFIX + name


def tc(name: str) -> Column:
    """A working column."""
    return F.col(t(name))


def _check_free(df: DataFrame) -> None:
    clash = [c for c in df.columns if c.startswith(TRACE_PREFIX)]
    if clash:
        raise ValueError(f"input columns {clash} use the reserved prefix {TRACE_PREFIX!r}")


# Each stage below is SQL text over the working columns: the optimizer sees
# the same expressions as with the Column API, and building the plan costs one
# parse per stage instead of thousands of calls into the JVM.

def _q(name: str) -> str:
    return f"`{t(name)}`"


def _lit(text: str) -> str:
    return fx.sql_string(text)


def _features(side: str, line: str) -> list[str]:
    """Digit runs and PO box position of the working line ``line`` (side p or s)."""
    return [
        f"coalesce(regexp_extract_all({_q(line)}, {_lit(fx.DIGITS_PATTERN)}, 0), "
        f"CAST(array() AS array<string>)) AS {_q(side + '_nums')}",
        f"instr({_q(line)}, {_lit(fx.PO_BOX)}) AS {_q(side + '_box')}",
    ]


def _words(side: str, line: str) -> str:
    # Words are only split for lines that have a digit: no rule looks at the
    # words of a digit-free line.
    return (f"CASE WHEN size({_q(side + '_nums')}) > 0 THEN regexp_extract_all(upper({_q(line)}), "
            f"{_lit(fx.WORD_PATTERN)}, 0) END AS {_q(side + '_words')}")


def _word_sets(side: str) -> list[str]:
    words = _q(side + "_words")
    streets = fx.sql_set(street_type_words())
    compass = fx.sql_set(directional_words())
    return [f"filter({words}, w -> w IN {streets}) AS {_q(side + '_types')}",
            f"get(filter({words}, w -> w IN {compass}), 0) AS {_q(side + '_dir')}"]


def _step_b_sql() -> str:
    """Rules R3 to R7 as one CASE over a struct (rule, b1, b2); the first match wins.

    CASE evaluates its branches lazily, so the costlier tests (the
    numbered-street test in particular) only run on rows that reach them.
    """
    pri, sec = _q("pri"), _q("sec")
    p_last, p_first = f"try_element_at({_q('p_nums')}, -1)", f"get({_q('p_nums')}, 0)"
    s_last = f"try_element_at({_q('s_nums')}, -1)"
    p_type = f"coalesce(size({_q('p_types')}) > 0, false)"
    s_type = f"coalesce(size({_q('s_types')}) > 0, false)"

    def result(rule: str, b1: str, b2: str = "''") -> str:
        return f"named_struct('rule', {rule}, 'b1', {b1}, 'b2', {b2})"

    box_from_pri = f"substr({pri}, {_q('p_box')})"
    r3 = (f"{_q('p_box')} > 0 AND {_q('s_box')} = 0 AND size({_q('s_nums')}) > 0 AND {s_type}")
    r3_rule = f"CASE WHEN {_q('s_dir')} IS NOT NULL THEN 'R3a' ELSE 'R3b' END"
    r3_line = f"CASE WHEN {_q('s_dir')} IS NOT NULL THEN {sec} ELSE substr({sec}, instr({sec}, {s_last})) END"
    return f"""CASE
      WHEN size({_q('p_nums')}) = 0 THEN {result(_lit(NO_RULE), "''")}
      WHEN {r3} THEN {result(r3_rule, r3_line, box_from_pri)}
      WHEN {_q('p_box')} > 0 THEN {result("'R4'", box_from_pri)}
      WHEN {_q('p_dir')} IS NOT NULL THEN {result("'R5'", pri)}
      WHEN {p_type} AND {fx.numbered_street_sql(t('pri'))}
        THEN {result("'R6'", f"substr({pri}, instr({pri}, {p_first}))")}
      WHEN {p_type} AND instr({pri}, {p_last}) < instr({pri}, get({_q('p_types')}, 0))
        THEN {result("'R7a'", f"substr({pri}, instr({pri}, {p_last}))")}
      WHEN {p_type} THEN {result("'R7b'", f"substr({pri}, instr({pri}, {p_first}))")}
      ELSE {result(_lit(NO_RULE), "''")}
    END AS {_q('b')}"""


def _step_c_sql() -> str:
    """Rules R8 and R9 as one CASE over a struct (rule, c1, c2).

    The candidate goes to the first line if step B left it empty, otherwise
    to the second.
    """
    sec, b1, b2 = _q("sec"), _q("b1"), _q("b2")
    runs = f"size({_q('s_nums')}) > 0 AND {b2} = ''"
    s_first, s_last = f"get({_q('s_nums')}, 0)", f"try_element_at({_q('s_nums')}, -1)"

    def place(rule: str, candidate: str) -> str:
        return (f"named_struct('rule', '{rule}', 'c1', CASE WHEN {b1} = '' THEN {candidate} ELSE {b1} END, "
                f"'c2', CASE WHEN {b1} = '' THEN '' ELSE {candidate} END)")

    return f"""CASE
      WHEN {runs} AND {_q('s_box')} > 0 AND {_q('s_box')} < instr({sec}, {s_first})
        THEN {place('R8', f"substr({sec}, {_q('s_box')})")}
      WHEN {runs} AND coalesce(size({_q('s_types')}) > 0, false)
        THEN {place('R9', f"substr({sec}, instr({sec}, {s_last}))")}
      ELSE named_struct('rule', {_lit(NO_RULE)}, 'c1', {b1}, 'c2', {b2})
    END AS {_q('c')}"""


def cleaning_trace(df: DataFrame, line1: Column | str, line2: Column | str) -> DataFrame:
    """Append every intermediate state of the cleaning as working columns.

    Working columns (see ``t``): in1, in2, pri, sec, step_b, b1, b2, step_c,
    c1, c2, r10_1, r10_2, r11_1, r11_2, r12_1, r12_2, r13_1, r13_2, out1, out2.
    Each stage is its own projection, so shared features are computed once.
    """
    _check_free(df)
    l1 = F.col(line1) if isinstance(line1, str) else line1
    l2 = F.col(line2) if isinstance(line2, str) else line2
    letters = _lit(fx.LETTERS_PATTERN)

    # Step A.  Null lines read as empty strings.
    staged = df.select("*", F.coalesce(l1, F.lit("")).alias(t("in1")),
                       F.coalesce(l2, F.lit("")).alias(t("in2")))
    stages = [
        # R1: the first line if it has a digit, otherwise the second.
        [f"CASE WHEN {_q('in1')} RLIKE {_lit(fx.DIGITS_PATTERN)} THEN {_q('in1')} ELSE {_q('in2')} END "
         f"AS {_q('pri')}"],
        # R2: the second line, or empty when it equals the primary ignoring case.
        [f"CASE WHEN upper({_q('pri')}) = upper({_q('in2')}) THEN '' ELSE {_q('in2')} END AS {_q('sec')}"],
        _features("p", "pri") + _features("s", "sec"),
        [_words("p", "pri"), _words("s", "sec")],
        _word_sets("p") + _word_sets("s"),
        # Step B.
        [_step_b_sql()],
        [f"{_q('b')}.rule AS {_q('step_b')}", f"{_q('b')}.b1 AS {_q('b1')}", f"{_q('b')}.b2 AS {_q('b2')}"],
        # Step C.
        [_step_c_sql()],
        [f"{_q('c')}.rule AS {_q('step_c')}", f"{_q('c')}.c1 AS {_q('c1')}", f"{_q('c')}.c2 AS {_q('c2')}"],
        # Step D: every rule runs, in order, on the result of the one before.
        # R10: blank a first line with no letter; the second is not checked.
        [f"CASE WHEN {_q('c1')} RLIKE {letters} THEN {_q('c1')} ELSE '' END AS {_q('r10_1')}",
         f"{_q('c2')} AS {_q('r10_2')}"],
        # R11: drop a second line equal to the first ignoring case, or contained in it.
        [f"{_q('r10_1')} AS {_q('r11_1')}",
         f"CASE WHEN upper({_q('r10_1')}) = upper({_q('r10_2')}) OR ({_q('r10_2')} <> '' "
         f"AND contains({_q('r10_1')}, {_q('r10_2')})) THEN '' ELSE {_q('r10_2')} END AS {_q('r11_2')}"],
        # R12: cut the first line before " ATT ".
        [f"substring_index({_q('r11_1')}, {_lit(fx.ATTENTION)}, 1) AS {_q('r12_1')}",
         f"{_q('r11_2')} AS {_q('r12_2')}"],
        # R13: promote the second line when the first is empty.
        [f"CASE WHEN {_q('r12_1')} = '' AND {_q('r12_2')} <> '' THEN {_q('r12_2')} ELSE {_q('r12_1')} END "
         f"AS {_q('r13_1')}",
         f"CASE WHEN {_q('r12_1')} = '' AND {_q('r12_2')} <> '' THEN '' ELSE {_q('r12_2')} END AS {_q('r13_2')}"],
        # R14: when nothing is left, return the inputs in their original places.
        [f"CASE WHEN {_q('r13_1')} = '' AND {_q('r13_2')} = '' THEN {_q('in1')} ELSE {_q('r13_1')} END "
         f"AS {_q('out1')}",
         f"CASE WHEN {_q('r13_1')} = '' AND {_q('r13_2')} = '' THEN {_q('in2')} ELSE {_q('r13_2')} END "
         f"AS {_q('out2')}"],
    ]
    for stage in stages:
        staged = staged.selectExpr("*", *stage)
    return staged


def drop_trace(df: DataFrame) -> DataFrame:
    """Remove the working columns of ``cleaning_trace``."""
    return df.drop(*[c for c in df.columns if c.startswith(TRACE_PREFIX)])


def seal(df: DataFrame, keep: list[Column | str], results: list[Column]) -> DataFrame:
    """Project ``keep`` and ``results``, emitting the results through a one-row generator.

    Catalyst does not push a filter on generator output below the generator,
    so a later filter on a result stays a small predicate on top instead of
    being expanded into a copy of every rule it depends on.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*results))))


def clean_pair(df: DataFrame, line1: Column | str, line2: Column | str,
               out1: str, out2: str) -> DataFrame:
    """Append the cleaned pair as ``out1`` and ``out2``, keeping all input columns."""
    traced = cleaning_trace(df, line1, line2)
    return seal(traced, [F.col(f"`{c}`") for c in df.columns],
                [tc("out1").alias(out1), tc("out2").alias(out2)])
