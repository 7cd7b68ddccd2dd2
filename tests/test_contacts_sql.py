"""Each contact cleaning job agrees with its plain-SQL statement on real tables."""

import pytest

from tests.compare import assert_same
from tidymail.plans import contacts as q
from tidymail.plans import contacts_sql as s

PAIRS = [
    (q.clean_addresses, s.CLEANED_CONTACTS_SQL),
    (q.clean_addresses_legacy, s.LEGACY_LAYOUT_SQL),
    (q.choose_primary, s.PRIMARY_LINE_SQL),
    (q.drop_repeated_line, s.WORKING_LINES_SQL),
    (q.street_before_po_box, s.STREET_BEFORE_PO_BOX_SQL),
    (q.trim_to_po_box, s.TRIM_TO_PO_BOX_SQL),
    (q.keep_directional_line, s.KEEP_DIRECTIONAL_LINE_SQL),
    (q.trim_numbered_street, s.TRIM_NUMBERED_STREET_SQL),
    (q.trim_named_street, s.TRIM_NAMED_STREET_SQL),
    (q.secondary_po_box, s.SECONDARY_PO_BOX_SQL),
    (q.secondary_street, s.SECONDARY_STREET_SQL),
    (q.blank_letterless_line, s.BLANK_LETTERLESS_LINE_SQL),
    (q.drop_contained_line, s.DROP_CONTAINED_LINE_SQL),
    (q.strip_attention, s.STRIP_ATTENTION_SQL),
    (q.promote_second_line, s.PROMOTE_SECOND_LINE_SQL),
    (q.fall_back_to_input, s.FALL_BACK_TO_INPUT_SQL),
    (q.pack_lines_view, s.PACKED_LINES_SQL),
    (q.unpack_lines_view, s.UNPACKED_LINES_SQL),
    (q.fill_nulls, s.NULL_AS_EMPTY_SQL),
    (q.extract_numbers, s.DIGIT_RUNS_SQL),
    (q.has_letters, s.LETTER_FLAGS_SQL),
    (q.find_street_types, s.STREET_TYPE_WORDS_SQL),
    (q.find_directional, s.FIRST_DIRECTIONAL_SQL),
    (q.locate_po_box, s.PO_BOX_POSITIONS_SQL),
    (q.is_numbered_street, s.NUMBERED_STREET_FLAGS_SQL),
    (q.trim_to_anchor, s.LAST_NUMBER_CUT_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, tables_01, job, sql):
    assert_same(job(spark, tables_01), sql, tables_01)


def test_odd_rows(spark, data_dir):
    odd = f"{data_dir}/odd"
    assert_same(q.clean_addresses(spark, odd), s.CLEANED_CONTACTS_SQL, odd)
