"""The jobs over current addresses restated in plain SQL for DuckDB."""

from __future__ import annotations

from tidymail.plans.contacts_sql import cleaning_steps_sql

_VERSIONS = """(
  SELECT * FROM (
    SELECT DISTINCT contact_id, loaded_at AS since, false AS deleted, line1, line2, city, state, zip, 0 AS kind, 0 AS change_id
    FROM mail_contacts
    UNION ALL
    SELECT DISTINCT contact_id, changed_at, op = 'delete', line1, line2, city, state, zip, 1, change_id
    FROM contact_changes
  ) QUALIFY row_number() OVER (PARTITION BY contact_id, since ORDER BY kind DESC, change_id DESC) = 1
)"""

ADDRESS_PERIODS_SQL = cleaning_steps_sql(_VERSIONS) + """, stated AS (
  SELECT *, struct_pack(d := deleted, l1 := out1, l2 := out2, c := city, s := state, z := zip) AS now FROM cleaned
), compared AS (
  SELECT *, lag(now) OVER w AS previous, lag(since) OVER w IS NULL AS first FROM stated
  WINDOW w AS (PARTITION BY contact_id ORDER BY since)
), ended AS (
  SELECT *, lead(since) OVER (PARTITION BY contact_id ORDER BY since) AS valid_to
  FROM compared WHERE first OR now IS DISTINCT FROM previous
)
SELECT contact_id, since AS valid_from, valid_to, out1 AS clean_line1, out2 AS clean_line2, city, state, zip
FROM ended WHERE NOT deleted"""

