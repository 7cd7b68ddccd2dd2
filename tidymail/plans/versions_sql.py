"""The version and change-event jobs restated in plain SQL for DuckDB."""

from __future__ import annotations

from tidymail.plans.contacts_sql import cleaning_steps_sql
from tidymail.plans.reports_sql import normalized

LATEST_VERSIONS_SQL = """
SELECT contact_id, account_no, contact_name, line1, line2, city, state, zip, loaded_at, source_file
FROM mail_contacts
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1"""

DUPLICATE_ROWS_SQL = """
SELECT contact_id, loaded_at, source_file, count(*) AS copies
FROM mail_contacts
GROUP BY ALL HAVING count(*) >= 2"""

ADDRESS_HISTORY_SQL = cleaning_steps_sql(
    "(SELECT DISTINCT contact_id, loaded_at, line1, line2 FROM mail_contacts)") + f""", norms AS (
  SELECT contact_id, loaded_at, {normalized("out1")} AS norm1, {normalized("out2")} AS norm2
  FROM cleaned
), prev AS (
  SELECT *, lag(loaded_at) OVER w AS prev_loaded_at, lag(norm1) OVER w AS prev_norm1,
         lag(norm2) OVER w AS prev_norm2
  FROM norms WINDOW w AS (PARTITION BY contact_id ORDER BY loaded_at)
)
SELECT contact_id, loaded_at, prev_loaded_at, norm1, norm2, prev_norm1, prev_norm2
FROM prev WHERE prev_loaded_at IS NOT NULL AND (norm1 <> prev_norm1 OR norm2 <> prev_norm2)"""

LATE_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT change_id, contact_id, changed_at, received_at FROM contact_changes)
SELECT e.change_id, e.contact_id, e.changed_at, e.received_at, count(*) AS overtaken_by
FROM ev e JOIN ev f ON f.contact_id = e.contact_id
 AND f.changed_at > e.changed_at AND f.received_at < e.received_at
GROUP BY ALL"""

CLEAN_CHANGE_EVENTS_SQL = cleaning_steps_sql(
    "(SELECT DISTINCT * FROM contact_changes WHERE op IN ('insert', 'update'))") + """
SELECT change_id, contact_id, changed_at, line1, line2, out1 AS clean_line1, out2 AS clean_line2
FROM cleaned"""

UPSERT_SQL = """
WITH base AS (
  SELECT contact_id, line1, line2, city, state, zip, loaded_at AS updated_at
  FROM mail_contacts
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
), ev AS (
  SELECT * FROM (SELECT DISTINCT * FROM contact_changes)
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
  SELECT coalesce(ev.contact_id, base.contact_id) AS contact_id,
         CASE WHEN ev.contact_id IS NULL THEN base.line1 ELSE ev.line1 END AS line1,
         CASE WHEN ev.contact_id IS NULL THEN base.line2 ELSE ev.line2 END AS line2,
         CASE WHEN ev.contact_id IS NULL THEN base.city ELSE ev.city END AS city,
         CASE WHEN ev.contact_id IS NULL THEN base.state ELSE ev.state END AS state,
         CASE WHEN ev.contact_id IS NULL THEN base.zip ELSE ev.zip END AS zip,
         CASE WHEN ev.contact_id IS NULL THEN base.updated_at ELSE ev.changed_at END AS updated_at
  FROM base FULL OUTER JOIN ev ON base.contact_id = ev.contact_id
  WHERE ev.op IS NULL OR ev.op <> 'delete'
)""" + cleaning_steps_sql("merged", "m_").replace("WITH ", ", ", 1) + """
SELECT contact_id, line1, line2, city, state, zip, updated_at, out1 AS clean_line1, out2 AS clean_line2
FROM m_cleaned"""

DISTINCT_CHANGES_SQL = "SELECT DISTINCT * FROM contact_changes"

LATE_ARRIVALS_SQL = """
WITH ev AS (SELECT DISTINCT change_id, contact_id, changed_at, received_at FROM contact_changes)
SELECT e.change_id, e.contact_id, e.changed_at, e.received_at, max(f.changed_at) AS newest_changed_at
FROM ev e JOIN ev f ON f.contact_id = e.contact_id AND f.received_at < e.received_at
GROUP BY ALL HAVING max(f.changed_at) > e.changed_at"""
