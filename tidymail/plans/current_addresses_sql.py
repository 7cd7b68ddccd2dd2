"""What the jobs on the table of current addresses return, in plain SQL for DuckDB."""

from __future__ import annotations

from tidymail.plans.contacts_sql import cleaning_steps_sql

KEPT_MONTHS_SQL = """
WITH months AS (
  SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS month FROM contact_changes
), marked AS (
  SELECT month, row_number() OVER (ORDER BY month DESC) <= 3 AS kept FROM months
), last_events AS (
  SELECT m.month, c.contact_id, c.op
  FROM marked m JOIN contact_changes c ON m.kept AND c.received_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, c.contact_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
), loaded AS (
  SELECT m.month, b.contact_id
  FROM marked m, (SELECT DISTINCT contact_id FROM mail_contacts) b WHERE m.kept
), held AS (
  SELECT month, count(*) AS contacts
  FROM loaded FULL JOIN last_events USING (month, contact_id)
  WHERE op IS NULL OR op <> 'delete' GROUP BY month
)
SELECT month, kept, CASE WHEN kept THEN coalesce(contacts, 0) END AS contacts
FROM marked LEFT JOIN held USING (month)"""

_STATES = """(
  WITH days AS (SELECT DISTINCT contact_id, CAST(received_at AS DATE) AS day FROM contact_changes),
  after_day AS (
    SELECT d.day, c.contact_id, c.op, c.line1, c.line2, c.city, c.state, c.zip
    FROM days d JOIN contact_changes c ON c.contact_id = d.contact_id AND CAST(c.received_at AS DATE) <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, c.contact_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1
  ), loaded AS (
    SELECT CAST(NULL AS DATE) AS day, contact_id, 'load' AS op, line1, line2, city, state, zip
    FROM mail_contacts
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) = 1
  )
  SELECT * FROM after_day UNION ALL SELECT * FROM loaded)"""

DAILY_CHANGES_SQL = cleaning_steps_sql(_STATES) + """, shown AS (
  SELECT day, contact_id, op <> 'delete' AS there,
         CASE WHEN op <> 'delete' THEN out1 END AS clean_line1, CASE WHEN op <> 'delete' THEN out2 END AS clean_line2,
         city, state, zip
  FROM cleaned
), compared AS (
  SELECT *, coalesce(lag(there) OVER w, false) AS was_there,
         lag((clean_line1, clean_line2, city, state, zip)) OVER w AS old
  FROM shown WINDOW w AS (PARTITION BY contact_id ORDER BY day NULLS FIRST)
)
SELECT day, contact_id, CASE WHEN NOT was_there THEN 'insert' WHEN NOT there THEN 'delete' ELSE 'update' END AS change,
       clean_line1, clean_line2, city, state, zip
FROM compared
WHERE day IS NOT NULL AND (there <> was_there
  OR there AND (clean_line1, clean_line2, city, state, zip) IS DISTINCT FROM old)"""
