r"""Reference SQL (DuckDB dialect) for the upkeep jobs, built on the statements of the profiling jobs."""

from __future__ import annotations

from profilelab.plans.profiling_sql import INFER_COLUMN_TYPES_SQL, REPORT_STORE_STATE_SQL, VALUE_FREQUENCIES_SQL

STALE_REPORTS_SQL = f"""
SELECT s.request_id, s.request_seq, s.location, r.finished_at AS written_at, count(*)::BIGINT AS n_changes,
       min(c.changed_at) AS stale_since, max(c.changed_at) AS last_changed_at
FROM ({REPORT_STORE_STATE_SQL}) s JOIN profiler_runs r USING (request_seq)
JOIN source_changes c ON c.location = s.location AND c.changed_at > r.finished_at
GROUP BY ALL"""

SCHEMA_DRIFT_SQL = rf"""
WITH freqs AS ({VALUE_FREQUENCIES_SQL}),
typed AS (
  SELECT *, CASE WHEN contains(location, '/') THEN regexp_extract(location, '(.*)/', 1) ELSE '' END AS folder
  FROM ({INFER_COLUMN_TYPES_SQL}) SEMI JOIN freqs USING (location, separator, header, field_index)
  WHERE location NOT LIKE 'tables/%'
),
votes AS (SELECT folder, field_name, field_type AS usual_type, count(*)::BIGINT AS n_usual FROM typed GROUP BY ALL),
usual AS (
  SELECT *, sum(n_usual) OVER (PARTITION BY folder, field_name)::BIGINT AS n_siblings FROM votes
  QUALIFY row_number() OVER (PARTITION BY folder, field_name
                             ORDER BY n_usual DESC, list_position(['STRING', 'DOUBLE', 'INTEGER'], usual_type)) = 1
)
SELECT t.location, t.separator, t.header, t.field_index, t.field_name, t.folder, t.field_type, u.usual_type,
       u.n_siblings, u.n_usual, coalesce(sum(f.n), 0)::BIGINT AS n_misfits, min(f.value) AS misfit
FROM typed t JOIN usual u ON u.folder = t.folder AND u.field_name = t.field_name AND u.usual_type <> t.field_type
LEFT JOIN freqs f ON f.location = t.location AND f.separator = t.separator AND f.header = t.header
  AND f.field_index = t.field_index AND NOT CASE u.usual_type
    WHEN 'STRING' THEN true
    WHEN 'INTEGER' THEN regexp_full_match(f.value, '[-+]?[0-9]+')
    ELSE regexp_full_match(f.value, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') END
GROUP BY ALL"""
