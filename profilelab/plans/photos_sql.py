r"""Reference SQL (DuckDB dialect) for the photo metadata jobs, over ``photo_records`` and ``image_files``."""

from __future__ import annotations

_PARSED = r"""
WITH parsed0 AS (
  SELECT batch, line_no, record,
         coalesce(CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END, false) AS parse_ok
  FROM photo_records
),
parsed AS (
  SELECT batch, line_no, record, parse_ok,
    CASE WHEN parse_ok THEN json_extract_string(record, '$.photo_id') END AS photo_id,
    CASE WHEN parse_ok THEN json_extract_string(record, '$.business_id') END AS business_id,
    CASE WHEN parse_ok THEN json_extract_string(record, '$.caption') END AS caption,
    CASE WHEN parse_ok THEN json_extract_string(record, '$.label') END AS label
  FROM parsed0
),
records AS (SELECT batch, line_no, photo_id, business_id, caption, label FROM parsed WHERE parse_ok),
kept AS (SELECT * FROM records WHERE photo_id IS NOT NULL AND photo_id <> '' AND NOT starts_with(photo_id, '-')),
dictionary AS (
  SELECT (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id, label AS label_name
  FROM (SELECT DISTINCT label FROM kept WHERE label IS NOT NULL)
),
manifest AS (
  SELECT k.photo_id || '.jpg' AS photoid, d.label_id AS label
  FROM kept k LEFT JOIN dictionary d ON k.label = d.label_name
),
files AS (SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM image_files)
"""

READ_PHOTO_RECORDS_SQL = _PARSED + "SELECT * FROM records"

QUARANTINE_PHOTO_RECORDS_SQL = _PARSED + """
SELECT batch, line_no,
  CASE WHEN NOT parse_ok THEN 'malformed'
       WHEN photo_id IS NULL OR photo_id = '' THEN 'missing_id'
       ELSE 'hyphen_id' END AS reason, record
FROM parsed
WHERE NOT parse_ok OR photo_id IS NULL OR photo_id = '' OR starts_with(photo_id, '-')
"""

DROP_PREFIXED_IDS_SQL = _PARSED + "SELECT * FROM kept"

FIT_LABEL_DICTIONARY_SQL = _PARSED + "SELECT * FROM dictionary"

LABEL_DISTRIBUTION_SQL = _PARSED + """
SELECT c.label AS label_name, d.label_id, c.n AS n_records, c.n / sum(c.n) OVER () AS share
FROM (SELECT label, count(*)::BIGINT AS n FROM kept GROUP BY label) c
LEFT JOIN dictionary d ON c.label = d.label_name
"""

BUILD_MANIFEST_SQL = _PARSED + "SELECT * FROM manifest"

COERCE_LABELS_SQL = _PARSED + "SELECT photoid, coalesce(label, 1)::INTEGER AS label FROM manifest"

MISSING_IMAGE_FILES_SQL = _PARSED + """
SELECT photoid, count(*)::BIGINT AS n_rows FROM manifest
WHERE photoid NOT IN (SELECT file_name FROM files) GROUP BY photoid
"""

UNLISTED_IMAGE_FILES_SQL = _PARSED + """
SELECT path, file_name FROM files WHERE file_name NOT IN (SELECT photoid FROM manifest)
"""

STREAM_LABEL_COUNTS_SQL = _PARSED + "SELECT label AS label_name, count(*)::BIGINT AS n_records FROM kept GROUP BY label"

LABEL_MIX_BY_BUSINESS_SQL = _PARSED + """
SELECT business_id, label AS label_name, count(*)::BIGINT AS n_photos,
       count(*) / sum(count(*)) OVER (PARTITION BY business_id) AS share
FROM kept GROUP BY business_id, label
"""


def _profile_manifest_sql() -> str:
    from profilelab.plans import profiling_sql as PS

    metrics = PS._CELLS[PS._CELLS.index("classed AS ("):].strip()
    final = PS.PROFILE_SOURCES_SQL[len(PS._PREFIX):]
    cells = """,
cells AS (
  SELECT 'manifest' AS location, ',' AS separator, true AS header, 0 AS field_index,
         NULL::VARCHAR AS static_type, photoid AS value FROM manifest
  UNION ALL
  SELECT 'manifest', ',', true, 1, NULL::VARCHAR, CAST(label AS VARCHAR) FROM manifest
),
cols AS (
  SELECT * FROM (VALUES ('manifest', ',', true, 0, 'photoid', NULL::VARCHAR), ('manifest', ',', true, 1, 'label', NULL::VARCHAR))
    t(location, separator, header, field_index, field_name, static_type)
),
shape AS (SELECT 'manifest' AS location, ',' AS separator, true AS header, count(*)::BIGINT AS row_count,
                 2 AS column_count FROM manifest),
"""
    return ("SELECT * EXCLUDE (location, separator, header) FROM ("
            + _PARSED.rstrip() + cells + metrics + "\n" + final + ")")


# What profile_manifest returns: the manifest's two columns profiled like a delimited source.
PROFILE_MANIFEST_SQL = _profile_manifest_sql()
