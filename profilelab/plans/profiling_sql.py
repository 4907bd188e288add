r"""Reference SQL (DuckDB dialect) for the profiling jobs.

Each constant states, in plain SQL over the raw tables ``profile_requests``,
``source_lines`` and ``businesses``, what one profiling job returns.  The
statements are written independently of the Spark plans (row-level rather
than frequency-based) and the tests compare the two.
"""

from __future__ import annotations

_KEY = "location, separator, header"

_REQUESTS = r"""
parsed0 AS (
  SELECT request_seq, request_id, submitted_at, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS parse_ok
  FROM profile_requests
),
parsed AS (
  SELECT request_seq, request_id, submitted_at, parse_ok,
    CASE WHEN parse_ok THEN json_extract_string(body, '$.id') END AS body_id,
    CASE WHEN parse_ok THEN json_extract_string(body, '$.parameters.location') END AS location,
    CASE WHEN parse_ok THEN json_extract_string(body, '$.parameters.type') END AS type,
    CASE WHEN parse_ok THEN json_extract_string(body, '$.parameters.fieldSeparator') END AS field_separator,
    CASE WHEN parse_ok THEN
      CASE lower(json_extract_string(body, '$.parameters.skipFirstRow')) WHEN 'true' THEN true WHEN 'false' THEN false END
    END AS skip_first_row,
    CASE WHEN parse_ok THEN json_extract_string(body, '$.info.objectName') END AS object_name
  FROM parsed0
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_submissions,
           row_number() OVER (PARTITION BY request_id ORDER BY request_seq DESC) AS rn
    FROM parsed) WHERE rn = 1
),
validated AS (
  SELECT request_id, request_seq, kind, location,
    CASE WHEN kind = 'delimited' THEN field_separator ELSE '' END AS separator,
    coalesce(skip_first_row, false) AS header, object_name,
    CASE
      WHEN NOT parse_ok OR location IS NULL THEN 'malformed'
      WHEN kind IS NULL THEN 'unknown_type'
      WHEN kind = 'delimited' AND location NOT IN (SELECT path FROM source_lines) THEN 'missing_source'
      WHEN kind = 'parquet' AND location <> 'tables/businesses' THEN 'missing_source'
      WHEN kind = 'delimited' AND (field_separator IS NULL OR length(field_separator) <> 1) THEN 'bad_separator'
      ELSE 'accepted'
    END AS status
  FROM (SELECT *, CASE WHEN lower(type) = 'delimited' THEN 'delimited'
                       WHEN lower(type) IN ('parquet', 'columnar') THEN 'parquet' END AS kind FROM latest)
),
sources AS (SELECT DISTINCT kind, location, separator, header FROM validated WHERE status = 'accepted')
"""

_CELLS = r"""
dlines AS (
  SELECT s.location, s.separator, s.header, l.line_no, l.line,
         CASE WHEN suffix(l.line, chr(13)) THEN l.line[1:length(l.line) - 1] ELSE l.line END AS text
  FROM source_lines l JOIN sources s ON s.kind = 'delimited' AND l.path = s.location
),
dsplit AS (
  SELECT location, separator, header, line_no, line,
    list_transform(
      regexp_extract_all(text || separator,
        '("(?:[^"]|"")*"|[^' || esc || ']*)' || esc, 1),
      lambda f: CASE WHEN f = '' THEN NULL
               WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                 THEN nullif(replace(f[2:length(f) - 1], '""', '"'), '')
               ELSE f END) AS fields
  FROM (SELECT *, CASE WHEN regexp_matches(separator, '^[A-Za-z0-9]$') THEN separator
                       ELSE '\' || separator END AS esc
        FROM dlines WHERE text <> '')
),
dheads AS (
  SELECT location, separator, header, min(line_no) AS first_line_no, arg_min(fields, line_no) AS first_fields
  FROM dsplit GROUP BY ALL
),
dnames AS (
  SELECT location, separator, header, first_line_no, len(first_fields) AS width,
    CASE WHEN header THEN list_transform(named, lambda n, i: CASE WHEN len(list_filter(named, lambda m: m = n)) > 1
                                                     THEN n || (i - 1)::VARCHAR ELSE n END)
         ELSE list_transform(first_fields, lambda f, i: '_c' || (i - 1)::VARCHAR) END AS names
  FROM (SELECT *, list_transform(first_fields, lambda f, i: coalesce(f, '_c' || (i - 1)::VARCHAR)) AS named FROM dheads)
),
drows AS (
  SELECT d.*, h.width FROM dsplit d JOIN dnames h USING (location, separator, header)
  WHERE NOT d.header OR d.line_no <> h.first_line_no
),
dcells AS (
  SELECT location, separator, header, line_no, i AS field_index, fields[i + 1] AS value
  FROM (SELECT *, unnest(range(width)) AS i FROM drows)
),
bcells0 AS (
  SELECT row_number() OVER () AS rid, * FROM businesses
),
bcells1 AS (
  SELECT rid, 0 AS field_index, 'STRING' AS static_type, business_id AS value FROM bcells0
  UNION ALL SELECT rid, 1, 'STRING', name FROM bcells0
  UNION ALL SELECT rid, 2, 'STRING', city FROM bcells0
  UNION ALL SELECT rid, 3, 'STRING', state FROM bcells0
  UNION ALL SELECT rid, 4, 'STRING', postal_code FROM bcells0
  UNION ALL SELECT rid, 5, 'DOUBLE', CAST(latitude AS VARCHAR) FROM bcells0
  UNION ALL SELECT rid, 6, 'DOUBLE', CAST(longitude AS VARCHAR) FROM bcells0
  UNION ALL SELECT rid, 7, 'DOUBLE', CAST(stars AS VARCHAR) FROM bcells0
  UNION ALL SELECT rid, 8, 'INTEGER', CAST(review_count AS VARCHAR) FROM bcells0
  UNION ALL SELECT rid, 9, 'STRING', CAST(is_open AS VARCHAR) FROM bcells0
  UNION ALL SELECT rid, 10, 'STRING', CAST(to_json(categories) AS VARCHAR) FROM bcells0
  UNION ALL SELECT rid, 11, 'STRING', CASE WHEN attributes IS NOT NULL THEN '{' || concat_ws(',',
      CASE WHEN attributes.price_range IS NOT NULL THEN '"price_range":' || attributes.price_range END,
      CASE WHEN attributes.takes_out IS NOT NULL THEN '"takes_out":' || attributes.takes_out END,
      CASE WHEN attributes.wifi IS NOT NULL THEN '"wifi":' || CAST(to_json(attributes.wifi) AS VARCHAR) END) || '}' END
    FROM bcells0
  UNION ALL SELECT rid, 12, 'DOUBLE', CAST(avg_ticket AS VARCHAR) FROM bcells0
  UNION ALL SELECT rid, 13, 'STRING', strftime(opened_at, '%Y-%m-%d %H:%M:%S') FROM bcells0
),
bnames AS (
  SELECT * FROM (VALUES (0, 'business_id'), (1, 'name'), (2, 'city'), (3, 'state'), (4, 'postal_code'),
    (5, 'latitude'), (6, 'longitude'), (7, 'stars'), (8, 'review_count'), (9, 'is_open'), (10, 'categories'),
    (11, 'attributes'), (12, 'avg_ticket'), (13, 'opened_at')) t(field_index, stored_name)
),
cols AS (
  SELECT location, separator, header, (i - 1)::INTEGER AS field_index, names[i] AS field_name,
         NULL::VARCHAR AS static_type
  FROM (SELECT *, unnest(range(1, width + 1)) AS i FROM dnames)
  UNION ALL
  SELECT s.location, s.separator, s.header, b.field_index::INTEGER,
         CASE WHEN s.header THEN b.stored_name ELSE '_c' || b.field_index::VARCHAR END,
         t.static_type
  FROM sources s CROSS JOIN bnames b
  JOIN (SELECT DISTINCT field_index, static_type FROM bcells1) t ON t.field_index = b.field_index
  WHERE s.kind = 'parquet'
),
cells AS (
  SELECT location, separator, header, field_index::INTEGER AS field_index, NULL::VARCHAR AS static_type, value
  FROM dcells
  UNION ALL
  SELECT s.location, s.separator, s.header, b.field_index::INTEGER, b.static_type, b.value
  FROM bcells1 b CROSS JOIN (SELECT * FROM sources WHERE kind = 'parquet') s
),
shape AS (
  SELECT n.location, n.separator, n.header, coalesce(c.n, 0)::BIGINT AS row_count, n.width::INTEGER AS column_count
  FROM dnames n LEFT JOIN (SELECT location, separator, header, count(*) AS n FROM drows GROUP BY ALL) c
    USING (location, separator, header)
  UNION ALL
  SELECT location, separator, header, (SELECT count(*) FROM businesses)::BIGINT, 14 FROM sources WHERE kind = 'parquet'
),
classed AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'NULL'
         WHEN static_type IS NOT NULL THEN static_type
         WHEN regexp_full_match(value, '[-+]?[0-9]+') THEN 'INTEGER'
         WHEN regexp_full_match(value, '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN 'DOUBLE'
         ELSE 'STRING' END AS value_class
  FROM cells
),
types AS (
  SELECT c.location, c.separator, c.header, c.field_index, c.field_name,
    coalesce(c.static_type,
      CASE WHEN t.n_nonnull = 0 OR t.n_nonnull IS NULL THEN 'STRING'
           WHEN t.n_int = t.n_nonnull THEN 'INTEGER'
           WHEN t.n_num = t.n_nonnull THEN 'DOUBLE' ELSE 'STRING' END) AS field_type
  FROM cols c LEFT JOIN (
    SELECT location, separator, header, field_index,
      count(value) AS n_nonnull,
      count(*) FILTER (WHERE value_class = 'INTEGER') AS n_int,
      count(*) FILTER (WHERE value_class IN ('INTEGER', 'DOUBLE')) AS n_num
    FROM classed GROUP BY ALL) t USING (location, separator, header, field_index)
),
numvals AS (
  SELECT c.location, c.separator, c.header, c.field_index, CAST(c.value AS DOUBLE) AS x
  FROM cells c JOIN types t USING (location, separator, header, field_index)
  WHERE t.field_type IN ('INTEGER', 'DOUBLE') AND c.value IS NOT NULL
),
moments AS (
  SELECT location, separator, header, field_index, count(*)::BIGINT AS n_values, avg(x) AS mean,
    CASE WHEN count(*) >= 2 THEN stddev_samp(x) END AS stddev,
    CASE WHEN count(*) >= 2 THEN var_samp(x) END AS variance,
    CASE WHEN min(x) = max(x) THEN NULL ELSE avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END AS skewness,
    CASE WHEN min(x) = max(x) THEN NULL ELSE avg(power(x - mu, 4)) / power(avg(power(x - mu, 2)), 2) - 3 END AS kurtosis
  FROM (SELECT *, avg(x) OVER (PARTITION BY location, separator, header, field_index) AS mu FROM numvals)
  GROUP BY ALL
),
quartiles AS (
  SELECT location, separator, header, field_index, q[1] AS q1, q[2] AS median, q[3] AS q3,
         q[3] - q[1] AS iqr, (q[3] - q[1]) / 2 AS semi_iqr
  FROM (SELECT location, separator, header, field_index, quantile_cont(x, [0.25, 0.5, 0.75]) AS q
        FROM numvals GROUP BY ALL)
),
freqs AS (
  SELECT location, separator, header, field_index, value, count(*)::BIGINT AS n
  FROM cells WHERE value IS NOT NULL GROUP BY ALL
),
tops AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location, separator, header, field_index
                                              ORDER BY n DESC, value) AS rank FROM freqs) WHERE rank <= 10
),
bottoms AS (
  SELECT f.* FROM (SELECT *, row_number() OVER (PARTITION BY location, separator, header, field_index
                                              ORDER BY n, value) AS rank FROM freqs) f
  JOIN types t USING (location, separator, header, field_index)
  WHERE rank <= 10 AND t.field_type = 'STRING'
),
counts AS (
  SELECT c.location, c.separator, c.header, c.field_index, c.field_name, s.row_count,
    coalesce(k.null_count, 0)::BIGINT AS null_count,
    CASE WHEN s.row_count > 0 THEN 100.0 * (s.row_count - coalesce(k.null_count, 0)) / s.row_count END AS populated_pct,
    coalesce(k.cardinality, 0)::BIGINT AS cardinality, k.min_length::INTEGER AS min_length,
    k.max_length::INTEGER AS max_length
  FROM cols c JOIN shape s USING (location, separator, header)
  LEFT JOIN (SELECT location, separator, header, field_index, count(*) FILTER (WHERE value IS NULL) AS null_count,
                    count(DISTINCT value) AS cardinality, min(length(value)) AS min_length,
                    max(length(value)) AS max_length
             FROM cells GROUP BY ALL) k USING (location, separator, header, field_index)
)
"""

_PREFIX = "WITH " + _REQUESTS.strip() + ",\n" + _CELLS.strip() + "\n"


def _q(tail: str) -> str:
    return _PREFIX + tail


PARSE_PROFILE_REQUESTS_SQL = "WITH " + _REQUESTS.strip() + "\nSELECT * FROM parsed"

LATEST_PROFILE_REQUESTS_SQL = "WITH " + _REQUESTS.strip() + "\nSELECT * FROM latest"

VALIDATE_PROFILE_REQUESTS_SQL = "WITH " + _REQUESTS.strip() + "\nSELECT * FROM validated"

TABLE_SHAPE_SQL = _q("SELECT * FROM shape")

INFER_COLUMN_TYPES_SQL = _q("SELECT * FROM types")

COLUMN_COUNTS_SQL = _q(
    "SELECT location, separator, header, field_index, field_name, row_count, null_count, populated_pct FROM counts"
)

COLUMN_CARDINALITY_SQL = _q("SELECT location, separator, header, field_index, cardinality FROM counts")

COLUMN_LENGTH_RANGE_SQL = _q("SELECT location, separator, header, field_index, min_length, max_length FROM counts")

COLUMN_MOMENTS_SQL = _q("SELECT * FROM moments")

COLUMN_QUARTILES_SQL = _q("SELECT * FROM quartiles")

COLUMN_MIN_MAX_SQL = _q(
    "SELECT location, separator, header, field_index, min(x) AS min, max(x) AS max FROM numvals GROUP BY ALL"
)

TYPE_HISTOGRAM_SQL = _q(
    "SELECT location, separator, header, field_index, value_class, count(*)::BIGINT AS n FROM classed GROUP BY ALL"
)

VALUE_FREQUENCIES_SQL = _q("SELECT * FROM freqs")

TOP_VALUES_SQL = _q("SELECT location, separator, header, field_index, rank::INTEGER AS rank, value, n FROM tops")

BOTTOM_VALUES_SQL = _q("SELECT location, separator, header, field_index, rank::INTEGER AS rank, value, n FROM bottoms")

COLUMN_MODE_SQL = _q(
    """SELECT c.location, c.separator, c.header, c.field_index, t.value AS mode, t.n AS mode_count
    FROM cols c LEFT JOIN (SELECT * FROM tops WHERE rank = 1) t USING (location, separator, header, field_index)"""
)

PROFILE_SOURCES_SQL = _q(
    """SELECT k.location, k.separator, k.header, k.field_index, k.field_name, t.field_type, k.row_count,
       k.null_count, k.populated_pct, k.cardinality, k.min_length, k.max_length, md.value AS mode,
       md.n AS mode_count, m.mean, m.stddev, m.variance, m.skewness, m.kurtosis, mm.min, q.q1, q.median, q.q3,
       mm.max, q.iqr, q.semi_iqr,
       coalesce(tl.l, []) AS top_values,
       CASE WHEN t.field_type = 'STRING' THEN coalesce(bl.l, []) END AS bottom_values
    FROM counts k
    JOIN types t USING (location, separator, header, field_index)
    LEFT JOIN moments m USING (location, separator, header, field_index)
    LEFT JOIN quartiles q USING (location, separator, header, field_index)
    LEFT JOIN (SELECT location, separator, header, field_index, min(x) AS min, max(x) AS max
               FROM numvals GROUP BY ALL) mm USING (location, separator, header, field_index)
    LEFT JOIN (SELECT * FROM tops WHERE rank = 1) md USING (location, separator, header, field_index)
    LEFT JOIN (SELECT location, separator, header, field_index, list({'value': value, 'n': n} ORDER BY rank) AS l
               FROM tops GROUP BY ALL) tl USING (location, separator, header, field_index)
    LEFT JOIN (SELECT location, separator, header, field_index, list({'value': value, 'n': n} ORDER BY rank) AS l
               FROM bottoms GROUP BY ALL) bl USING (location, separator, header, field_index)"""
)

PROFILE_BUSINESSES_SQL = (
    "SELECT * EXCLUDE (location, separator, header) FROM ("
    + PROFILE_SOURCES_SQL.replace(
        "sources AS (SELECT DISTINCT kind, location, separator, header FROM validated WHERE status = 'accepted')",
        "sources AS (SELECT 'parquet' AS kind, 'tables/businesses' AS location, '' AS separator, true AS header)",
    )
    + ")"
)


_SUBMISSIONS = r"""
checked AS (
  SELECT request_id, request_seq, kind, location,
    CASE WHEN kind = 'delimited' THEN field_separator ELSE '' END AS separator,
    coalesce(skip_first_row, false) AS header,
    CASE
      WHEN NOT parse_ok OR location IS NULL THEN 'malformed'
      WHEN kind IS NULL THEN 'unknown_type'
      WHEN kind = 'delimited' AND location NOT IN (SELECT path FROM source_lines) THEN 'missing_source'
      WHEN kind = 'parquet' AND location <> 'tables/businesses' THEN 'missing_source'
      WHEN kind = 'delimited' AND (field_separator IS NULL OR length(field_separator) <> 1) THEN 'bad_separator'
      ELSE 'accepted'
    END AS status
  FROM (SELECT *, CASE WHEN lower(type) = 'delimited' THEN 'delimited'
                       WHEN lower(type) IN ('parquet', 'columnar') THEN 'parquet' END AS kind FROM parsed)
),
standing AS (
  SELECT c.*, m.latest_seq FROM checked c
  JOIN (SELECT request_id, max(request_seq) FILTER (WHERE status = 'accepted') AS seq, max(request_seq) AS latest_seq
        FROM checked GROUP BY request_id) m
    ON c.request_id = m.request_id AND c.request_seq = m.seq
)
"""

REPORT_STORE_STATE_SQL = (
    _PREFIX.replace(
        "sources AS (SELECT DISTINCT kind, location, separator, header FROM validated WHERE status = 'accepted')",
        _SUBMISSIONS.strip() + ",\nsources AS (SELECT DISTINCT kind, location, separator, header FROM standing)",
    )
    + """SELECT s.request_id, s.request_seq, s.location, s.separator, s.header, sh.row_count, sh.column_count,
       s.request_seq = s.latest_seq AS standing_is_latest
    FROM standing s JOIN shape sh USING (location, separator, header)"""
)

PROFILE_REQUEST_BACKLOG_SQL = _q(
    """SELECT v.request_id, v.status, v.object_name,
       CASE WHEN v.status = 'accepted' THEN sh.row_count END AS row_count,
       CASE WHEN v.status = 'accepted' THEN sh.column_count END AS column_count,
       CASE WHEN v.status = 'accepted' THEN coalesce(t.n, 0)::INTEGER END AS n_numeric
    FROM validated v
    LEFT JOIN shape sh USING (location, separator, header)
    LEFT JOIN (SELECT location, separator, header, count(*) AS n FROM types
               WHERE field_type IN ('INTEGER', 'DOUBLE') GROUP BY ALL) t USING (location, separator, header)"""
)

LAYOUT_DOCUMENTS_SQL = _q(
    """SELECT v.request_id, t.field_index, v.object_name, v.kind, v.separator, v.header AS has_header,
       sh.column_count AS number_of_columns, t.field_name,
       CASE WHEN t.field_type IN ('INTEGER', 'DOUBLE') THEN 'Numeric' ELSE 'String' END AS format_type,
       t.field_index AS origin_index, (t.field_index + 1)::INTEGER AS destination_index
    FROM validated v JOIN types t USING (location, separator, header) JOIN shape sh USING (location, separator, header)
    WHERE v.status = 'accepted'"""
)

_LOOKUP_ID = "(SELECT min(request_id) FROM validated WHERE status = 'accepted')"

PROFILE_REQUEST_LOOKUP_SQL = (
    "SELECT * EXCLUDE (location, separator, header) FROM ("
    + PROFILE_SOURCES_SQL.replace(
        "sources AS (SELECT DISTINCT kind, location, separator, header FROM validated WHERE status = 'accepted')",
        "sources AS (SELECT DISTINCT kind, location, separator, header FROM validated WHERE request_id = "
        + _LOOKUP_ID + ")",
    ).replace("SELECT k.location, k.separator", "SELECT " + _LOOKUP_ID + " AS request_id, k.location, k.separator", 1)
    + ")"
)

PROFILE_COLUMN_SUBSET_SQL = f"""
SELECT p.* FROM ({PROFILE_SOURCES_SQL}) p
SEMI JOIN (SELECT location, unnest(field_names) AS field_name FROM column_picks) c USING (location, field_name)"""
