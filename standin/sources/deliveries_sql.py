"""Expected output of CSV delivery ingestion, as DuckDB SQL over views named after the input tables."""

PARSED_LINES = r"""
    WITH split AS (
        SELECT file_name, line_no, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS f
        FROM report_csv_lines WHERE line_no > 1),
    judged AS (
        SELECT *, CASE
            WHEN len(f) <> 4 THEN 'bad_shape'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,15}(\.[0-9]+)?')
              OR NOT regexp_full_match(f[2], '[0-9]{1,15}(\.[0-9]+)?') THEN 'bad_id'
            WHEN NOT regexp_full_match(f[3], '-?[0-9]{1,15}(\.[0-9]+)?') THEN 'bad_units'
            WHEN NOT regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
              OR f[4][1:4] = '0000' OR try_cast(f[4][1:10] AS DATE) IS NULL THEN 'bad_date'
            ELSE 'ok' END AS status
        FROM split)
    SELECT file_name, line_no, status,
           CASE WHEN status = 'ok' THEN split_part(f[1], '.', 1)::BIGINT END AS supplier_id,
           CASE WHEN status = 'ok' THEN split_part(f[2], '.', 1)::BIGINT END AS product_id,
           CASE WHEN status = 'ok' THEN (f[4][1:8] || '01')::DATE END AS period,
           CASE WHEN status = 'ok' THEN f[3]::DOUBLE END AS units
    FROM judged
"""

LATEST_LINES = f"""
    WITH sent AS MATERIALIZED (
        SELECT file_name, 0 AS revision, line_no, line_text FROM report_csv_lines
        UNION ALL SELECT file_name, revision, line_no, line_text FROM report_csv_corrections)
    SELECT * FROM (
        WITH report_csv_lines AS (SELECT * FROM sent QUALIFY revision = max(revision) OVER (PARTITION BY file_name))
        SELECT * FROM ({PARSED_LINES}))
"""
