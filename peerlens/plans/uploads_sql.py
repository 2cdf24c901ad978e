"""DuckDB SQL equivalent of ``uploads.file_admission``, the query that does not parse file content."""

FILE_ADMISSION = """
WITH files AS (
    SELECT file_id, split_part(filepath, '/', -1) AS filename, octet_length(content) AS size_bytes,
           sha256(content) AS file_hash, filepath ILIKE '%.csv' AS suffix_ok
    FROM report_files
),
checked AS (
    SELECT *, EXISTS (FROM upload_log WHERE file_hash = files.file_hash AND status = 'success') AS already_loaded
    FROM files
)
SELECT *, min(file_id) OVER (PARTITION BY file_hash) AS first_file_id,
       suffix_ok AND NOT already_loaded AND file_id = min(file_id) OVER (PARTITION BY file_hash, suffix_ok) AS to_load
FROM checked
"""
