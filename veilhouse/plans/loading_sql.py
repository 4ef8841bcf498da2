"""DuckDB reference queries for `veilhouse.plans.loading`."""

from veilhouse.plans import shared_sql as sql
from veilhouse.presets import REVIEWS

INGEST_JOB = f"""
SELECT * EXCLUDE (ingestion_date)
FROM {sql.masked(sql.select_latest(sql.typed(sql.filter_valid(sql.CSV_REVIEWS)), "review_id, ingestion_date"))}
"""

INGEST_PASSTHROUGH = f"SELECT * FROM {sql.typed(sql.CSV_REVIEWS)}"

RELOAD_DAYS = f"SELECT * FROM {sql.overwrite_partitions(sql.typed('raw_reviews'))}"

BACKFILL_RESTART = f"SELECT * FROM {sql.LOADED_BATCH}"

NORMALIZE_REVIEWS = f"SELECT * EXCLUDE (ingestion_date) FROM {sql.typed('raw_reviews')}"

_COLUMNS_BY_HEADER = ", ".join(
    f"nullif(r.fields[list_position(h.fields, '{field.header}')], '') AS {field.name}"
    for field in REVIEWS.fields
)

CSV_SCAN_BY_HEADER = f"""
WITH records AS {sql.CSV_RECORDS}
SELECT r.file_id, r.record_no, {_COLUMNS_BY_HEADER}
FROM records r JOIN records h ON h.file_id = r.file_id AND h.record_no = 0
WHERE r.record_no > 0
"""

CSV_FILE_AUDIT = f"""
WITH records AS {sql.CSV_RECORDS},
files AS (
    SELECT file_id, nullif(min(file_id) OVER (PARTITION BY csv_text), file_id) AS copy_of
    FROM review_files)
SELECT f.file_id,
       CASE WHEN h.fields IS NULL THEN 'empty'
            WHEN h.fields = {REVIEWS.headers} THEN 'standard'
            WHEN list_sort(h.fields) = list_sort({REVIEWS.headers}) THEN 'reordered'
            ELSE 'other' END AS header_state,
       count(r.record_no) AS n_records,
       count(*) FILTER (len(r.fields) < len(h.fields)) AS n_short,
       count(*) FILTER (len(r.fields) > len(h.fields)) AS n_long,
       f.copy_of
FROM files f
LEFT JOIN records h ON h.file_id = f.file_id AND h.record_no = 0
LEFT JOIN records r ON r.file_id = f.file_id AND r.record_no > 0
GROUP BY f.file_id, h.fields, f.copy_of
"""

MISPLACED_PII_SCAN = f"""
WITH cells AS (
    SELECT file_id, record_no, col_name, trim(fields[field_no], ' ') AS text
    FROM {sql.CSV_RECORDS},
         (VALUES (1, 'review_id'), (3, 'review_title'), (4, 'review_rating'),
                 (5, 'review_content'), (7, 'business_id'), (9, 'reviewer_id'),
                 (11, 'reviewer_country'), (12, 'review_date')) unmasked(field_no, col_name)
    WHERE record_no > 0)
SELECT file_id, col_name, if(regexp_full_match(text, {sql.EMAIL}), 'email', 'ip') AS pii_kind,
       count(*) AS n_values, min(record_no) AS first_record_no
FROM cells
WHERE regexp_full_match(text, {sql.EMAIL}) OR regexp_full_match(text, {sql.IPV4_PATTERN})
GROUP BY ALL
"""
