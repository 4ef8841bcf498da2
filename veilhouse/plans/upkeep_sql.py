"""SQL reference implementations of `veilhouse.plans.upkeep`, except the approximate day index."""

from veilhouse.plans import shared_sql as sql

LATEST_REVIEWS = f"SELECT * FROM {sql.select_latest('stored_reviews')}"

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER loads THEN '{name}' END"
    for name in sql.ATTRIBUTE_COLUMNS
)

REVIEW_HISTORY = f"""
WITH versions AS (
    SELECT *, CASE WHEN row_number() OVER loads > 1
                   THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
    FROM {sql.select_latest("stored_reviews", "review_id, last_updated")}
    WHERE review_id IS NOT NULL
    WINDOW loads AS (PARTITION BY review_id ORDER BY last_updated)
    QUALIFY changed_columns IS DISTINCT FROM '')
SELECT review_id, CAST(row_number() OVER history AS INTEGER) AS version_no, review_rating,
       review_date, last_updated AS valid_from, lead(last_updated) OVER history AS valid_to,
       changed_columns
FROM versions
WINDOW history AS (PARTITION BY review_id ORDER BY last_updated)
"""

_TARGET_UNION_SOURCE = (
    f"(FROM target UNION ALL FROM {sql.typed(sql.filter_valid('raw_reviews'))})"
)

UPSERT_CURRENT_REVIEWS = f"""
WITH target AS {sql.CURRENT_REVIEWS}, merged AS {sql.select_latest(_TARGET_UNION_SOURCE)}
SELECT *, CASE WHEN review_id NOT IN (SELECT review_id FROM target) THEN 'inserted'
               WHEN review_id IN (SELECT review_id FROM (FROM merged EXCEPT FROM target))
               THEN 'updated' ELSE 'kept' END AS outcome
FROM merged
"""

ERASE_SUBJECTS = f"SELECT * FROM {sql.exclude_erased('stored_reviews')}"

_AGE_DAYS = "DATE '2025-04-01' - ingestion_date"

RETENTION_SWEEP = f"""
SELECT * FROM {sql.masked("stored_reviews", f"{_AGE_DAYS} > 30")} WHERE {_AGE_DAYS} <= 60
"""

ERASE_AFTER_RETENTION = f"""
SELECT * FROM {sql.masked(sql.exclude_erased("stored_reviews"), f"{_AGE_DAYS} > 30")} WHERE {_AGE_DAYS} <= 60
"""

PURGE_DELIVERED_FILES = rf"""
WITH erased AS (
    SELECT DISTINCT file_id, record_no, true AS is_erased
    FROM (SELECT file_id, record_no, unnest(fields) AS field FROM {sql.CSV_RECORDS})
    WHERE record_no > 0 AND (
        nullif(field, '') IN (SELECT reviewer_id FROM erasure_requests)
        OR nullif({sql.canonical("field")}, '')
           IN (SELECT {sql.canonical("email_address")} FROM erasure_requests))),
parts AS (
    SELECT file_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS part_no
    FROM (SELECT file_id, regexp_extract_all(
              csv_text, '^\x{{FEFF}}|(?:"[^"]*"|[^"\r\n])+(?:\r?\n)?|[\r\n]') AS parts
          FROM review_files)),
numbered AS (
    SELECT *, NOT regexp_full_match(part, '[\x{{FEFF}}\r\n]') AS is_record,
           if(is_record, count_if(is_record) OVER (PARTITION BY file_id ORDER BY part_no) - 1, NULL)
               AS record_no
    FROM parts)
SELECT file_id, count(is_erased) AS n_erased,
       count(*) FILTER (record_no > 0 AND is_erased IS NULL) AS n_kept,
       coalesce(string_agg(part, '' ORDER BY part_no) FILTER (is_erased IS NULL), '') AS csv_text
FROM review_files LEFT JOIN numbered USING (file_id) LEFT JOIN erased USING (file_id, record_no)
GROUP BY file_id
"""


def _tokenize_column(name: str) -> str:
    key = b"demo-vault-key".ljust(64, b"\0")
    inner_key, outer_key = (
        f"unhex('{bytes(byte ^ pad for byte in key).hex()}')" for pad in (0x36, 0x5C)
    )
    return f"sha256({outer_key} || unhex(sha256({inner_key} || encode('{name}:' || {name})))) AS {name}"


_PII_COLUMNS = ("reviewer_name", "review_ip_address", "business_name", "email_address")

PERSONAL_DATA_VAULT = f"SELECT * REPLACE ({', '.join(map(_tokenize_column, _PII_COLUMNS))}) FROM stored_reviews"

ERASE_FROM_VAULT = f"""
SELECT DISTINCT column_name, token
FROM (SELECT {", ".join(map(_tokenize_column, _PII_COLUMNS))} FROM ({ERASE_SUBJECTS}))
UNPIVOT (token FOR column_name IN ({", ".join(_PII_COLUMNS)}))
"""

COMPACT_STORE = f"""
SELECT * FROM stored_reviews
QUALIFY 1 = row_number() OVER (PARTITION BY {sql.FIELDS} ORDER BY last_updated, ingestion_date)
"""
