"""Batch SQL reference queries for the final results of `veilhouse.plans.streams`."""

from veilhouse.plans import shared_sql as sql

STREAM_FILE_INGEST = f"SELECT * FROM {sql.typed(sql.filter_valid(sql.CSV_REVIEWS))}"

STREAM_UPSERT_LATEST = f"""
SELECT * EXCLUDE (ingestion_date) FROM {sql.select_latest(sql.typed("raw_reviews"))}
WHERE review_id IS NOT NULL
"""

STREAM_DROP_REDELIVERIES = f"SELECT DISTINCT {sql.FIELDS} FROM raw_reviews"

STREAM_MASKED_FEED = f"""
SELECT * EXCLUDE (ingestion_date) FROM {sql.masked(sql.typed(sql.exclude_erased("raw_reviews")))}
"""

STREAM_LOAD_MONITOR = f"""
WITH windowed AS (
    SELECT {sql.IS_VALID} AS ok, floor(epoch(last_updated) / 10800) - unnest([0, 1]) AS slot
    FROM raw_reviews)
SELECT to_timestamp(slot * 10800) AS window_start, count(*) AS n_rows,
       count(*) FILTER (NOT ok) AS n_invalid, 4 * n_invalid > n_rows AS alert
FROM windowed
GROUP BY slot
"""

STREAM_ACCOUNT_REQUESTS = f"""
SELECT request_id, reviewer_id,
       if(role_name = 'legal', reviewer_name, '[REDACTED]') AS reviewer_name,
       if(role_name = 'legal', email_address, sha256(email_address)) AS email_address,
       reviewer_country
FROM (SELECT DISTINCT request_id, role_name, s.reviewer_id, reviewer_name, s.email_address,
                      reviewer_country
      FROM access_requests q JOIN stored_reviews s ON {sql.IS_MATCH}
      WHERE {sql.IS_ACCEPTED} AND {sql.HAS_SUBJECT_FILTER})
"""

STREAM_REQUEST_SESSIONS = f"""
SELECT client_ip, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS n_requests, count(DISTINCT role_name) AS n_roles,
       count(*) FILTER ({sql.HAS_SUBJECT_FILTER}) AS n_person_requests
FROM {sql.sessionize("access_requests", "client_ip", "requested_at", 1800)} q
WHERE client_ip IS NOT NULL
GROUP BY client_ip, run_no
"""

STREAM_REQUEST_FOLLOWUPS = f"""
SELECT request_id, review_id, s.business_id, last_updated
FROM access_requests q JOIN raw_reviews s ON {sql.IS_MATCH}
WHERE {sql.IS_ACCEPTED} AND q.reviewer_id <> ''
  AND epoch_us(last_updated) - epoch_us(requested_at) BETWEEN 1 AND 168 * 3600 * 1e6
"""
