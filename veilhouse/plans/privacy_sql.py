"""DuckDB reference queries for `veilhouse.plans.privacy`."""

from veilhouse.plans import shared_sql as sql


def _column_counts_sql(name: str) -> str:
    text_expr = name if name in sql.STRING_COLUMNS else "CAST(NULL AS VARCHAR)"
    return f"""
        SELECT '{name}' AS col_name, count({name}) AS n_values,
               count(*) FILTER (NOT regexp_matches({text_expr}, '[0-9]$')) AS without_final_digit,
               count(*) FILTER ({text_expr} = '[REDACTED]') AS already_redacted
        FROM stored_reviews"""


POLICY_EXPOSURE_REPORT = f"""
SELECT role_name, col_name, policy_tag, treatment, n_values,
       CASE WHEN treatment IN ('untagged', 'granted', 'unprotected') THEN n_values
            WHEN treatment = 'partial_mask' THEN without_final_digit
            WHEN treatment = 'redact' THEN already_redacted ELSE 0 END AS n_clear
FROM {sql.COLUMN_TREATMENTS} JOIN ({" UNION ALL ".join(map(_column_counts_sql, sql.STORED_COLUMNS))}) USING (col_name)
"""

STRICT_IP_MASKING = f"""
SELECT review_id, ingestion_date,
       CASE WHEN review_ip_address IS NOT NULL
            THEN coalesce({sql.SUBNET}, '[REDACTED]') END AS masked_ip,
       CASE WHEN review_ip_address IS NULL OR {sql.SUBNET} IS NOT NULL THEN 'safe'
            WHEN regexp_matches(review_ip_address, '[0-9]$') THEN 'partial'
            ELSE 'clear' END AS standard_mask
FROM stored_reviews
"""


def _leak_condition_sql(name: str) -> str:
    value = sql.canonical(name)
    return f"""(length({value}) >= 5 AND (contains({sql.ascii_lower("review_title")}, {value})
        OR contains({sql.ascii_lower("review_content")}, {value}))) IS TRUE"""


FREE_TEXT_LEAKS = f"""
SELECT review_id, reviewer_id, ingestion_date, {_leak_condition_sql("reviewer_name")} AS leaks_name,
       {_leak_condition_sql("email_address")} AS leaks_email, {_leak_condition_sql("review_ip_address")} AS leaks_ip
FROM stored_reviews
WHERE leaks_name OR leaks_email OR leaks_ip
"""

REVERSIBLE_EMAIL_HASHES = f"""
WITH written AS (
    SELECT regexp_extract_all(concat_ws(' ', review_title, review_content),
                              {sql.UNICODE_EMAIL_PATTERN}) AS found
    FROM stored_reviews),
mentions AS (
    SELECT address, count(*) AS n_mentions
    FROM (SELECT unnest(list_distinct(found || [{sql.ascii_lower("a")} FOR a IN found])) AS address
          FROM written)
    GROUP BY address)
SELECT sha256(email_address) AS email_hash, n_mentions, count(*) AS n_rows
FROM stored_reviews JOIN mentions ON address = email_address
GROUP BY ALL
"""

REIDENTIFICATION_RISK = f"""
WITH crowds AS (
    SELECT count(DISTINCT reviewer_id) AS group_size, count(*) AS n
    FROM stored_reviews
    WHERE reviewer_id IS NOT NULL
    GROUP BY reviewer_country, regexp_replace(review_ip_address, '[0-9]{{1,3}}$', '***'),
             {sql.to_utc_month("review_date")})
SELECT group_size, count(*) AS n_groups, CAST(sum(n) AS BIGINT) AS n_rows,
       sum(sum(n)) OVER (ORDER BY group_size) / sum(sum(n)) OVER () AS share_at_most
FROM crowds
GROUP BY group_size
"""

EMAIL_HASH_CROSSWALK = f"""
SELECT *, count(*) OVER (PARTITION BY canonical_hash) AS n_spellings
FROM (SELECT sha256(email_address) AS email_hash,
             sha256({sql.canonical("email_address")}) AS canonical_hash, count(*) AS n_rows
      FROM stored_reviews WHERE contains(email_address, '@') GROUP BY ALL)
QUALIFY n_spellings > 1
"""

AUDIT_SAMPLE = """
SELECT ingestion_date, review_id,
       CAST(row_number() OVER (same_day ORDER BY sha256(review_id), review_id) AS INTEGER)
           AS sample_rank,
       count(*) OVER same_day / least(20, count(*) OVER same_day) AS weight
FROM (SELECT DISTINCT ingestion_date, review_id FROM stored_reviews WHERE review_id IS NOT NULL)
WINDOW same_day AS (PARTITION BY ingestion_date)
QUALIFY sample_rank <= 20
"""

PERSONAL_DATA_INVENTORY = """
SELECT ['country_month', 'country', 'month', 'all'][1 + grouping(reviewer_country, load_month)]
           AS grain,
       reviewer_country, load_month, count(*) AS n_rows,
       count(DISTINCT reviewer_id) AS n_reviewers, count(DISTINCT email_address) AS n_emails,
       count(DISTINCT review_ip_address) AS n_ips
FROM (SELECT *, CAST(date_trunc('month', ingestion_date) AS DATE) AS load_month FROM stored_reviews)
GROUP BY CUBE (reviewer_country, load_month)
HAVING count(*) > 0
"""


def _release_level_ctes(level: int, partition_clause: str) -> str:
    return f"""
    sized_{level} AS (
        SELECT *, count(DISTINCT reviewer_id) OVER ({partition_clause}) AS people FROM left_{level - 1}),
    released_{level} AS (SELECT {level} AS round_no, * FROM sized_{level} WHERE people >= 5),
    left_{level} AS (SELECT * EXCLUDE (people) FROM sized_{level} WHERE people < 5)"""


ANONYMOUS_RELEASE = f"""
WITH left_0 AS (
    SELECT reviewer_id, review_rating, reviewer_country AS country,
           {sql.to_utc_month("review_date")} AS written, {sql.SUBNET} AS subnet
    FROM stored_reviews WHERE reviewer_id IS NOT NULL),
{_release_level_ctes(1, "PARTITION BY country, written, subnet")},
{_release_level_ctes(2, "PARTITION BY country, written")},
{_release_level_ctes(3, "PARTITION BY country")},
{_release_level_ctes(4, "")}
SELECT round_no, if(round_no <= 3, country, NULL) AS reviewer_country,
       if(round_no <= 2, written, NULL) AS review_month,
       if(round_no = 1, subnet, NULL) AS masked_ip,
       count(*) AS n_rows, count(DISTINCT reviewer_id) AS n_reviewers,
       avg(review_rating) FILTER (review_rating BETWEEN 1 AND 5) AS avg_rating
FROM (FROM released_1 UNION ALL FROM released_2 UNION ALL FROM released_3 UNION ALL FROM released_4)
GROUP BY ALL
"""

ERASURE_REAPPEARANCES = f"""
WITH e AS (SELECT *, nullif({sql.canonical("email_address")}, '') AS address FROM erasure_requests),
s AS MATERIALIZED (SELECT *, {sql.canonical("email_address")} AS address FROM stored_reviews)
SELECT erasure_id, count(*) AS n_rows,
       min(last_updated) AS first_loaded_at, max(last_updated) AS last_loaded_at
FROM e JOIN s ON last_updated > received_at
    AND (s.reviewer_id = nullif(e.reviewer_id, '') OR s.address = e.address)
GROUP BY erasure_id
"""

REQUEST_RESULT_COUNTS = f"""
SELECT q.request_id, {sql.IS_ACCEPTED} AS accepted,
       CASE WHEN accepted THEN count(s.last_updated) END AS n_rows,
       CASE WHEN accepted THEN max(s.last_updated) END AS newest_load
FROM access_requests q
LEFT JOIN stored_reviews s ON {sql.IS_MATCH} AND s.last_updated <= q.requested_at
GROUP BY q.request_id, q.role_name
"""

DISCLOSURE_LEDGER = f"""
SELECT s.reviewer_id, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER ({sql.HAS_SUBJECT_FILTER}) AS n_targeted,
       min(requested_at) AS first_disclosed_at, max(requested_at) AS last_disclosed_at
FROM access_requests q JOIN stored_reviews s ON {sql.IS_MATCH} AND s.last_updated <= q.requested_at
WHERE q.role_name = 'legal' AND s.reviewer_id IS NOT NULL
GROUP BY s.reviewer_id
"""

ACCESS_AUDIT_DAILY = f"""
SELECT {sql.to_utc_date("requested_at")} AS request_day,
       if({sql.IS_ACCEPTED}, role_name, 'refused') AS role_group,
       CASE WHEN {sql.HAS_SUBJECT_FILTER} THEN 'person' WHEN business_id <> '' THEN 'business'
            ELSE 'everything' END AS reach,
       count(*) AS n_requests, count(DISTINCT client_ip) AS n_clients,
       count(*) FILTER (wants_refresh) AS n_refreshes
FROM access_requests q
GROUP BY ALL
"""

EMAIL_PROBE_AUDIT = f"""
SELECT client_ip, {sql.to_utc_date("requested_at")} AS request_day, count(*) AS n_requests,
       count(DISTINCT q.email_address) AS n_addresses, count(DISTINCT s.email_address) AS n_present
FROM access_requests q
LEFT JOIN (SELECT DISTINCT email_address FROM stored_reviews) s ON s.email_address = q.email_address
WHERE {sql.IS_ACCEPTED} AND role_name <> 'legal' AND client_ip IS NOT NULL AND q.email_address <> ''
GROUP BY ALL
HAVING n_addresses >= 8
"""
