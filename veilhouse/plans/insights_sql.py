"""DuckDB reference queries for `veilhouse.plans.insights`, excluding the approximate plans."""

from veilhouse.plans import shared_sql as sql

BUSINESS_RATING_SUMMARY = f"""
SELECT business_id, count(*) AS n_reviews,
       count(*) FILTER (review_rating BETWEEN 1 AND 5) AS n_rated,
       {", ".join(f"count(*) FILTER (review_rating = {n}) AS stars_{n}" for n in range(1, 6))},
       avg(review_rating) FILTER (review_rating BETWEEN 1 AND 5) AS avg_rating,
       count(DISTINCT email_address) AS n_email_hashes
FROM {sql.CURRENT_REVIEWS}
WHERE business_id IS NOT NULL
GROUP BY business_id
"""

_REVIEWS_WITH_PLAUSIBLE_DATES = f"""(
    SELECT * FROM {sql.CURRENT_REVIEWS}
    WHERE business_id IS NOT NULL AND {sql.to_utc_date("review_date")} <= ingestion_date)"""

BUSINESS_RATING_TREND = f"""
WITH rated AS (
    SELECT business_id, {sql.to_utc_month("review_date")} AS written, review_rating
    FROM {_REVIEWS_WITH_PLAUSIBLE_DATES} WHERE review_rating BETWEEN 1 AND 5),
aged AS (
    SELECT *, date_diff('month', written, review_month) AS age
    FROM (SELECT DISTINCT business_id, written AS review_month FROM rated)
    JOIN rated USING (business_id))
SELECT business_id, review_month, count(*) FILTER (age = 0) AS n_rated,
       avg(review_rating) FILTER (age = 0) AS avg_rating,
       avg(review_rating) FILTER (age = 1) AS prior_avg_rating,
       avg(review_rating) FILTER (age BETWEEN 0 AND 2) AS avg_rating_3m
FROM aged
GROUP BY ALL
"""

RECENT_REVIEWS_PER_BUSINESS = f"""
SELECT CAST(row_number() OVER (PARTITION BY business_id ORDER BY review_date DESC, review_id)
            AS INTEGER) AS recency_rank, *
FROM {sql.masked(_REVIEWS_WITH_PLAUSIBLE_DATES)}
QUALIFY recency_rank <= 3
"""

_REVIEWS_WITH_SUBNET = f"""(
    SELECT *, {sql.SUBNET} AS masked_ip FROM stored_reviews
    WHERE business_id IS NOT NULL AND reviewer_id IS NOT NULL AND review_date IS NOT NULL
      AND masked_ip IS NOT NULL)"""

SUBNET_REVIEW_BURSTS = f"""
SELECT business_id, masked_ip, min(review_date) AS started_at, max(review_date) AS ended_at,
       count(DISTINCT reviewer_id) AS n_reviewers, count(DISTINCT review_id) AS n_reviews
FROM {sql.sessionize(_REVIEWS_WITH_SUBNET, "business_id, masked_ip", "review_date", 3600)}
GROUP BY business_id, masked_ip, run_no
HAVING n_reviewers >= 5
"""

_LAST_KNOWN_COLUMNS = ", ".join(
    f"first({name} ORDER BY last_updated DESC, {name} DESC) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("reviewer_name", "email_address", "reviewer_country")
)

REVIEWER_ACCOUNTS = f"""
SELECT reviewer_id, {_LAST_KNOWN_COLUMNS}, count(DISTINCT review_id) AS n_reviews,
       count(DISTINCT business_id) AS n_businesses,
       min(last_updated) AS first_loaded_at, max(last_updated) AS last_loaded_at
FROM stored_reviews
WHERE reviewer_id IS NOT NULL
GROUP BY reviewer_id
"""

_ACCOUNTS_AND_LINKS_CTES = f"""
accounts AS (SELECT DISTINCT reviewer_id FROM stored_reviews WHERE reviewer_id IS NOT NULL),
uses AS (
    SELECT * FROM (
        SELECT DISTINCT reviewer_id, {sql.canonical("email_address")} AS address
        FROM stored_reviews WHERE reviewer_id IS NOT NULL AND contains(email_address, '@'))
    QUALIFY count(*) OVER (PARTITION BY address) <= 20),
links AS (
    SELECT DISTINCT a.reviewer_id AS here, b.reviewer_id AS there
    FROM uses a JOIN uses b ON a.address = b.address AND a.reviewer_id <> b.reviewer_id)"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {_ACCOUNTS_AND_LINKS_CTES},
reaches(reviewer_id, other) AS (
    SELECT reviewer_id, reviewer_id FROM accounts
    UNION
    SELECT reviewer_id, there FROM reaches JOIN links ON here = other)
SELECT reviewer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reaches GROUP BY ALL
"""

LINKED_ACCOUNT_SEARCH = f"""
WITH RECURSIVE {_ACCOUNTS_AND_LINKS_CTES},
walks(reviewer_id, hops, erasure_id) AS (
    SELECT reviewer_id, 0, erasure_id
    FROM accounts JOIN erasure_requests USING (reviewer_id) WHERE reviewer_id <> ''
    UNION
    SELECT there, hops + 1, erasure_id FROM walks JOIN links ON here = reviewer_id
    WHERE hops < (SELECT count(DISTINCT here) FROM links))
SELECT * FROM walks
QUALIFY 1 = row_number() OVER (PARTITION BY reviewer_id ORDER BY hops, erasure_id)
"""
