"""DuckDB reference queries for `veilhouse.plans.extracts`."""

from veilhouse.plans import shared_sql as sql
from veilhouse.plans.extracts import BUSINESS_ID, EMAIL_ADDRESS, REVIEWER_ID


def _stored_where(condition: str) -> str:
    return f"(SELECT * FROM stored_reviews WHERE {condition})"


_BUSINESS_FILTER = f"business_id = '{BUSINESS_ID}'"
_REVIEWER_FILTER = f"reviewer_id = '{REVIEWER_ID}'"
_EMAIL_FILTER = f"email_address = '{EMAIL_ADDRESS}'"

BUSINESS_EXTRACT = f"SELECT * FROM {sql.masked(_stored_where(_BUSINESS_FILTER))}"

REVIEWER_EXTRACT = f"SELECT * FROM {_stored_where(_REVIEWER_FILTER)}"

EMAIL_EXTRACT = f"SELECT * FROM {sql.masked(_stored_where(_EMAIL_FILTER))}"

COMBINED_FILTER_EXTRACT = f"""
SELECT * FROM {sql.masked(_stored_where(f"{_BUSINESS_FILTER} AND {_REVIEWER_FILTER}"))}
"""

FULL_EXPORT = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in sql.STRING_COLUMNS)})
FROM {sql.masked("stored_reviews")}
"""

REFRESH_THEN_EXTRACT = f"""
SELECT * FROM {sql.overwrite_partitions(sql.LOADED_BATCH)} WHERE {_BUSINESS_FILTER}
"""

ACCOUNT_EXTRACT = f"""
WITH details AS (
    SELECT DISTINCT reviewer_id, reviewer_name, email_address, reviewer_country
    FROM {_stored_where(_REVIEWER_FILTER)})
SELECT 'legal' AS role_name, * FROM details
UNION ALL
SELECT 'analytics', reviewer_id, '[REDACTED]', sha256(email_address), reviewer_country FROM details
"""

CURATED_REVIEWS = f"""
SELECT * EXCLUDE (ingestion_date)
         REPLACE ({sql.to_utc_date("review_date")} AS review_date,
                  {sql.to_utc_date("last_updated")} AS last_updated)
FROM stored_reviews
WHERE review_id IS NOT NULL
"""


def _apply_treatment_sql(name: str) -> str:
    text_masks = f"""
        WHEN 'redact' THEN '[REDACTED]'
        WHEN 'hash_sha256' THEN sha256({name})
        WHEN 'partial_mask' THEN regexp_replace({name}, '[0-9]{{1,3}}$', '***')"""
    return f"""CASE treatments['{name}']
        WHEN 'untagged' THEN {name} WHEN 'granted' THEN {name} WHEN 'unprotected' THEN {name}
        {text_masks if name in sql.STRING_COLUMNS else ""} END AS {name}"""


ROLE_EXPORTS = f"""
WITH roles AS (
    SELECT role_name, map_from_entries(list((col_name, treatment))) AS treatments
    FROM {sql.COLUMN_TREATMENTS} GROUP BY role_name)
SELECT role_name, {", ".join(map(_apply_treatment_sql, sql.STORED_COLUMNS))} FROM roles, stored_reviews
"""

_GRANTED_OR_NULL_COLUMNS = ", ".join(
    f"CASE WHEN '{name}' NOT IN (FROM withheld) THEN {name} END AS {name}"
    for name in sql.STORED_COLUMNS
)

GRANTED_COLUMNS_EXPORT = f"""
WITH withheld AS (SELECT col_name FROM column_tags t WHERE NOT {sql.has_tag_grant("'marketing'")})
SELECT {_GRANTED_OR_NULL_COLUMNS} FROM stored_reviews
"""

_IPV6_PATTERN = (
    r"'\bH(:H){7}\b|\bH(:H){0,6}::(H(:H){0,6}\b|\B)|\B::H(:H){0,6}\b'".replace(
        "H", "[0-9A-Fa-f]{1,4}"
    )
)


def _scrub_text_sql(text: str) -> str:
    original_text = text

    def redact_matches(
        text: str,
        condition: str,
        pattern: str,
        left_boundary: str = "",
        right_boundary: str = "",
    ) -> str:
        # Unicode boundary patterns are slow to compile, so add them only if the base pattern matches.
        should_redact = (
            f"{condition} AND regexp_matches({original_text}, {pattern}, 'i')"
            if left_boundary
            else condition
        )
        pattern = f"if({should_redact}, '({left_boundary})(?:' || {pattern} || ')({right_boundary})', '()()$never')"
        return rf"regexp_replace({text}, {pattern}, '\1[REDACTED]\2', 'gi')"

    name, email, ip = map(
        sql.stripped, ("reviewer_name", "email_address", "review_ip_address")
    )
    email_boundaries = r"^|[^\pL\pM\pN_.%+-]", r"[.-]?$|[.-][^\pL\pM\pN]|[^\pL\pM\pN.-]"
    text = redact_matches(
        text, f"length({email}) >= 5", f"regexp_escape({email})", *email_boundaries
    )
    for pii_pattern in (sql.UNICODE_EMAIL_PATTERN, sql.IPV4_PATTERN, _IPV6_PATTERN):
        text = f"regexp_replace({text}, {pii_pattern}, '[REDACTED]', 'g')"
    for pii_value in (email, ip):
        text = redact_matches(
            text, f"length({pii_value}) >= 5", f"regexp_escape({pii_value})"
        )

    name_parts_pattern = r"'^([^,]*[^,\s])(?:\s*,\s*|\s+)([^,]+)$'"
    first, last = (
        f"regexp_escape(regexp_extract({name}, {name_parts_pattern}, {n}))"
        for n in (1, 2)
    )
    either_order_pattern = (
        rf"{first} || '[\s,]+' || {last} || '|' || {last} || '[\s,]+' || {first}"
    )
    name_pattern = f"if({last} <> '', {either_order_pattern}, regexp_escape({name}))"
    cjk_thai_pattern = r"'[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}\p{Thai}]'"
    use_substring_match = (
        f"length({name}) >= if(regexp_matches({name}, {cjk_thai_pattern}), 2, 5)"
    )
    text = redact_matches(text, use_substring_match, name_pattern)
    word_boundaries = r"^|[^\pL\pM\pN]", r"$|[^\pL\pM\pN]"
    return redact_matches(
        text,
        f"length({name}) > 1 AND NOT {use_substring_match}",
        name_pattern,
        *word_boundaries,
    )


_SCRUBBED_REVIEWS = f"""(
    SELECT * REPLACE ({_scrub_text_sql("review_title")} AS review_title,
                      {_scrub_text_sql("review_content")} AS review_content)
    FROM stored_reviews)"""

SCRUBBED_TEXT_EXPORT = f"SELECT * FROM {sql.masked(_SCRUBBED_REVIEWS)}"

_SUBJECT_ROWS = f"""(
    SELECT q.role_name, q.request_id, s.*
    FROM access_requests q JOIN stored_reviews s ON {sql.IS_MATCH}
    WHERE {sql.IS_ACCEPTED} AND {sql.HAS_SUBJECT_FILTER})"""

SUBJECT_REQUEST_EXTRACTS = f"""
SELECT * EXCLUDE (role_name) FROM {sql.masked(_SUBJECT_ROWS, "role_name <> 'legal'")}
"""

_BUSINESS_ROWS = f"""(
    SELECT asked.role_name, s.*
    FROM (SELECT DISTINCT role_name, business_id FROM access_requests q
          WHERE {sql.IS_ACCEPTED} AND business_id <> '' AND NOT {sql.HAS_SUBJECT_FILTER}) asked
    JOIN stored_reviews s ON s.business_id = asked.business_id)"""

BUSINESS_REQUEST_EXTRACTS = f"""
SELECT * FROM {sql.masked(_BUSINESS_ROWS, "role_name <> 'legal'")}
"""

EXTRACT_DURING_RELOAD = f"""
WITH versions AS (
    SELECT 0 AS table_version, * FROM stored_reviews
    UNION ALL
    SELECT 1, * FROM {sql.overwrite_partitions(sql.LOADED_BATCH)}),
served AS (
    SELECT *, if(wants_refresh, 1, 0) AS table_version,
           min(request_id) OVER (
               PARTITION BY wants_refresh IS TRUE, role_name = 'legal', coalesce(business_id, ''),
                            coalesce(reviewer_id, ''), coalesce(email_address, '')) AS extract_id
    FROM access_requests q WHERE {sql.IS_ACCEPTED})
SELECT q.request_id, q.role_name, q.table_version, q.extract_id,
       count(s.last_updated) AS n_rows, max(s.last_updated) AS newest_load
FROM served q LEFT JOIN versions s ON s.table_version = q.table_version AND {sql.IS_MATCH}
GROUP BY ALL
"""
