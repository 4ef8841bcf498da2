"""Shared SQL fragments in the DuckDB dialect.

They are written independently of the Spark code so the two implementations can be cross-checked,
and favour simplicity over scalability.
"""

ATTRIBUTE_COLUMNS = (
    "reviewer_name",
    "review_title",
    "review_rating",
    "review_content",
    "review_ip_address",
    "business_id",
    "business_name",
    "reviewer_id",
    "email_address",
    "reviewer_country",
    "review_date",
)
FIELD_COLUMNS = ("review_id", *ATTRIBUTE_COLUMNS)
STORED_COLUMNS = (*FIELD_COLUMNS, "last_updated", "ingestion_date")
STRING_COLUMNS = tuple(
    name for name in FIELD_COLUMNS if name not in ("review_rating", "review_date")
)
ATTRIBUTES = ", ".join(ATTRIBUTE_COLUMNS)
FIELDS = ", ".join(FIELD_COLUMNS)

EMAIL = r"'[\w.%+-]+@[\w.-]+\.[A-Za-z]{2,}'"
UNICODE_EMAIL_PATTERN = r"'[\pL\pM\pN_.%+-]+@[\pL\pM\pN_.-]+\.[\pL\pM]{2,}'"
IPV4_PATTERN = r"'[0-9]{1,3}(\.[0-9]{1,3}){3}'"


def to_utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def to_utc_month(timestamp: str) -> str:
    return f"CAST(date_trunc('month', {to_utc_date(timestamp)}) AS DATE)"


def stripped(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(13))"


def ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def canonical(email: str) -> str:
    return ascii_lower(stripped(email))


def parse_integer(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(trim({text}, ' ') AS INTEGER) END"""


def parse_integer_part(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER)"


def parse_timestamp(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    time_pattern = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    offset_pattern = "Z|[+-]((0[0-9]|1[0-7]):?[0-5][0-9]|18:?00)"
    timestamp_pattern = (
        f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{time_pattern}({offset_pattern})?)?"
    )
    return f"""CASE WHEN regexp_full_match({trimmed}, '{timestamp_pattern}') AND {trimmed} NOT LIKE '0000%'
        THEN TRY_CAST({trimmed} || CASE length({trimmed})
            WHEN 10 THEN ' 00:00:00Z' WHEN 19 THEN 'Z' ELSE '' END AS TIMESTAMPTZ) END"""


SUBNET = f"""CASE WHEN regexp_full_match(review_ip_address, {IPV4_PATTERN})
    THEN regexp_replace(review_ip_address, '[0-9]+$', '***') END"""

# Failure condition for each row-level validation rule on raw reviews.
ROW_FAILURE_CONDITIONS = {
    "id_present": "review_id IS NULL",
    "rating_type": f"review_rating IS NOT NULL AND {parse_integer('review_rating')} IS NULL",
    "rating_range": f"{parse_integer('review_rating')} NOT BETWEEN 1 AND 5",
    "date_type": f"review_date IS NOT NULL AND {parse_timestamp('review_date')} IS NULL",
    "date_max": f"{to_utc_date(parse_timestamp('review_date'))} > {to_utc_date('last_updated')}",
    "email_shape": f"NOT regexp_full_match(email_address, {EMAIL})",
    "ip_shape": f"NOT regexp_full_match(review_ip_address, {IPV4_PATTERN})",
    "content_length": "length(review_content) < 5",
}
IS_VALID = (
    "("
    + " AND ".join(
        f"({condition}) IS NOT TRUE" for condition in ROW_FAILURE_CONDITIONS.values()
    )
    + ")"
)


def filter_valid(raw_reviews: str) -> str:
    return f"(SELECT * FROM {raw_reviews} WHERE {IS_VALID})"


def typed(raw_reviews: str) -> str:
    """Build a subquery that casts raw reviews to the stored table's schema."""
    return f"""(
        SELECT * REPLACE ({parse_integer_part("review_rating")} AS review_rating,
                          {parse_timestamp("review_date")} AS review_date),
               {to_utc_date("last_updated")} AS ingestion_date
        FROM {raw_reviews})"""


def select_latest(reviews: str, partition_by: str = "review_id") -> str:
    tiebreakers = ("last_updated", *ATTRIBUTE_COLUMNS, "ingestion_date")
    return f"""(
        SELECT * FROM {reviews}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {partition_by}
            ORDER BY coalesce(review_date, last_updated) DESC,
                     {", ".join(f"{name} DESC NULLS LAST" for name in tiebreakers)}))"""


def masked(reviews: str, condition: str = "true") -> str:
    masks = {
        "reviewer_name": "'[REDACTED]'",
        "review_ip_address": "regexp_replace(review_ip_address, '[0-9]{1,3}$', '***')",
        "business_name": "'[REDACTED]'",
        "email_address": "sha256(email_address)",
    }
    replacements = ", ".join(
        f"if({condition}, {mask}, {name}) AS {name}" for name, mask in masks.items()
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {reviews})"


def overwrite_partitions(batch: str) -> str:
    """Build a subquery for the stored table after ``batch`` overwrites matching date partitions."""
    return f"""(
        WITH batch AS {batch}
        SELECT * FROM batch
        UNION ALL
        SELECT * FROM stored_reviews
        WHERE ingestion_date NOT IN (SELECT ingestion_date FROM batch))"""


def exclude_erased(reviews: str) -> str:
    return f"""(
        SELECT * FROM {reviews} s
        WHERE NOT EXISTS (SELECT 1 FROM erasure_requests e
                          WHERE e.reviewer_id = s.reviewer_id AND e.reviewer_id <> '')
          AND NOT EXISTS (SELECT 1 FROM erasure_requests e
                          WHERE {canonical("e.email_address")} = {canonical("s.email_address")}
                            AND {canonical("e.email_address")} <> ''))"""


def sessionize(
    events: str, partition_by: str, timestamp_col: str, gap_seconds: int
) -> str:
    """Build a subquery that numbers sessions; a gap over ``gap_seconds`` starts a new one."""
    return f"""(
        SELECT *, count(*) FILTER (pause > {gap_seconds} * 1e6)
                  OVER (PARTITION BY {partition_by} ORDER BY {timestamp_col}) AS run_no
        FROM (SELECT *, epoch_us({timestamp_col})
                        - lag(epoch_us({timestamp_col})) OVER (PARTITION BY {partition_by} ORDER BY {timestamp_col}) AS pause
              FROM {events}))"""


def has_tag_grant(role: str) -> str:
    """Build a predicate testing whether ``role`` is granted the tag of column_tags row ``t``."""
    return rf"""EXISTS (
        SELECT 1 FROM role_grants g
        WHERE g.role_name = {role}
          AND regexp_full_match(
              t.policy_tag, replace(regexp_escape(g.tag_pattern), '\*', '.*'), 's'))"""


# Access or masking treatment for each role and stored column, resolved from the policy tables.
COLUMN_TREATMENTS = f"""(
    SELECT r.role_name, c.col_name, t.policy_tag,
           CASE WHEN t.policy_tag IS NULL THEN 'untagged'
                WHEN {has_tag_grant("r.role_name")} THEN 'granted'
                ELSE coalesce(m.mask_name, 'unprotected') END AS treatment
    FROM (SELECT DISTINCT role_name FROM role_grants) r
    JOIN (SELECT unnest({list(STORED_COLUMNS)}) AS col_name) c ON true
    LEFT JOIN column_tags t ON t.col_name = c.col_name
    LEFT JOIN mask_rules m ON m.policy_tag = t.policy_tag)"""

CURRENT_REVIEWS = select_latest(
    "(SELECT * FROM stored_reviews WHERE review_id IS NOT NULL)"
)
LOADED_BATCH = select_latest(
    typed(filter_valid("raw_reviews")), "review_id, ingestion_date"
)

# These predicates expect requests to be aliased as q and reviews as s.
IS_ACCEPTED = """coalesce(
    q.role_name IN ('legal', 'analytics', 'data_science', 'data_engineering', 'marketing'),
    false)"""
HAS_SUBJECT_FILTER = (
    "(coalesce(q.reviewer_id, '') <> '' OR coalesce(q.email_address, '') <> '')"
)
IS_MATCH = " AND ".join(
    f"(coalesce(q.{name}, '') = '' OR q.{name} = s.{name})"
    for name in ("business_id", "reviewer_id", "email_address")
)

# One row per CSV record in the archived files, split into fields. The header has record_no 0.
CSV_RECORDS = r"""(
    SELECT file_id, arrived_at, record_no,
           [if(f LIKE ',"%', replace(f[3:-2], '""', '"'), f[2:])
            FOR f IN regexp_extract_all(',' || record, ',(?:"(?:[^"]|"")*"|[^,]*)')] AS fields
    FROM (
        SELECT file_id, arrived_at, unnest(records) AS record,
               generate_subscripts(records, 1) - 1 AS record_no
        FROM (SELECT *, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
                                           '(?:"[^"]*"|[^"\r\n])+') AS records
              FROM review_files)))"""

_POSITIONAL_COLUMNS = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(FIELD_COLUMNS, 1)
)
CSV_REVIEWS = f"""(
    SELECT {_POSITIONAL_COLUMNS}, arrived_at AS last_updated FROM {CSV_RECORDS} WHERE record_no > 0)"""
