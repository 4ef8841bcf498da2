"""SQL reference implementations of the plans in `veilhouse.plans.quality`."""

from veilhouse.plans import shared_sql as sql

_RAW_WITH_INGESTION_DATE = (
    f"(SELECT *, {sql.to_utc_date('last_updated')} AS ingestion_date FROM raw_reviews)"
)


def _build_failure_conditions(unique_key: str) -> dict[str, str]:
    is_duplicate = (
        f"review_id IS NOT NULL AND count(*) OVER (PARTITION BY {unique_key}) > 1"
    )
    return {
        "id_present": sql.ROW_FAILURE_CONDITIONS["id_present"],
        "id_unique": is_duplicate,
        **sql.ROW_FAILURE_CONDITIONS,
    }


def _failed_rule_names_sql(failure_conditions: dict[str, str]) -> str:
    case_exprs = (
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in failure_conditions.items()
    )
    return f"concat_ws(',', {', '.join(case_exprs)})"


VALIDATE_REVIEWS = f"SELECT *, {_failed_rule_names_sql(_build_failure_conditions('review_id'))} AS failed_rules FROM raw_reviews"

QUALITY_GATED_PUBLISH = f"""
WITH batch AS (
    SELECT ingestion_date, count(*) AS n, count(*) FILTER (NOT {sql.IS_VALID}) AS bad
    FROM {_RAW_WITH_INGESTION_DATE} GROUP BY ALL),
old AS (SELECT ingestion_date, count(*) AS had FROM stored_reviews GROUP BY ALL)
SELECT ingestion_date,
       CASE WHEN n IS NULL THEN 'untouched' WHEN 4 * bad <= n THEN 'published'
            ELSE 'held' END AS outcome,
       coalesce(n, 0) AS rows_read, coalesce(bad, 0) AS rows_invalid,
       if(4 * bad <= n, n - bad, coalesce(had, 0)) AS rows_in_table
FROM batch FULL JOIN old USING (ingestion_date)
"""

_REPAIRED_REVIEWS = rf"""(
    SELECT * REPLACE (
        {sql.stripped("email_address")} AS email_address,
        {sql.stripped("review_ip_address")} AS review_ip_address,
        regexp_replace(review_date, '^ *(\d\d)/(\d\d)/(\d\d\d\d) *$', '\3-\2-\1') AS review_date)
    FROM (SELECT * FROM raw_reviews WHERE NOT {sql.IS_VALID}))"""

QUARANTINE_REPLAY = f"SELECT * EXCLUDE (ingestion_date) FROM {sql.typed(sql.filter_valid(_REPAIRED_REVIEWS))}"

STAGE_COUNTS = f"""
SELECT ingestion_date, count(*) AS rows_read, count(*) AS rows_typed,
       count(*) FILTER (NOT ok) AS rows_rejected,
       count(*) FILTER (ok) - count(DISTINCT review_id) FILTER (ok) AS rows_superseded,
       count(DISTINCT review_id) FILTER (ok) AS rows_stored
FROM (SELECT *, {sql.IS_VALID} AS ok FROM {_RAW_WITH_INGESTION_DATE})
GROUP BY ALL
"""

CAST_LOSSES = rf"""
WITH losses AS (
    SELECT 'review_rating' AS col_name, review_rating AS text, ingestion_date,
           CASE WHEN {sql.parse_integer_part("review_rating")} IS NULL THEN 'nulled'
                WHEN regexp_matches(review_rating, '\.0*[1-9]') THEN 'truncated' END AS loss
    FROM {_RAW_WITH_INGESTION_DATE}
    UNION ALL
    SELECT 'review_date', review_date, ingestion_date,
           CASE WHEN {sql.parse_timestamp("review_date")} IS NULL THEN 'nulled' END
    FROM {_RAW_WITH_INGESTION_DATE})
SELECT col_name, loss,
       regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS n_rows, min(ingestion_date) AS first_day, max(ingestion_date) AS last_day
FROM losses
WHERE text IS NOT NULL AND loss IS NOT NULL
GROUP BY ALL
"""

_DAILY_FAILURE_CONDITIONS = _build_failure_conditions("review_id, ingestion_date")

RULE_SCORECARD = f"""
WITH labelled AS (SELECT ingestion_date, {_failed_rule_names_sql(_DAILY_FAILURE_CONDITIONS)} AS failed FROM {_RAW_WITH_INGESTION_DATE})
SELECT ingestion_date, rule_name, count(*) AS rows_checked,
       count(*) FILTER (list_contains(string_split(failed, ','), rule_name)) AS rows_failed,
       count(*) FILTER (failed = rule_name) AS rows_failed_alone,
       rows_failed / rows_checked AS fail_share
FROM (SELECT *, unnest({list(_DAILY_FAILURE_CONDITIONS)}) AS rule_name FROM labelled)
GROUP BY ingestion_date, rule_name
"""

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"SELECT ingestion_date, '{name}' AS col_name, {name} AS text FROM {_RAW_WITH_INGESTION_DATE}"
    for name in sql.FIELD_COLUMNS
)

RULE_TRIAL_REPORT = rf"""
WITH usable AS MATERIALIZED (
    SELECT * FROM quality_rules
    WHERE col_name IN {sql.FIELD_COLUMNS} AND CASE rule_name
        WHEN 'not_null' THEN true
        WHEN 'unique' THEN true
        WHEN 'type' THEN rule_arg IN ('integer', 'date')
        WHEN 'allowed_values' THEN regexp_full_match(rule_arg, ' *[+-]?\d+ *(, *[+-]?\d+ *)*')
        WHEN 'max_date' THEN rule_arg = 'today'
        WHEN 'regex' THEN TRY(regexp_full_match('', rule_arg)) IS NOT NULL
        WHEN 'min_length' THEN regexp_full_match(rule_arg, ' *\+?\d+ *') END),
cells AS (
    SELECT *, count(*) OVER (PARTITION BY col_name, text) AS copies,
           {sql.parse_integer("text")} AS number, {sql.parse_timestamp("text")} AS instant
    FROM ({_UNPIVOTED_VALUES})),
failures AS (
    SELECT rule_id, count(copies) FILTER (CASE
        WHEN text IS NULL THEN rule_name = 'not_null'
        WHEN rule_name = 'unique' THEN copies > 1
        WHEN rule_name = 'type' THEN if(rule_arg = 'integer', number IS NULL, instant IS NULL)
        WHEN rule_name = 'allowed_values'
            THEN NOT list_contains(TRY_CAST(string_split(rule_arg, ',') AS BIGINT[]), number)
        WHEN rule_name = 'max_date' THEN {sql.to_utc_date("instant")} > ingestion_date
        WHEN rule_name = 'regex' THEN NOT regexp_full_match(text, rule_arg)
        WHEN rule_name = 'min_length' THEN length(text) < TRY_CAST(rule_arg AS BIGINT)
        END) AS rows_failed
    FROM usable LEFT JOIN cells USING (col_name)
    GROUP BY rule_id)
SELECT rule_id, rule_set, rows_failed FROM quality_rules LEFT JOIN failures USING (rule_id)
"""

PRIMARY_KEY_VIOLATIONS = f"""
WITH variants AS (
    SELECT {sql.FIELDS}, ingestion_date, count(*) AS n FROM stored_reviews GROUP BY ALL)
SELECT review_id, ingestion_date,
       CASE WHEN review_id IS NULL THEN 'null_key' WHEN count(*) > 1 THEN 'conflict'
            ELSE 'copies' END AS problem,
       CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_variants
FROM variants
GROUP BY review_id, ingestion_date
HAVING review_id IS NULL OR sum(n) > 1
"""

_LINE_ITEM_FAILURES = {
    "primary_key": """l_orderkey IS NULL OR l_linenumber IS NULL
        OR count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1""",
    "part_present": "l_partkey IS NULL",
    "quantity_type": "NOT (isfinite(l_quantity) AND l_quantity = floor(l_quantity))",
    "flag_allowed": "l_returnflag NOT IN ('A', 'N', 'R')",
    "ship_max": "CAST(l_shipdate AS DATE) > DATE '2001-06-30'",
}

LINEITEM_RULE_CHECK = f"""
SELECT l_orderkey, l_linenumber, l_partkey, {_failed_rule_names_sql(_LINE_ITEM_FAILURES)} AS failed_rules
FROM lineitem
QUALIFY failed_rules <> ''
"""

COLUMN_PROFILE = f"""
SELECT ingestion_date, col_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
       count(*) FILTER (trim(text, ' ') = '') AS n_blank, count(DISTINCT text) AS n_distinct,
       CAST(min(length(text)) AS INTEGER) AS min_length,
       CAST(max(length(text)) AS INTEGER) AS max_length, avg(length(text)) AS avg_length
FROM ({_UNPIVOTED_VALUES})
GROUP BY ALL
"""

ATTRIBUTE_CONFLICTS = """
WITH claims(col_name, owner_id, text) AS (
    SELECT 'business_name', business_id, business_name FROM stored_reviews
    UNION ALL SELECT 'reviewer_name', reviewer_id, reviewer_name FROM stored_reviews
    UNION ALL SELECT 'email_address', reviewer_id, email_address FROM stored_reviews
    UNION ALL SELECT 'reviewer_country', reviewer_id, reviewer_country FROM stored_reviews)
SELECT col_name, owner_id, count(*) AS n_values, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(n) - max(n) AS BIGINT) AS n_minority
FROM (SELECT *, count(*) AS n FROM claims
      WHERE owner_id IS NOT NULL AND text IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
"""

LOAD_VOLUME_ALERTS = """
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))
                AS DATE) AS ingestion_date
    FROM stored_reviews),
volumes AS (
    SELECT ingestion_date, count(last_updated) AS n_rows
    FROM calendar LEFT JOIN stored_reviews USING (ingestion_date) GROUP BY ALL),
compared AS (
    SELECT *, CASE WHEN count(*) OVER week = 7
                   THEN CAST(median(n_rows) OVER week AS BIGINT) END AS baseline
    FROM volumes
    WINDOW week AS (ORDER BY ingestion_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN n_rows = 0 THEN 'missing' WHEN n_rows > 2 * baseline THEN 'high'
               WHEN 2 * n_rows < baseline THEN 'low' ELSE 'ok' END AS alert
FROM compared
"""


def _drift_column_values(reviews: str) -> str:
    return f"""(
        SELECT ingestion_date, unnest(['review_rating', 'reviewer_country']) AS col_name,
               unnest([CAST(review_rating AS VARCHAR), reviewer_country]) AS text
        FROM {reviews})"""


DISTRIBUTION_DRIFT = f"""
WITH new AS {_drift_column_values(sql.typed("raw_reviews"))},
days AS (SELECT ingestion_date, col_name, count(*) AS n_rows FROM new GROUP BY ALL),
old AS (SELECT col_name, text, count(*) AS n FROM {_drift_column_values("stored_reviews")} GROUP BY ALL),
n_stored AS (SELECT count(*) FROM stored_reviews),
scaled_shares AS (
    SELECT ingestion_date, col_name, n_rows, text, (FROM n_stored) AS share
    FROM new JOIN days USING (ingestion_date, col_name)
    UNION ALL
    SELECT ingestion_date, col_name, n_rows, text, -n * n_rows FROM old JOIN days USING (col_name)),
gaps AS (SELECT * EXCLUDE (share), sum(share) AS gap FROM scaled_shares GROUP BY ALL)
SELECT ingestion_date, col_name, n_rows,
       sum(abs(gap)) / nullif(2 * n_rows * (FROM n_stored), 0) AS distance
FROM gaps
GROUP BY 1, 2, 3
"""

RELOAD_DIFF = f"""
WITH new AS {sql.typed("raw_reviews")},
variants AS (
    SELECT ingestion_date, {sql.FIELDS},
           count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
    FROM (SELECT *, false AS is_new FROM stored_reviews UNION ALL SELECT *, true FROM new)
    WHERE ingestion_date IN (SELECT ingestion_date FROM new
                             INTERSECT SELECT ingestion_date FROM stored_reviews)
    GROUP BY ALL)
SELECT ingestion_date, review_id,
       CASE WHEN sum(n_new) = 0 THEN 'lost' WHEN sum(n_old) = 0 THEN 'added'
            WHEN min(n_old * n_new) > 0 THEN 'same' ELSE 'changed' END AS effect,
       CAST(sum(n_old) AS BIGINT) AS old_rows, CAST(sum(n_new) AS BIGINT) AS new_rows
FROM variants
GROUP BY ingestion_date, review_id
"""
