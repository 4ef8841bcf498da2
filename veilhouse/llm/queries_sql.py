"""DuckDB reference SQL for the corpus queries, covering the output that SQL can express."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
)"""

# Language model score columns that depend only on token counts. '' is the end-of-document token.
UNIGRAM_SCORES = f"""
WITH {_WORDS_CTE},
folds AS (
    SELECT doc_id, xor(list_reduce(
        flatten([
            [(ascii(digit) >> place) & 1 FOR place IN range(8)]
            FOR digit IN string_split(doc_id::VARCHAR, '')
        ]),
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
        4294967295
    ), 4294967295) % 5 = 1 AS held_out
    FROM documents
),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, '')) AS token
    FROM words JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10(
        (coalesce(c, 0) + 0.5) / (SELECT coalesce(sum(c), 0) + 0.5 * (count(*) + 1) FROM counts)
    )) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

# Source mix columns that do not depend on random sampling.
SOURCE_TARGETS = f"""
WITH {_WORDS_CTE},
sources AS (
    SELECT source, sum(len(words))::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM words GROUP BY source
),
-- The words per unit of weight if all sources that fill up sooner are at their ceiling.
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER sooner - source_size))
        / (sum(weight) OVER () - sum(weight) OVER sooner + weight) AS level
    FROM sources
    WINDOW sooner AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, len(words) AS size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM words JOIN sources ON words.source IS NOT DISTINCT FROM sources.source
"""

NEAR_DUPLICATE_TEXTS = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(any_value(sizes.n), 0) AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY html), page_id)
        END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""
