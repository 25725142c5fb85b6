"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[at_:at_ + 4], ' ') FOR at_ IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, other
    FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN 'revisit' ELSE 'response' END
        AS record_type,
    CASE WHEN record_type = 'revisit' THEN first_id END AS refers_to
FROM payloads
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part,
        if(len(words) < 100, 'A', '')
            || if(100 * list_unique(words) < 80 * len(words), 'B', '')
            || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', '')
            || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
            || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), beginnings AS (
    SELECT '' AS letters
    UNION ALL
    SELECT letters || letter FROM beginnings, unnest(['A', 'B', 'C', 'D', 'E']) AS filters(letter)
    WHERE NOT contains(letters, letter)
), outcomes AS (
    SELECT *, contains(failed, letters[step]) AS fails,
        translate(failed, letters[:step - 1], '') <> failed AS is_gone
    FROM judged, beginnings, range(1, 6) AS steps(step) WHERE length(letters) = 5
), counts AS (
    SELECT part, letters AS filter_order, step::INTEGER AS step,
        count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
        count(*) FILTER (fails AND NOT is_gone) AS removed,
        count(*) FILTER (fails AND is_gone) AS redundant,
        count(*) FILTER (failed = letters[step]) AS unique_fails,
        count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
        count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""
