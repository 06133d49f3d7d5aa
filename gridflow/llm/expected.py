"""Brute-force DuckDB SQL that computes the expected results of the exact queries. Input tables must exist as views."""

ARCHIVED_RECORDS = r"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), described AS (
    SELECT *, strlen(payload) AS payload_bytes, sha1(payload) AS hex, page_id IS DISTINCT FROM original AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda digit: substr(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substr(hex, 1 + digit // 8 * 10, 10))::BIGINT >> (35 - digit % 8 * 5)) & 31), 1
    )), '') AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original END AS refers_to,
    CASE WHEN is_revisit THEN 1 ELSE greatest(ceil(payload_bytes / 65536), 1) END::INTEGER AS n_chunks,
    true AS digest_matches
FROM described
"""

REPEATED_STRINGS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS data, octet_length(data) AS n_bytes
    FROM documents
), repeated AS (
    SELECT doc, start FROM (SELECT doc, data, unnest(range(n_bytes - 199)) AS start FROM docs)
    QUALIFY count(*) OVER (PARTITION BY md5_number(data[start + 1 : start + 200])) > 1
), stops AS (
    SELECT doc, start, true AS is_repeat FROM repeated UNION ALL SELECT doc, n_bytes, false FROM docs
), gaps AS (
    SELECT *, lag(start + 200) OVER (PARTITION BY doc ORDER BY start) AS covered_to FROM stops
    QUALIFY covered_to IS NULL OR covered_to < start
)
SELECT doc_id, n_bytes,
    (n_bytes - sum(start - coalesce(covered_to, 0)))::BIGINT AS n_removed,
    count(*) FILTER (is_repeat) AS n_spans,
    sha256(unhex(string_agg(hex(data[coalesce(covered_to, 0) + 1 : start]), '' ORDER BY start))) AS kept_sha256
FROM docs JOIN gaps USING (doc)
GROUP BY doc, doc_id, n_bytes
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))), lambda n: array_to_string(words[n + 1 : n + 5], ' ')
    )) AS shingles
    FROM split
), members AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc, two.doc AS other FROM members one JOIN members two USING (shingle)
    GROUP BY one.doc, two.doc, one.size, two.size
    HAVING 100 * count(*) >= 75 * (one.size + two.size - count(*))
), reached(doc, other) AS (
    SELECT doc, doc FROM sets
    UNION
    SELECT reached.doc, links.other FROM reached JOIN links ON links.doc = reached.other
)
SELECT own.doc_id, len(own.shingles) AS n_shingles, min(others.doc_id) AS component_id, count(*) AS group_size
FROM sets own JOIN reached USING (doc) JOIN sets others ON others.doc = reached.other
GROUP BY own.doc, own.doc_id, n_shingles
"""
