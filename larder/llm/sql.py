"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS size FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT common.a, common.b FROM common JOIN sizes x ON x.doc_id = common.a JOIN sizes y ON y.doc_id = common.b
    WHERE 100 * common.size >= 85 * (x.size + y.size - common.size)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

KEPT_WORDS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM split),
counted AS (SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS is_repeated FROM placed),
judged AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
resolved AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to, NULL::VARCHAR AS fault
FROM resolved
"""
