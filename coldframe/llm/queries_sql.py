"""Brute-force DuckDB reference SQL for the exact corpus queries. Tests compare its results with Spark's."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.size + b.size - n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

# Covers only the columns up to base_labels. Labels added by the similarity join are tested in Python.
LICENSE_PHRASES = f"""
WITH
phrases(label, phrase) AS (VALUES
    ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
    ('cc-by-nc', ['cc', 'by', 'nc'])),
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS place
    FROM texts JOIN phrases ON list_has_all(words, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

BENCHMARK_OVERLAP = f"""
WITH
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest([words[i + 1:i + size] FOR i IN range(len(words))]) AS phrase
    FROM texts JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(words)),
hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(place, place + len(phrase))) AS word
    FROM runs JOIN windows USING (phrase))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""

ARCHIVED_PAGES = """
WITH
payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

NEAREST_EMBEDDINGS = """
WITH
codes AS (
    SELECT vec_id, array_to_string([if(x > 0 AND NOT isnan(x), '1', '0') FOR x IN embedding], '') AS code
    FROM embeddings WHERE len(embedding) > 0),
distances AS (
    SELECT asking.vec_id AS query_id, codes.vec_id, hamming(asking.code, codes.code)::INT AS distance
    FROM codes asking JOIN codes ON asking.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank, vec_id, distance
FROM distances QUALIFY rank <= 10
"""
