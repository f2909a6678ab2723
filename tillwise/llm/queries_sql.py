"""DuckDB reference queries for the exact corpus reports. They use brute-force comparisons and
are only suitable for small tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), sought AS (
    SELECT item, array_to_string(words[start : start + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS start FROM items)
), passages AS (
    SELECT doc, start, width, string_agg(word, ' ') OVER (
        PARTITION BY doc, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS passage, start + width - 1 <= n_words AS whole
    FROM (
        SELECT doc, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS start
        FROM docs
    ), (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (
        SELECT doc, item, unnest(range(start, start + width)) AS place
        FROM passages JOIN sought USING (passage) WHERE whole
    ) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_SPACED_WORDS} AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (
        SELECT doc, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS start
        FROM docs
    ) QUALIFY start <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc, count(*) AS size FROM shingles GROUP BY doc
), links AS MATERIALIZED (
    SELECT pairs.doc, other, shared = ours.size AND shared = theirs.size AS equal
    FROM (
        SELECT a.doc, b.doc AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) pairs JOIN sizes ours USING (doc) JOIN sizes theirs ON theirs.doc = other
    WHERE 100 * shared >= 80 * (ours.size + theirs.size - shared)
), reached AS (
    SELECT doc, doc_id AS id FROM docs
    UNION SELECT other, id FROM reached JOIN links USING (doc)
), twins AS (
    SELECT other AS doc, min(doc_id) AS twin_id FROM links JOIN docs USING (doc)
    WHERE equal GROUP BY other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    coalesce(twin_id, doc_id) AS representative_id
FROM docs JOIN (SELECT doc, min(id) AS component_id FROM reached GROUP BY doc) USING (doc)
LEFT JOIN sizes USING (doc) LEFT JOIN twins USING (doc)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        payload_bytes >= 100 AND page_id > first_id AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, first_id, NULL) AS refers_to, NULL::VARCHAR AS fault
FROM payloads
"""

REPEATED_PASSAGES = """
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), places AS MATERIALIZED (
    SELECT doc, place, hex(bytes[place : place]) AS byte,
        if(place + 199 <= octet_length(bytes), md5_number(bytes[place : place + 199]), NULL) AS run
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM docs)
), judged AS (
    SELECT doc, place, byte, bool_or(copies IS NOT NULL) OVER (
        PARTITION BY doc ORDER BY place ROWS 199 PRECEDING
    ) AS removed
    FROM places LEFT JOIN (
        SELECT run, count(*) AS copies FROM places GROUP BY run HAVING copies > 1
    ) USING (run)
), totals AS (
    SELECT doc, count(*) FILTER (removed) AS n_removed,
        count(*) FILTER (removed AND NOT continues) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (
        SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc ORDER BY place) AS continues
        FROM judged
    ) GROUP BY doc
)
SELECT doc_id, octet_length(bytes) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
    coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM docs LEFT JOIN totals USING (doc)
"""
