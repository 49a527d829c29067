"""DuckDB reference SQL used by the tests, for the corpus queries that plain SQL can express."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item, size, unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
),
places AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS run
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (SELECT doc_id, item, unnest(range(place, place + size)) AS word FROM places JOIN windows USING (run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
