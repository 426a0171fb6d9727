"""Reference DuckDB SQL for the exact columns of selected named queries, over the same tables."""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
        unnest(words[1:-3]) AS a, unnest(words[2:-2]) AS b, unnest(words[3:]) AS c
    FROM split WHERE len(words) >= 3),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (
        SELECT doc_id, unnest([start, start + 1, start + 2]) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
sizes AS (SELECT DISTINCT least(13, len(words)) AS size FROM texts WHERE is_item AND size > 0),
windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest(list_transform(range(len(words) - size + 1),
            lambda i: array_to_string(words[i + 1:i + size], ' '))) AS passage
    FROM texts JOIN sizes ON NOT is_item OR size = least(13, len(words))),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT found.id AS doc_id, CAST(item.id AS VARCHAR) AS item,
            unnest(range(found.start, found.start + found.size)) AS place
        FROM windows AS found JOIN windows AS item USING (passage)
        WHERE item.is_item AND NOT found.is_item)
    GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
"""

RECORD_TYPES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages)
"""
