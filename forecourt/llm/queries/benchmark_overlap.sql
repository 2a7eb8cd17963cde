WITH texts AS MATERIALIZED (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
passages AS MATERIALIZED (
    SELECT doc_id, item_id, size, unnest(starts) AS start, unnest([words[i:i + size - 1] FOR i IN starts]) AS passage
    FROM (
        SELECT *, range(1, len(words) - size + 2) AS starts
        FROM texts, (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0)
        WHERE doc_id IS NOT NULL OR size = least(len(words), 10)
    )
),
hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.start, doc.start + doc.size)) AS word_no
    FROM passages doc JOIN passages item USING (passage)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(DISTINCT word_no) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    count(word_no) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
