-- The word model. An empty token stands for the end of a text, and 3988292384 is the CRC-32 polynomial.
WITH folds AS (
    SELECT
        *,
        xor(4294967295, list_reduce(
            flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
            4294967295
        )) % 7 = 2 AS held_out
    FROM documents
),
tokens AS MATERIALIZED (
    SELECT
        doc_id,
        held_out,
        unnest([''] || regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
        )) AS token
    FROM folds
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens
LEFT JOIN counts USING (token),
    (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
GROUP BY ALL
