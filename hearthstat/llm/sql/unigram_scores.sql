-- Each text's log10 probability under the training texts' token counts, each plus a half.
-- DuckDB has no CRC-32, so it is computed bit by bit; 3988292384 is its reflected polynomial.
WITH texts AS (
    SELECT doc_id,
           xor(4294967295, list_reduce(
               flatten(list_transform(
                   string_split(doc_id::VARCHAR, ''),
                   lambda digit: list_transform(range(8), lambda place: ascii(digit) >> place & 1)
               )),
               lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384),
               4294967295
           )) % 5 = 1 AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, n AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5::DOUBLE) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
