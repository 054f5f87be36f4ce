-- Each document under the add-half unigram model of the documents that are not held out.
WITH tokens AS (
    SELECT
        doc_id,
        crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
        unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM lowered_documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(c) AS n_known,
    (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10(coalesce(c, 0) + 0.5))
        - count(*) * (SELECT log10(coalesce(sum(c), 0) + 0.5 * (count(*) + 1)) FROM counts)
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
