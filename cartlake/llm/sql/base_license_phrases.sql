-- Where the three base phrases stand in each document.
WITH split AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered_documents
),
runs AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM split
),
found AS (
    SELECT doc_id, place, CASE
        WHEN a = 'cc' AND b = 'by' THEN 'cc-by'
        WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl'
        WHEN a = 'all' AND b = 'rights' AND c = 'reserved' THEN 'reserved'
    END AS label
    FROM runs
    WHERE label IS NOT NULL
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(label) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY ALL
