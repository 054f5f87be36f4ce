-- The 80 most frequent words in reviews.
WITH words AS (
    SELECT unnest(regexp_split_to_array(file_text, '[^\pL\pN_]+')) AS word
    FROM review_files
    WHERE ends_with(file_path, '.txt')
)
SELECT
    lower(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '', 'g')) AS term,
    count(*) AS occurrences,
    (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS position
FROM words
WHERE length(term) > 1
  AND NOT regexp_full_match(term, '\p{Nd}+')
  AND term NOT IN ('an', 'and', 'are', 'as', 'at', 'but', 'for', 'in', 'is', 'it', 'my', 'of',
                   'on', 'so', 'that', 'the', 'this', 'to', 'was', 'with')
GROUP BY term
QUALIFY position <= 80
