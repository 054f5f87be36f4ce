-- Reviews per guessed language.
SELECT
    CASE
        WHEN regexp_matches(file_text, '[\x{900}-\x{97F}]') THEN 'Hindi'
        WHEN regexp_matches(file_text, '[\x{80}-\x{FF}]') THEN 'French/Latin'
        ELSE 'English'
    END AS language,
    count(*) AS review_count
FROM review_files
WHERE ends_with(file_path, '.txt')
GROUP BY language
