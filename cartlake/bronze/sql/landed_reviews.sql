-- The reviews whose file name gives a customer, a product and a date.
WITH named AS (
    SELECT *, string_split(replace(string_split(file_path, '/')[-1], '.txt', ''), '_') AS pieces
    FROM review_files
    WHERE ends_with(file_path, '.txt')
)
SELECT
    file_path, pieces[1] AS customer_id, pieces[2] AS product_id, pieces[3] AS review_date,
    file_text AS review_text
FROM named
WHERE len(pieces) >= 3
