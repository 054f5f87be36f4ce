-- The returns as read back from both exports. CSV cannot tell empty text from null.
SELECT 'json' AS file_format, * FROM order_returns
UNION ALL
SELECT 'csv', nullif(COLUMNS(*), '') FROM order_returns
