-- Orders with standard statuses and numeric amounts.
SELECT * EXCLUDE (recency) FROM ranked_orders
