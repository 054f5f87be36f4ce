-- Products with plain-text descriptions and trimmed names.
SELECT * REPLACE (
    regexp_replace(product_name, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS product_name,
    regexp_replace(
        regexp_replace(description, '<[^>]+>', '', 'g'), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'
    ) AS description,
    coalesce(category_id, -1) AS category_id,
    if(isnan(price), NULL, price) AS price
)
FROM products
