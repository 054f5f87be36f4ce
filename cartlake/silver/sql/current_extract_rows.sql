-- Each key's current row when every batch is a full extract, with its table's gate report.
WITH delivered AS (
    SELECT 'customers' AS table_name, customer_id AS row_key, batch_id, '' AS content
    FROM shop_customers
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, order_id AS row_key, batch_id, status,
           to_json(row(*COLUMNS(* EXCLUDE (batch_id))))::VARCHAR AS content,
           rank() OVER (ORDER BY row(*COLUMNS(*))) AS place
    FROM shop_orders
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, inventory_id AS row_key, batch_id,
           greatest(stock_qty, 0) AS stock,
           to_json(row(*COLUMNS(* EXCLUDE (batch_id))))::VARCHAR AS content,
           rank() OVER (ORDER BY row(*COLUMNS(*))) AS place
    FROM inventory
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, order_item_id AS row_key, batch_id,
           to_json(row(*COLUMNS(* EXCLUDE (batch_id))))::VARCHAR AS content
    FROM order_items
    UNION ALL BY NAME
    SELECT 'products' AS table_name, product_id AS row_key, batch_id,
           to_json(row(*COLUMNS(* EXCLUDE (batch_id))))::VARCHAR AS content
    FROM products
    UNION ALL BY NAME
    SELECT 'returns' AS table_name, return_id AS row_key, batch_id,
           to_json(row(*COLUMNS(* EXCLUDE (batch_id))))::VARCHAR AS content
    FROM order_returns
    UNION ALL BY NAME
    SELECT 'clickstream_events' AS table_name, event_id AS row_key, batch_id,
           to_json(row(*COLUMNS(* EXCLUDE (batch_id))))::VARCHAR AS content
    FROM clickstream_events
),
kept AS (
    SELECT
        table_name,
        row_key,
        if(table_name = 'customers', min(batch_id), max(batch_id)) AS kept_batch,
        count(*) AS deliveries,
        first(status ORDER BY batch_id DESC, place) AS spelling,
        first(stock ORDER BY batch_id DESC, place) AS stock_qty
    FROM delivered
    GROUP BY table_name, row_key, if(row_key IS NULL, content, '')
)
SELECT
    table_name,
    row_key,
    kept_batch AS batch_id,
    deliveries,
    CASE
        WHEN spelling IN ('placed', 'Placed', 'order_placed', 'new', 'PLACED', 'pending')
            THEN 'PLACED'
        WHEN spelling IN ('shipped', 'Shipped', 'dispatched', 'in_transit', 'SHIPPED',
                          'out_for_delivery')
            THEN 'SHIPPED'
        WHEN spelling IN ('cancelled', 'Canceled', 'CANCELLED', 'cancel', 'void', 'VOID')
            THEN 'CANCELLED'
        WHEN table_name = 'orders' THEN 'UNKNOWN'
    END AS status,
    stock_qty,
    count(*) OVER whole_table AS bronze_count,
    count(*) FILTER (row_key IS NULL) OVER whole_table AS pk_nulls,
    pk_nulls = 0 AS passed
FROM kept
WINDOW whole_table AS (PARTITION BY table_name)
