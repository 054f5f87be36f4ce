-- What was known about each customer at the start of each backfilled date.
WITH spine AS (
    SELECT
        customer_id, segment, signup_date,
        unnest(['2024-03-01', '2024-06-01', '2024-09-01', '2024-12-01']::DATE[]) AS feature_date
    FROM silver_customers
),
ordering AS (
    SELECT
        s.customer_id, feature_date, segment, signup_date,
        least(coalesce(feature_date - max(day), 365), 365)::INT AS days_since_last_order,
        count(order_id) FILTER (day >= feature_date - 30) AS order_count_30d,
        count(order_id) FILTER (day >= feature_date - 90) AS order_count_90d,
        coalesce(
            (10000 * sum(amount) FILTER (day >= feature_date - 90))::DOUBLE
                / (10000 * count(amount) FILTER (day >= feature_date - 90)),
            0
        ) AS avg_order_value_90d,
        coalesce(sum(amount), 0)::DOUBLE AS total_spend_lifetime,
        count(order_id) AS total_orders,
        count(order_id) FILTER (promo_id IS NOT NULL) AS promo_orders
    FROM spine s
    LEFT JOIN dated_orders o ON o.customer_id = s.customer_id AND day <= feature_date
    GROUP BY s.customer_id, feature_date, segment, signup_date
),
attributed AS (
    SELECT
        feature_date,
        coalesce(r.customer_id, (
            SELECT min(o.customer_id) FROM dated_orders o
            WHERE o.order_id = r.order_id AND day <= feature_date
        )) AS customer_id
    FROM order_returns r
    JOIN (SELECT DISTINCT feature_date FROM spine)
        ON try_cast(regexp_extract(return_date, '^\d{4}-\d\d-\d\d$') AS DATE) <= feature_date
    WHERE return_id IS NOT NULL AND order_id IS NOT NULL
),
returned AS (
    SELECT customer_id, feature_date, count(*) AS returns_made FROM attributed GROUP BY ALL
),
browsing AS (
    SELECT
        customer_id, feature_date,
        count(DISTINCT session_id) FILTER (event_timestamp >= feature_date - 7) AS sessions,
        count(*) FILTER (event_type = 'add_to_cart') AS added,
        count(*) FILTER (event_type = 'purchase') AS bought
    FROM spine
    JOIN silver_clickstream USING (customer_id)
    WHERE event_timestamp <= feature_date
    GROUP BY customer_id, feature_date
)
SELECT
    ordering.*,
    coalesce(returns_made, 0) AS return_count,
    if(total_orders > 0, least(return_count / total_orders, 1), 0) AS return_rate,
    if(total_orders > 0, promo_orders / total_orders, 0) AS promo_usage_rate,
    coalesce(sessions, 0) AS session_count_7d,
    coalesce(added, 0) AS cart_adds,
    coalesce(bought, 0) AS purchases,
    if(cart_adds > purchases, (cart_adds - purchases) / cart_adds, 0) AS cart_abandonment_rate,
    CASE segment WHEN 'premium' THEN 2 WHEN 'occasional' THEN 0 ELSE 1 END
        AS customer_segment_encoded,
    coalesce(feature_date - signup_date, 0)::INT AS days_since_signup,
    (total_spend_lifetime > 5000)::INT AS is_high_value,
    (days_since_last_order > 30)::INT AS churned
FROM ordering
LEFT JOIN returned USING (customer_id, feature_date)
LEFT JOIN browsing USING (customer_id, feature_date)
