-- The order features of the last snapshot.
SELECT
    customer_id, days_since_last_order, order_count_30d, order_count_90d, avg_order_value_90d,
    total_spend_lifetime, is_high_value, promo_usage_rate, churned
FROM latest_features
