-- The feature store after the backfill.
SELECT
    customer_id, feature_date, days_since_last_order, order_count_30d, order_count_90d,
    avg_order_value_90d, total_spend_lifetime, return_rate, promo_usage_rate, session_count_7d,
    cart_abandonment_rate, customer_segment_encoded, days_since_signup, is_high_value, churned
FROM customer_facts
