-- Customers and mean lifetime value per tier.
SELECT ltv_tier, count(*) AS cnt, avg(lifetime_value) AS avg_ltv
FROM dashboard_customer_ltv
GROUP BY ltv_tier
