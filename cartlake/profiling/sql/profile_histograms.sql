-- Equal-width histograms of the three money columns.
WITH amounts (measure, bins, value) AS (
    SELECT 'total_amount', 50, total_amount FROM silver_orders
    UNION ALL SELECT 'price', 40, price FROM silver_products
    UNION ALL SELECT 'refund_amount', 40, refund_amount FROM silver_returns
),
spans AS (
    SELECT
        measure,
        bins,
        min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM amounts
    WHERE isfinite(value)
    GROUP BY measure, bins
),
edges AS (
    SELECT
        *,
        low + (bin - 1) * ((high - low) / bins) AS lower_edge,
        if(bin = bins, high, low + bin * ((high - low) / bins)) AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin FROM spans)
)
SELECT e.measure, bin, lower_edge, upper_edge, count(value) AS value_count
FROM edges e
LEFT JOIN amounts a
    ON a.measure = e.measure
    AND value >= lower_edge
    AND if(bin = e.bins, value <= upper_edge, value < upper_edge)
GROUP BY ALL
