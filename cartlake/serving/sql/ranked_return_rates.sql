-- Return rates in percent against the risk line.
SELECT category_name, 100 * return_rate AS return_pct, 15::DOUBLE AS threshold, high_risk
FROM kpi_return_rate_by_category
