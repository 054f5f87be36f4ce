-- Three distances between the two windows' empirical distributions.
WITH counts AS (
    SELECT feature, value, count(*) FILTER (is_older) AS older, count(*) - older AS newer
    FROM windowed_values
    GROUP BY feature, value
),
steps AS (
    SELECT
        feature,
        older / sum(older) OVER whole AS p,
        newer / sum(newer) OVER whole AS q,
        abs(sum(older) OVER so_far / sum(older) OVER whole
            - sum(newer) OVER so_far / sum(newer) OVER whole) AS gap,
        coalesce(lead(value) OVER so_far - value, 0) AS width
    FROM counts
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
),
spreads AS (
    SELECT feature, greatest(stddev_pop(value), 0.001) AS sigma
    FROM windowed_values WHERE is_older GROUP BY feature
)
SELECT
    feature,
    round_even(10000 * max(gap), 0) / 10000 AS ks_distance,
    round_even(10000 * sum(gap * width) / sigma, 0) / 10000 AS wasserstein_scaled,
    if(count(*) > 5, NULL, round_even(10000 * sqrt(abs(sum(
        if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0)
    )) / 2), 0) / 10000) AS js_distance
FROM steps
JOIN spreads USING (feature)
GROUP BY feature, sigma
