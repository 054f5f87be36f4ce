-- The population stability index over ten equal bins of the older window's range.
WITH spans AS (
    SELECT
        feature,
        min(value) FILTER (is_older) AS lowest,
        max(value) FILTER (is_older) AS highest,
        lowest - if(lowest = highest, 0.5, 0) AS low,
        highest + if(lowest = highest, 0.5, 0) AS high,
        count(*) FILTER (is_older) AS older,
        count(*) FILTER (NOT is_older) AS newer
    FROM windowed_values
    GROUP BY feature
    HAVING older > 10 AND newer > 10
),
bins AS (SELECT *, (high - low) / 10 AS width, unnest(range(10)) AS bin FROM spans),
shares AS (
    SELECT
        b.feature,
        count(*) FILTER (is_older) / older + 1e-6 AS r,
        count(*) FILTER (NOT is_older) / newer + 1e-6 AS c
    FROM bins b
    LEFT JOIN windowed_values v
        ON v.feature = b.feature
        AND value >= low + bin * width
        AND if(bin = 9, value <= high, value < low + (bin + 1) * width)
    GROUP BY b.feature, bin, older, newer
)
SELECT feature, round_even(10000 * sum((c - r) * ln(c / r)), 0) / 10000 AS psi
FROM shares
GROUP BY feature
