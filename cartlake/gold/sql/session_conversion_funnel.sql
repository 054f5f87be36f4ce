-- Per day and step, the sessions that hold such an event and those that got there in order.
WITH RECURSIVE steps (step, event_type) AS (
    VALUES (1, 'view'), (2, 'click'), (3, 'add_to_cart'), (4, 'checkout'), (5, 'purchase')
),
used AS (
    SELECT session_id, event_timestamp AS time, step
    FROM silver_clickstream LEFT JOIN steps USING (event_type)
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
),
chains AS (
    SELECT * FROM used WHERE step = 1
    UNION
    SELECT u.* FROM chains c JOIN used u
        ON u.session_id = c.session_id AND u.step = c.step + 1 AND u.time >= c.time
),
counted AS (
    SELECT
        session_date,
        step,
        event_type,
        count(*) AS sessions,
        count(held.found) AS sessions_with_event,
        count(reached.found) AS sessions_reached
    FROM (SELECT session_id, min(time)::DATE AS session_date FROM used GROUP BY session_id)
    JOIN steps ON true
    LEFT JOIN (SELECT DISTINCT session_id, step, 1 AS found FROM used) held USING (session_id, step)
    LEFT JOIN (SELECT DISTINCT session_id, step, 1 AS found FROM chains) reached
        USING (session_id, step)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sessions),
    sessions_reached / nullif(
        lag(sessions_reached, 1, sessions) OVER (PARTITION BY session_date ORDER BY step), 0
    ) AS conversion_rate
FROM counted
