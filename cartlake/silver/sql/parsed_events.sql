-- Raw click events beside their cleaned values.
WITH stripped AS (
    SELECT *, regexp_replace(raw_timestamp, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS written
    FROM clickstream_events
)
SELECT
    * EXCLUDE (written),
    CASE event_type WHEN 'veiw' THEN 'view' WHEN 'clck' THEN 'click' ELSE event_type END AS kind,
    CASE
        WHEN try_cast(written AS DOUBLE) > 1e9 AND try_cast(written AS DOUBLE) < 253402300800
            THEN make_timestamp((try_cast(written AS DECIMAL(24, 6)) * 1000000)::BIGINT)
        WHEN regexp_full_match(
            written, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?'
        ) THEN make_timestamp(epoch_us(try_cast(written AS TIMESTAMPTZ)))
    END AS event_timestamp,
    if(isnan(cart_value), NULL, cart_value) AS cart
FROM stripped
