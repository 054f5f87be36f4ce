-- Click events with corrected types and real timestamps.
SELECT
    event_id, customer_id, product_id, kind AS event_type, session_id, event_timestamp,
    cart AS cart_value, session_id IS NULL AS has_null_session, batch_id
FROM parsed_events
