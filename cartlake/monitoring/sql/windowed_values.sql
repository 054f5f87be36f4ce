-- Every feature value, and whether it is in the older window.
WITH numbers AS (
    SELECT
        window_name = 'reference' AS is_older,
        COLUMNS(* EXCLUDE (customer_id, feature_date, churned, window_name))::DOUBLE
    FROM windowed_features
)
SELECT * FROM numbers UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (is_older))))
