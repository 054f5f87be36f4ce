-- Each customer's first delivery, tidied.
WITH firsts AS (
    SELECT *, regexp_replace(signup_date, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS written
    FROM shop_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY batch_id, full_name, email, city, signup_date, segment
    ) = 1
)
SELECT
    customer_id,
    array_to_string([
        if(place > 1 AND regexp_matches(full_name[place - 1], '[\p{Lu}\p{Ll}\p{Lt}]'),
           lower(letter), upper(letter))
        FOR letter, place IN string_split(full_name, '')
    ], '') AS full_name,
    coalesce(city, 'Unknown') AS city,
    if(regexp_full_match(written, '\d{4}-\d\d?-\d\d?|\d\d?[-/]\d\d?[-/]\d{4}'),
       try_strptime(written, ['%d-%m-%Y', '%Y-%m-%d', '%m/%d/%Y'])::DATE, NULL) AS signup_date,
    segment,
    sha256(email) AS email_hashed,
    batch_id
FROM firsts
