-- The accepted lines of the catalogue files.
WITH lines AS (
    SELECT
        file_path,
        unnest(regexp_split_to_array(regexp_replace(decode(file_bytes), '^\x{FEFF}', ''), '[\r\n]'))
            AS line
    FROM (FROM feed_files WHERE regexp_full_match(file_path, 'product_catalogue/[^/]*\.csv'))
),
split AS (
    SELECT
        file_path,
        [if(field IN ('', 'N/A', 'NULL'), NULL, field)
         FOR field IN regexp_split_to_array(line, '[,;]')] AS fields
    FROM lines
    WHERE regexp_matches(line, '[^\s\pZ\v\x85]')
)
SELECT
    file_path, fields[1] AS product_id, fields[2] AS product_name, fields[3] AS price,
    fields[4] AS stock, fields[5] AS supplier
FROM split
WHERE len(fields) <= 5
