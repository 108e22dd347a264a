-- Every distinct quote record position with typed fields and the first
-- validation rule it fails (reason is null for valid records).
WITH records AS (
    SELECT partition, "offset", any_value("timestamp") AS ts, any_value(value) AS value
    FROM quote_feed GROUP BY partition, "offset"
), parsed AS (
    SELECT partition, "offset", timezone('UTC', ts) AS record_time, decode(value) AS t,
           CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j
    FROM records
), fields AS (
    SELECT *, json_type(j) AS jt, json_extract_string(j, '$.symbol') AS symbol,
        json_type(j, '$.timestamp') AS t_time, json_extract_string(j, '$.timestamp') AS time_text,
        coalesce(json_type(j, '$.price'), 'NULL') = 'NULL' AS no_price,
        TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) AS price_value
    FROM parsed
), typed AS (
    SELECT *,
        CASE WHEN t_time = 'VARCHAR' AND regexp_full_match(time_text,
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{4}|[+-]\d{2}:\d{2})')
             THEN timezone('UTC', try_strptime(
                 regexp_replace(regexp_replace(time_text, 'Z$', '+0000'), '([+-]\d{2}):(\d{2})$', '\1\2'),
                 '%Y-%m-%dT%H:%M:%S.%g%z')) END AS quote_time
    FROM fields
)
SELECT partition, "offset", record_time, symbol, quote_time,
    CASE WHEN no_price THEN 0.0 ELSE price_value END AS price,
    CASE WHEN t IS NULL THEN 'null value'
         WHEN j IS NULL THEN 'malformed JSON'
         WHEN jt <> 'OBJECT' THEN 'not an object'
         WHEN NOT no_price AND (price_value IS NULL OR isnan(price_value) OR isinf(price_value)) THEN 'bad price'
         WHEN coalesce(t_time, 'NULL') <> 'NULL' AND quote_time IS NULL THEN 'bad timestamp'
    END AS reason
FROM typed
