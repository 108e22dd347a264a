-- Every distinct purchase record position with typed, masked fields and the
-- first validation rule it fails (reason is null for valid records).
WITH records AS (
    SELECT partition, "offset", any_value("timestamp") AS ts, any_value(key) AS key,
           any_value(value) AS value
    FROM purchase_feed GROUP BY partition, "offset"
), texts AS (
    SELECT partition, "offset", timezone('UTC', ts) AS record_time,
           decode(key) AS source_key, decode(value) AS t
    FROM records
), parsed AS (
    SELECT *, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM texts
), fields AS (
    SELECT *, json_type(j) AS jt,
        json_type(j, '$.customerId') AS t_customer, json_extract_string(j, '$.customerId') AS customer_id,
        json_extract_string(j, '$.firstName') AS first_name,
        json_extract_string(j, '$.lastName') AS last_name,
        json_type(j, '$.creditCardNumber') AS t_card, json_extract_string(j, '$.creditCardNumber') AS card,
        json_type(j, '$.department') AS t_department, json_extract_string(j, '$.department') AS department,
        json_type(j, '$.employeeId') AS t_employee, json_extract_string(j, '$.employeeId') AS employee_id,
        json_extract_string(j, '$.itemPurchased') AS item_purchased,
        json_type(j, '$.quantity') AS t_quantity,
        TRY_CAST(json_extract_string(j, '$.quantity') AS DOUBLE) AS quantity_value,
        json_type(j, '$.price') AS t_price,
        TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) AS price_value,
        json_type(j, '$.purchaseTime') AS t_time, json_extract_string(j, '$.purchaseTime') AS time_text,
        json_extract_string(j, '$.zipCode') AS zip_code
    FROM parsed
), typed AS (
    SELECT *,
        CASE WHEN t_time = 'VARCHAR' AND regexp_full_match(time_text,
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{4}|[+-]\d{2}:\d{2})')
             THEN timezone('UTC', try_strptime(
                 regexp_replace(regexp_replace(time_text, 'Z$', '+0000'), '([+-]\d{2}):(\d{2})$', '\1\2'),
                 '%Y-%m-%dT%H:%M:%S.%g%z')) END AS purchase_time,
        string_split(regexp_replace(card, '-+$', ''), '-') AS card_groups,
        coalesce(t_quantity, 'NULL') = 'NULL' AS no_quantity,
        coalesce(t_price, 'NULL') = 'NULL' AS no_price
    FROM fields
)
SELECT partition, "offset", record_time, source_key, customer_id, first_name, last_name,
    CASE WHEN len(card_groups) >= 4 THEN 'xxxx-xxxx-xxxx-' || card_groups[4] END AS credit_card_number,
    department, employee_id, item_purchased,
    CASE WHEN no_quantity THEN 0
         WHEN quantity_value = floor(quantity_value) AND quantity_value BETWEEN -2147483648 AND 2147483647
         THEN CAST(quantity_value AS INTEGER) END AS quantity,
    CASE WHEN no_price THEN 0.0 ELSE price_value END AS price,
    purchase_time, zip_code,
    CASE WHEN t IS NULL THEN 'null value'
         WHEN j IS NULL THEN 'malformed JSON'
         WHEN jt <> 'OBJECT' THEN 'not an object'
         WHEN purchase_time IS NULL THEN 'bad purchaseTime'
         WHEN coalesce(t_customer, '') <> 'VARCHAR' THEN 'bad customerId'
         WHEN coalesce(t_department, '') <> 'VARCHAR' THEN 'bad department'
         WHEN coalesce(t_employee, '') <> 'VARCHAR' THEN 'bad employeeId'
         WHEN coalesce(t_card, '') <> 'VARCHAR' OR len(card_groups) < 4 THEN 'bad card'
         WHEN NOT no_quantity AND (quantity_value IS NULL OR isnan(quantity_value) OR isinf(quantity_value)
              OR quantity_value <> floor(quantity_value)
              OR quantity_value NOT BETWEEN -2147483648 AND 2147483647) THEN 'bad quantity'
         WHEN NOT no_price AND (price_value IS NULL OR isnan(price_value) OR isinf(price_value)) THEN 'bad price'
    END AS reason
FROM typed
