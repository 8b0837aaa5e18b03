-- One row per delivered record and declared column.
WITH declared AS (
    SELECT table_name, split_part(spec, ':', 1) AS name, split_part(spec, ':', 2) AS kind,
           nullif(split_part(spec, ':', 3), '') AS fallback
    FROM (VALUES
        ('raw_users', 'user_id:long email signup_ts:time country city acquisition_channel is_guest:int:0'),
        ('raw_products', 'product_id:long merchant_id sku product_name category list_price:money unit_cost:money'),
        ('raw_products', 'launched_date:day status::active'),
        ('raw_orders', 'order_id:long user_id:long cart_id:long order_ts:time status ship_country currency::SGD'),
        ('raw_order_items', 'order_id:long line_no:int product_id:long merchant_id quantity:int unit_price:money'),
        ('raw_order_items', 'discount_amt:money:0'),
        ('raw_transactions', 'txn_id:long order_id:long txn_ts:time amount:money currency::SGD payment_method'),
        ('raw_transactions', 'status decline_reason psp_ref')
    ) AS tables(table_name, specs), unnest(string_split(specs, ' ')) AS columns(spec)
), lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS written,
           array_to_string(written, ',') = line_text AS is_well_quoted,
           [nullif(replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), '') FOR field IN written] AS fields
    FROM export_lines
)
SELECT r.file_name, r.table_name, r.exported_on, r.line_no AS file_line, d.name,
       r.is_well_quoted AND h.is_well_quoted AND len(r.fields) = len(h.fields) AS is_readable,
       list_position(h.fields, d.name) AS place, place IS NULL AND fallback IS NOT NULL AS is_defaulted,
       if(place IS NULL, fallback, r.fields[place]) AS text,
       text IS NULL OR CASE kind
           WHEN 'int' THEN text SIMILAR TO '-?\d+' AND try_cast(text AS INT) IS NOT NULL
           WHEN 'long' THEN text SIMILAR TO '-?\d+' AND try_cast(text AS BIGINT) IS NOT NULL
           WHEN 'money' THEN text SIMILAR TO '-?\d+(\.\d\d?)?' AND try_cast(text AS DECIMAL(18,2)) IS NOT NULL
           WHEN 'day' THEN text SIMILAR TO '\d{4}-\d\d-\d\d' AND (year(try_cast(text AS DATE)) > 0) IS TRUE
           WHEN 'time' THEN text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                            AND (year(try_cast(text AS TIMESTAMP)) > 0) IS TRUE
           ELSE true END AS is_valid
FROM lines r
JOIN lines h ON h.file_name = r.file_name AND h.line_no = 1
JOIN declared d ON d.table_name = r.table_name
WHERE r.line_no > 1 AND r.line_text <> ''
