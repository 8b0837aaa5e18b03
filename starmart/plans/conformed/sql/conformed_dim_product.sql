-- uses: dim_products
SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id, sku, product_name,
       product_category AS category, merchant_id, merchant_name, coalesce(list_price, 0) AS list_price,
       coalesce(unit_cost, 0) AS unit_cost, price_tier, product_status AS status, launched_on AS launched_date,
       launched_on AS valid_from, DATE '9999-12-31' AS valid_to, 1 AS is_current
FROM dim_products
UNION ALL
SELECT -1, -1, 'UNK', 'unknown', 'unknown', 'UNK', 'unknown', 0, 0, 'unknown', 'unknown', NULL,
       DATE '1900-01-01', DATE '9999-12-31', 1
