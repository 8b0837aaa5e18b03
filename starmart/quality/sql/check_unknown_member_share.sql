-- uses: fct_order_items
SELECT 'fct_order_items' AS fact_name, count(*) AS total_rows,
       count(*) FILTER ('-1' IN (merchant_sk, product_sk, user_sk)) AS unknown_rows,
       unknown_rows / nullif(total_rows, 0) AS unknown_share, 100 * unknown_rows <= total_rows AS passed
FROM fct_order_items
