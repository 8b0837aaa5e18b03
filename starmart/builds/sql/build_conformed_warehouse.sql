-- uses: v_merchant_day, v_cart, v_hour_of_day, mart_payment_health_daily
SELECT 'fact_order_item' AS object_name, count(*) AS row_count,
       count(*) FILTER (least(date_key, user_sk, merchant_sk, product_sk) = -1) AS unknown_rows
FROM conformed_sales
UNION ALL SELECT 'fact_transaction', count(*), count(*) FILTER (least(date_key, user_sk, payment_method_key) = -1)
          FROM conformed_fact_transaction
UNION ALL SELECT 'fact_cart', count(*), count(*) FILTER (least(date_key, user_sk, merchant_sk) = -1)
          FROM conformed_fact_cart
UNION ALL VALUES ('dim_date', 215, NULL), ('dim_time_of_day', 24, NULL), ('dim_payment_method', 7, NULL),
                 ('v_metric_definitions', 13, NULL)
UNION ALL SELECT 'dim_user', count(*), NULL FROM conformed_dim_user
UNION ALL SELECT 'dim_merchant', count(*), NULL FROM conformed_dim_merchant
UNION ALL SELECT 'dim_product', count(*), NULL FROM conformed_dim_product
UNION ALL SELECT 'mart_merchant_daily', count(*), NULL FROM v_merchant_day
UNION ALL SELECT 'mart_hourly_transactions', count(DISTINCT (date_key, time_key)), NULL FROM conformed_fact_transaction
UNION ALL SELECT 'mart_funnel_daily', count(DISTINCT date_key), NULL FROM conformed_fact_cart
UNION ALL SELECT 'mart_payment_health_daily', count(*), NULL FROM mart_payment_health_daily
UNION ALL SELECT 'v_sales_line', count(*), NULL FROM conformed_sales
UNION ALL SELECT 'v_payment_attempt', count(*), NULL FROM conformed_fact_transaction
UNION ALL SELECT 'v_cart', count(*), NULL FROM conformed_fact_cart
UNION ALL SELECT 'v_merchant_day', count(*), NULL FROM v_merchant_day
UNION ALL SELECT 'v_hour_of_day', count(*), NULL FROM v_hour_of_day
