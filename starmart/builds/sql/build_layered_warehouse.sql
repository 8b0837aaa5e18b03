-- uses: dim_payment_methods, mart_merchant_daily, mart_hourly_transactions, mart_funnel_daily
SELECT 'dim_dates' AS table_name, count(*) AS row_count, NULL::DECIMAL(18,2) AS control_total FROM dim_dates
UNION ALL SELECT 'dim_time_of_day', count(*), NULL FROM dim_time_of_day
UNION ALL SELECT 'dim_users', count(*), NULL FROM dim_users
UNION ALL SELECT 'dim_merchants', count(*), NULL FROM dim_merchants
UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products
UNION ALL SELECT 'dim_payment_methods', count(*), NULL FROM dim_payment_methods
UNION ALL SELECT 'fct_order_items', count(*), coalesce(sum(net_amount), 0) FROM fct_order_items
UNION ALL SELECT 'fct_transactions', count(*), coalesce(sum(attempt_amount), 0) FROM fct_transactions
UNION ALL SELECT 'fct_carts', count(*), coalesce(sum(cart_value), 0) FROM fct_carts
UNION ALL SELECT 'mart_merchant_daily', count(*), coalesce(sum(net_revenue), 0) FROM mart_merchant_daily
UNION ALL SELECT 'mart_hourly_transactions', count(*), coalesce(sum(approved_amount), 0) FROM mart_hourly_transactions
UNION ALL SELECT 'mart_funnel_daily', count(*), coalesce(sum(net_revenue), 0) FROM mart_funnel_daily
