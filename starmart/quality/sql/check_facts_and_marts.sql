-- uses: dim_payment_methods, mart_merchant_daily, mart_hourly_transactions, mart_funnel_daily
SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'fct_order_items', 'order_id,line_no', 'unique_combination', count(*)
        FROM (SELECT order_id, line_no FROM fct_order_items GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fct_order_items', 'order_item_sk', 'unique', count(order_item_sk)
        FROM (SELECT order_item_sk FROM fct_order_items GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fct_order_items', 'order_item_sk', 'not_null', count(*) - count(order_item_sk)
        FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'date_key', 'not_null', count(*) - count(date_key) FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'net_amount', 'not_null', count(*) - count(net_amount) FROM fct_order_items
    UNION ALL SELECT 'fct_order_items', 'date_key', 'relationships', count(date_key)
        FROM fct_order_items ANTI JOIN dim_dates USING (date_key)
    UNION ALL SELECT 'fct_order_items', 'merchant_sk', 'relationships', count(merchant_sk)
        FROM fct_order_items ANTI JOIN dim_merchants USING (merchant_sk)
    UNION ALL SELECT 'fct_order_items', 'product_sk', 'relationships', count(product_sk)
        FROM fct_order_items ANTI JOIN dim_products USING (product_sk)
    UNION ALL SELECT 'fct_order_items', 'user_sk', 'relationships', count(user_sk)
        FROM fct_order_items ANTI JOIN dim_users USING (user_sk)
    UNION ALL SELECT 'fct_order_items', 'units', 'positive_value', count(*)
        FROM fct_order_items WHERE coalesce(units, 0) <= 0
    UNION ALL SELECT 'fct_transactions', 'txn_sk', 'unique', count(txn_sk)
        FROM (SELECT txn_sk FROM fct_transactions GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fct_transactions', 'txn_sk', 'not_null', count(*) - count(txn_sk) FROM fct_transactions
    UNION ALL SELECT 'fct_transactions', 'txn_id', 'unique', count(txn_id)
        FROM (SELECT txn_id FROM fct_transactions GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fct_transactions', 'txn_id', 'not_null', count(*) - count(txn_id) FROM fct_transactions
    UNION ALL SELECT 'fct_transactions', 'payment_method_sk', 'relationships', count(payment_method_sk)
        FROM fct_transactions ANTI JOIN dim_payment_methods USING (payment_method_sk)
    UNION ALL SELECT 'fct_transactions', 'decline_reason', 'not_null', count(*) - count(decline_reason)
        FROM fct_transactions
    UNION ALL SELECT 'fct_carts', 'cart_sk', 'unique', count(cart_sk)
        FROM (SELECT cart_sk FROM fct_carts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fct_carts', 'cart_sk', 'not_null', count(*) - count(cart_sk) FROM fct_carts
    UNION ALL SELECT 'fct_carts', 'cart_id', 'unique', count(cart_id)
        FROM (SELECT cart_id FROM fct_carts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fct_carts', 'cart_id', 'not_null', count(*) - count(cart_id) FROM fct_carts
    UNION ALL SELECT 'fct_carts', 'merchant_sk', 'relationships', count(merchant_sk)
        FROM fct_carts ANTI JOIN dim_merchants USING (merchant_sk)
    UNION ALL SELECT 'mart_merchant_daily', 'activity_date,merchant_id', 'unique_combination', count(*)
        FROM (SELECT activity_date, merchant_id FROM mart_merchant_daily GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'mart_merchant_daily', 'net_revenue', 'not_null', count(*) - count(net_revenue)
        FROM mart_merchant_daily
    UNION ALL SELECT 'mart_funnel_daily', 'activity_date', 'unique', count(activity_date)
        FROM (SELECT activity_date FROM mart_funnel_daily GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'mart_funnel_daily', 'activity_date', 'not_null', count(*) - count(activity_date)
        FROM mart_funnel_daily
    UNION ALL SELECT 'mart_hourly_transactions', 'activity_date,hour_24', 'unique_combination', count(*)
        FROM (SELECT activity_date, hour_24 FROM mart_hourly_transactions GROUP BY ALL HAVING count(*) > 1)
) AS checks(table_name, column_name, check_type, failing_rows)
