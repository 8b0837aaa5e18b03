-- uses: dim_dates, dim_time_of_day, dim_users, dim_merchants, dim_products, dim_payment_methods
SELECT *, if(failing_rows = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'dim_dates', 'date_key', 'unique', count(date_key)
        FROM (SELECT date_key FROM dim_dates GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_dates', 'date_key', 'not_null', count(*) - count(date_key) FROM dim_dates
    UNION ALL SELECT 'dim_dates', 'date_day', 'unique', count(date_day)
        FROM (SELECT date_day FROM dim_dates GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_dates', 'date_day', 'not_null', count(*) - count(date_day) FROM dim_dates
    UNION ALL SELECT 'dim_time_of_day', 'time_key', 'unique', count(time_key)
        FROM (SELECT time_key FROM dim_time_of_day GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_time_of_day', 'time_key', 'not_null', count(*) - count(time_key) FROM dim_time_of_day
    UNION ALL SELECT 'dim_users', 'user_sk', 'unique', count(user_sk)
        FROM (SELECT user_sk FROM dim_users GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_users', 'user_sk', 'not_null', count(*) - count(user_sk) FROM dim_users
    UNION ALL SELECT 'dim_users', 'user_id', 'unique', count(user_id)
        FROM (SELECT user_id FROM dim_users GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_users', 'user_id', 'not_null', count(*) - count(user_id) FROM dim_users
    UNION ALL SELECT 'dim_merchants', 'merchant_sk', 'unique', count(merchant_sk)
        FROM (SELECT merchant_sk FROM dim_merchants GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_merchants', 'merchant_sk', 'not_null', count(*) - count(merchant_sk) FROM dim_merchants
    UNION ALL SELECT 'dim_merchants', 'merchant_id', 'unique', count(merchant_id)
        FROM (SELECT merchant_id FROM dim_merchants GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_merchants', 'merchant_id', 'not_null', count(*) - count(merchant_id) FROM dim_merchants
    UNION ALL SELECT 'dim_products', 'product_sk', 'unique', count(product_sk)
        FROM (SELECT product_sk FROM dim_products GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_products', 'product_sk', 'not_null', count(*) - count(product_sk) FROM dim_products
    UNION ALL SELECT 'dim_products', 'product_id', 'unique', count(product_id)
        FROM (SELECT product_id FROM dim_products GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_products', 'product_id', 'not_null', count(*) - count(product_id) FROM dim_products
    UNION ALL SELECT 'dim_payment_methods', 'payment_method_sk', 'unique', count(payment_method_sk)
        FROM (SELECT payment_method_sk FROM dim_payment_methods GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_payment_methods', 'payment_method_sk', 'not_null', count(*) - count(payment_method_sk)
        FROM dim_payment_methods
    UNION ALL SELECT 'dim_merchants', 'commission_pct', 'not_null', count(*) - count(commission_pct) FROM dim_merchants
    UNION ALL SELECT 'dim_time_of_day', 'daypart', 'accepted_values', count(DISTINCT daypart)
        FROM dim_time_of_day WHERE daypart NOT IN ('overnight', 'morning', 'lunch', 'afternoon', 'evening', 'late')
    UNION ALL SELECT 'dim_users', 'tenure_bucket', 'accepted_values', count(DISTINCT tenure_bucket)
        FROM dim_users WHERE tenure_bucket NOT IN ('new', '3-12m', '1y+')
    UNION ALL SELECT 'dim_products', 'price_tier', 'accepted_values', count(DISTINCT price_tier)
        FROM dim_products WHERE price_tier NOT IN ('budget', 'mid', 'premium')
    UNION ALL SELECT 'dim_payment_methods', 'method_family', 'accepted_values', count(DISTINCT method_family)
        FROM dim_payment_methods WHERE method_family NOT IN ('card', 'bank', 'wallet', 'unknown')
) AS checks(table_name, column_name, check_type, failing_rows)
