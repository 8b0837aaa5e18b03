-- uses: listed_methods
SELECT table_name, column_name, coalesce(code, '_null_') AS value_field, count(*) AS n_records,
       bool_and(list_contains(declared, nullif(code, '_null_'))) AS is_declared
FROM (SELECT 'raw_merchants', 'tier', tier, ['bronze', 'silver', 'gold', 'platinum'] FROM raw_merchants
      UNION ALL SELECT 'raw_carts', 'status', status, ['active', 'abandoned', 'converted'] FROM raw_carts
      UNION ALL SELECT 'raw_transactions', 'status', status, ['approved', 'declined', 'refunded'] FROM raw_transactions
      UNION ALL SELECT 'raw_transactions', 'payment_method', payment_method, (SELECT list(code) FROM listed_methods)
                FROM raw_transactions
      UNION ALL SELECT 'raw_transactions', 'decline_reason', decline_reason, NULL FROM raw_transactions
      UNION ALL SELECT 'raw_products', 'status', status, NULL FROM raw_products
      UNION ALL SELECT 'raw_orders', 'status', status, NULL FROM raw_orders
     ) AS coded(table_name, column_name, code, declared)
GROUP BY ALL
