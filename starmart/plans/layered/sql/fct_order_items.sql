-- uses: int_order_lines_enriched, dim_dates, dim_users, dim_products
SELECT md5(order_id || '|' || line_no) AS order_item_sk, coalesce(d.date_key, '-1') AS date_key,
       hour(ordered_at) AS time_key, coalesce(u.user_sk, '-1') AS user_sk, md5(l.merchant_id) AS merchant_sk,
       coalesce(p.product_sk, '-1') AS product_sk,
       l.* EXCLUDE (user_id, merchant_id, product_id, ordered_at, is_settled), is_settled
FROM int_order_lines_enriched l
LEFT JOIN dim_dates d ON d.date_day = l.ordered_at::DATE
LEFT JOIN dim_users u USING (user_id)
LEFT JOIN dim_products p USING (product_id)
