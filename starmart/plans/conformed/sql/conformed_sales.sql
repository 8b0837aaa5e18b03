-- The revenue fact without its own key, which may be any unique number.
-- uses: distinct_lines, dim_dates, conformed_dim_user, conformed_dim_merchant, conformed_dim_product
SELECT coalesce(d.conformed_date_key, -1) AS date_key, coalesce(hour(order_ts), 0) AS time_key,
       coalesce(u.user_sk, -1) AS user_sk, coalesce(m.merchant_sk, -1) AS merchant_sk,
       coalesce(p.product_sk, -1) AS product_sk, order_id, line_no, quantity, unit_price,
       net + discount AS gross_amount, discount AS discount_amount, net AS net_amount,
       coalesce(round(net::DECIMAL(24,2) * m.commission_pct, 2), 0) AS commission_amount,
       coalesce(quantity * p.unit_cost, 0) AS cost_amount, net - cost_amount AS margin_amount,
       is_paid::INT AS is_paid
FROM distinct_lines l
LEFT JOIN dim_dates d ON d.date_day = l.order_date
LEFT JOIN conformed_dim_user u ON u.user_id = l.user_id AND u.user_sk > 0
LEFT JOIN conformed_dim_merchant m ON m.merchant_id = l.merchant_id AND m.merchant_sk > 0
LEFT JOIN conformed_dim_product p ON p.product_id = l.product_id AND p.product_sk > 0
