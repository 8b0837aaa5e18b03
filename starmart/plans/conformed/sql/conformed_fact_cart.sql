-- uses: dim_dates, conformed_dim_user, conformed_dim_merchant
WITH lines AS (
    SELECT DISTINCT cart_id, product_id, quantity, merchant_id, quantity * coalesce(list_price, 0) AS worth
    FROM raw_cart_items
    JOIN raw_products USING (product_id)
), contents AS (
    SELECT cart_id, count(*) AS items_count, sum(quantity)::BIGINT AS units_count, sum(worth) AS cart_value,
           first(merchant_id ORDER BY worth DESC, merchant_id NULLS LAST) AS owner
    FROM lines
    GROUP BY cart_id
), carts AS (
    SELECT c.*, o.order_id, epoch_us(o.order_ts) - epoch_us(c.created_ts) AS micros
    FROM raw_carts c
    LEFT JOIN raw_orders o USING (cart_id)
    QUALIFY row_number() OVER (PARTITION BY c.cart_id ORDER BY o.order_id) = 1
)
SELECT cart_id AS cart_sk, coalesce(d.conformed_date_key, -1) AS date_key, hour(created_ts) AS time_key,
       coalesce(u.user_sk, -1) AS user_sk, coalesce(m.merchant_sk, -1) AS merchant_sk, cart_id, order_id,
       items_count, units_count, cart_value, (order_id IS NOT NULL)::INT AS converted_flag,
       (1 - converted_flag) * cart_value AS abandoned_value,
       sign(micros) * ((abs(micros) + 3000000) // 6000000) * 0.1 AS minutes_to_order
FROM carts
JOIN contents USING (cart_id)
LEFT JOIN conformed_dim_user u ON u.user_id = carts.user_id AND u.user_sk > 0
LEFT JOIN conformed_dim_merchant m ON m.merchant_id = owner AND m.merchant_sk > 0
LEFT JOIN dim_dates d ON d.date_day = created_ts::DATE
