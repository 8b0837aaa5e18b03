SELECT cart_id, count(*) AS distinct_products, sum(quantity)::BIGINT AS units,
       sum(quantity * list_price) AS cart_value,
       first(merchant_id ORDER BY quantity * list_price DESC NULLS LAST, merchant_id NULLS LAST)
           AS dominant_merchant_id
FROM raw_cart_items
JOIN raw_products USING (product_id)
GROUP BY cart_id
