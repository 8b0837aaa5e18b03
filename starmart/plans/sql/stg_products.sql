SELECT product_id, merchant_id, sku, product_name, category AS product_category, list_price, unit_cost,
       launched_date AS launched_on, status AS product_status,
       CASE WHEN list_price < 25 THEN 'budget' WHEN list_price < 80 THEN 'mid' ELSE 'premium' END AS price_tier
FROM raw_products
