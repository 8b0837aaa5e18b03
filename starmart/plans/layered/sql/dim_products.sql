-- uses: stg_products
SELECT md5(product_id::VARCHAR) AS product_sk, product_id, sku, product_name, product_category, merchant_id,
       merchant_name, list_price, unit_cost, price_tier, product_status, launched_on
FROM stg_products
JOIN raw_merchants USING (merchant_id)
