WITH users AS (
    SELECT *, CASE WHEN email IS NULL OR country IS NULL THEN 'not_null'
                   WHEN is_guest NOT IN (0, 1) THEN 'check'
                   WHEN count(*) OVER (PARTITION BY email) > 1 THEN 'unique'
                   ELSE 'accepted' END AS outcome
    FROM raw_users
), merchants AS (
    SELECT *, CASE WHEN tier IS NULL OR commission_pct IS NULL THEN 'not_null'
                   WHEN commission_pct < 0 OR commission_pct > 1
                        OR tier NOT IN ('bronze', 'silver', 'gold', 'platinum') THEN 'check'
                   ELSE 'accepted' END AS outcome
    FROM raw_merchants
), products AS (
    SELECT *, CASE WHEN merchant_id IS NULL OR list_price IS NULL OR unit_cost IS NULL THEN 'not_null'
                   WHEN list_price <= 0 OR unit_cost < 0 THEN 'check'
                   WHEN count(*) OVER (PARTITION BY sku) > 1 THEN 'unique'
                   WHEN merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE outcome = 'accepted')
                       THEN 'reference'
                   ELSE 'accepted' END AS outcome
    FROM raw_products
), carts AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY cart_id) > 1 THEN 'repeat'
                   WHEN status NOT IN ('active', 'abandoned', 'converted') THEN 'check'
                   WHEN user_id NOT IN (SELECT user_id FROM users WHERE outcome = 'accepted') THEN 'reference'
                   ELSE 'accepted' END AS outcome
    FROM raw_carts
), cart_items AS (
    SELECT CASE WHEN row_number() OVER (PARTITION BY cart_id, product_id) > 1 THEN 'repeat'
                WHEN quantity <= 0 THEN 'check'
                WHEN cart_id NOT IN (SELECT cart_id FROM carts WHERE outcome = 'accepted')
                     OR product_id NOT IN (SELECT product_id FROM products WHERE outcome = 'accepted') THEN 'reference'
                ELSE 'accepted' END AS outcome
    FROM raw_cart_items
), headers AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY order_id) > 1 THEN 'repeat'
                   WHEN user_id IS NULL OR order_ts IS NULL THEN 'not_null'
                   WHEN user_id NOT IN (SELECT user_id FROM users WHERE outcome = 'accepted')
                        OR cart_id IS NOT NULL AND cart_id NOT IN (SELECT cart_id FROM carts WHERE outcome = 'accepted')
                       THEN 'reference'
                   ELSE 'accepted' END AS outcome
    FROM raw_orders
), lines AS (
    SELECT CASE WHEN row_number() OVER (PARTITION BY order_id, line_no) > 1 THEN 'repeat'
                WHEN discount_amt IS NULL THEN 'not_null'
                WHEN quantity <= 0 OR unit_price < 0 OR discount_amt < 0 THEN 'check'
                WHEN order_id NOT IN (SELECT order_id FROM headers WHERE outcome = 'accepted')
                     OR product_id NOT IN (SELECT product_id FROM products WHERE outcome = 'accepted')
                     OR merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE outcome = 'accepted')
                    THEN 'reference'
                ELSE 'accepted' END AS outcome
    FROM raw_order_items
), attempts AS (
    SELECT CASE WHEN row_number() OVER (PARTITION BY txn_id) > 1 THEN 'repeat'
                WHEN payment_method IS NULL OR psp_ref IS NULL THEN 'not_null'
                WHEN status NOT IN ('approved', 'declined', 'refunded') THEN 'check'
                WHEN count(DISTINCT txn_id) OVER (PARTITION BY psp_ref) > 1 THEN 'unique'
                WHEN order_id NOT IN (SELECT order_id FROM headers WHERE outcome = 'accepted') THEN 'reference'
                ELSE 'accepted' END AS outcome
    FROM raw_transactions
)
SELECT table_name, outcome, count(*) AS row_count
FROM (SELECT 'raw_users' AS table_name, outcome FROM users
      UNION ALL SELECT 'raw_merchants', outcome FROM merchants
      UNION ALL SELECT 'raw_products', outcome FROM products
      UNION ALL SELECT 'raw_carts', outcome FROM carts
      UNION ALL SELECT 'raw_cart_items', outcome FROM cart_items
      UNION ALL SELECT 'raw_orders', outcome FROM headers
      UNION ALL SELECT 'raw_order_items', outcome FROM lines
      UNION ALL SELECT 'raw_transactions', outcome FROM attempts)
GROUP BY ALL
