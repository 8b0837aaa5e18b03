WITH lines AS (
    SELECT i.*, e.list_price AS price_then, e.status AS status_then
    FROM raw_cart_items i
    LEFT JOIN product_extracts e ON e.product_id = i.product_id AND e.extracted_on <= i.added_ts::DATE
    QUALIFY row_number() OVER (PARTITION BY i.cart_id, i.product_id ORDER BY e.extracted_on DESC) = 1
)
SELECT cart_id, count(*) AS line_count, count(*) - count(price_then) AS unpriced_lines,
       count(*) FILTER (status_then = 'out_of_stock') AS out_of_stock_lines,
       coalesce(sum(quantity * price_then), 0) AS value_when_added,
       coalesce(sum(quantity * list_price), 0) AS value_today
FROM lines
LEFT JOIN raw_products USING (product_id)
GROUP BY cart_id
