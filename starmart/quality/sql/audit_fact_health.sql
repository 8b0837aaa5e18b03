-- uses: fct_order_items
SELECT count(*) AS fact_rows, count(*) - count(DISTINCT (order_id, line_no)) AS surplus_rows,
       count(*) - count(net_amount) AS null_measure_rows, count(*) FILTER (user_sk = '-1') AS orphan_user_rows,
       count(*) FILTER (product_sk = '-1') AS orphan_product_rows,
       count(*) FILTER (date_key = '-1') AS orphan_date_rows, coalesce(sum(net_amount), 0) AS fact_revenue,
       coalesce(sum(net_amount) FILTER (is_settled), 0) AS settled_revenue,
       coalesce(sum(net_amount) FILTER (is_settled AND date_key <> '-1'), 0) AS mart_revenue,
       (SELECT coalesce(sum(quantity * unit_price - discount_amt), 0) FROM raw_order_items) AS source_revenue
FROM fct_order_items
