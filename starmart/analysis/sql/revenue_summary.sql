-- uses: int_order_lines_enriched
WITH totals AS (
    SELECT sum(net_amount) AS net_revenue, (net_revenue * 100)::HUGEINT AS cents,
           count(DISTINCT order_id) AS settled_orders, count(*) AS fact_rows
    FROM int_order_lines_enriched
    WHERE is_settled
)
SELECT net_revenue, settled_orders,
       (sign(cents) * ((2 * abs(cents) + settled_orders) // nullif(2 * settled_orders, 0)))::BIGINT * 0.01 AS aov,
       fact_rows
FROM totals
