-- uses: paid_lines
WITH lines AS (
    SELECT l.*, order_date >= '2026-06-16' AS is_recent, if(is_recent, net, -net) AS change,
           p.status IS NOT DISTINCT FROM 'out_of_stock' AS is_sold_out
    FROM paid_lines l
    LEFT JOIN raw_products p USING (product_id)
    WHERE order_date BETWEEN '2026-06-02' AND '2026-06-29'
)
SELECT merchant_id, sum(if(is_recent, 0, net)) AS prior_revenue, sum(if(is_recent, net, 0)) AS recent_revenue,
       sum(if(is_sold_out, change, 0)) AS stockout_change, sum(if(is_sold_out, 0, change)) AS other_change,
       count(DISTINCT product_id) FILTER (is_sold_out) AS stockout_products,
       CASE WHEN sum(change) < 0 THEN stockout_change::DOUBLE / sum(change) END AS stockout_share
FROM lines
GROUP BY merchant_id
