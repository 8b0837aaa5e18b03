-- uses: int_order_lines_enriched
WITH merchants AS (
    SELECT merchant_id, merchant_name,
           round(coalesce(sum(net_amount) FILTER (ordered_at >= '2026-06-16'), 0)) AS recent_14d,
           round(coalesce(sum(net_amount) FILTER (ordered_at::DATE BETWEEN '2026-06-02' AND '2026-06-15'), 0))
               AS prior_14d,
           recent_14d - prior_14d AS revenue_change
    FROM int_order_lines_enriched
    JOIN raw_merchants USING (merchant_id)
    WHERE is_settled AND ordered_at::DATE BETWEEN '2026-03-01' AND '2026-09-30'
    GROUP BY merchant_id, merchant_name
)
SELECT row_number() OVER (ORDER BY revenue_change, merchant_id) AS drop_rank, *
FROM merchants
QUALIFY drop_rank <= 5
