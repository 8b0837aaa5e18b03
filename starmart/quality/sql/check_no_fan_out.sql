-- uses: int_order_lines_enriched, int_payments_per_order
WITH joined AS (
    SELECT 'per_order' AS payments_grain, coalesce(sum(net_amount), 0) AS joined_amount, count(*) AS joined_rows
    FROM int_order_lines_enriched
    LEFT JOIN int_payments_per_order USING (order_id)
    UNION ALL
    SELECT 'per_attempt', coalesce(sum(net_amount), 0), count(*)
    FROM int_order_lines_enriched
    LEFT JOIN raw_transactions USING (order_id)
)
SELECT *, abs(joined_amount - plain_amount) <= 0.01 AS passed
FROM (SELECT payments_grain, (SELECT coalesce(sum(net_amount), 0) FROM int_order_lines_enriched) AS plain_amount,
             joined_amount, joined_rows
      FROM joined)
