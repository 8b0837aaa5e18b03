-- uses: paid_lines
WITH sales AS (
    SELECT merchant_id, order_date - DATE '2026-04-01' AS day_no, sum(net) AS revenue FROM paid_lines GROUP BY ALL
), fits AS (
    SELECT merchant_id, regr_intercept(coalesce(revenue, 0), day_no) FILTER (day_no <= 75) AS intercept,
           regr_slope(coalesce(revenue, 0), day_no) FILTER (day_no <= 75) AS slope,
           14 * intercept + slope * sum(day_no) FILTER (day_no > 75) AS expected_revenue,
           coalesce(sum(revenue) FILTER (day_no > 75), 0) AS actual_revenue
    FROM (SELECT DISTINCT merchant_id, unnest(range(90)) AS day_no FROM sales WHERE sales.day_no BETWEEN 0 AND 75)
    LEFT JOIN sales USING (merchant_id, day_no)
    GROUP BY merchant_id
)
SELECT *, expected_revenue - actual_revenue AS shortfall FROM fits
