-- uses: paid_lines, int_order_lines_enriched
WITH lines AS (
    SELECT activity_date, net,
           (SELECT count(net_amount) FROM int_order_lines_enriched f
            WHERE f.order_id = l.order_id AND f.line_no = l.line_no) AS times
    FROM paid_lines l
)
SELECT activity_date, sum(net * times) AS layered_revenue, sum(net) AS conformed_revenue,
       sum(if(times = 0, net, 0)) AS lost_amount, sum(net * greatest(times - 1, 0)) AS repeated_amount,
       layered_revenue = conformed_revenue AS agrees
FROM lines
GROUP BY activity_date
