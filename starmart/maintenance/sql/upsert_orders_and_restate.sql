-- uses: delivered_records, paid_lines
WITH arrivals AS (
    SELECT *, row_number() OVER (ORDER BY exported_on, file_name, file_line) AS arrival,
           try_cast(cell['order_id'] AS BIGINT) AS order_id
    FROM delivered_records
    WHERE is_loaded AND cell['order_id'] IS NOT NULL
), headers AS (
    SELECT *
    FROM (SELECT 0 AS arrival, order_id, order_ts, status FROM raw_orders
          UNION ALL
          SELECT arrival, order_id, try_cast(cell['order_ts'] AS TIMESTAMP), cell['status']
          FROM arrivals
          WHERE table_name = 'raw_orders')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival DESC) = 1
), lines AS (
    SELECT order_id, coalesce(quantity, 0) * coalesce(unit_price, 0) - coalesce(discount_amt, 0) AS net
    FROM (SELECT 0 AS arrival, order_id, line_no, quantity, unit_price, discount_amt FROM raw_order_items
          UNION ALL
          SELECT arrival, order_id, try_cast(cell['line_no'] AS INT), try_cast(cell['quantity'] AS INT),
                 try_cast(cell['unit_price'] AS DECIMAL(18,2)), try_cast(cell['discount_amt'] AS DECIMAL(18,2))
          FROM arrivals
          WHERE table_name = 'raw_order_items' AND cell['line_no'] IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY arrival DESC) = 1
), both_states AS (
    SELECT false AS is_after, activity_date, order_id, net FROM paid_lines
    UNION ALL
    SELECT true, coalesce(date_day, DATE '1900-01-01'), order_id, net
    FROM lines
    JOIN headers USING (order_id)
    LEFT JOIN dim_dates ON date_day = order_ts::DATE
    WHERE status IN ('paid', 'refunded')
)
SELECT activity_date, count(DISTINCT order_id) FILTER (NOT is_after) AS orders_before,
       count(DISTINCT order_id) FILTER (is_after) AS orders_after, sum(if(is_after, 0, net)) AS revenue_before,
       sum(if(is_after, net, 0)) AS revenue_after, revenue_after - revenue_before AS restated
FROM both_states
GROUP BY activity_date
