-- uses: dim_dates
SELECT *, (SELECT count(DISTINCT order_id) FROM raw_orders WHERE order_ts::DATE = date_day) AS orders
FROM dim_dates
