-- uses: conformed_mart_merchant_daily
SELECT * EXCLUDE (date_key, gross_revenue, discounts)
FROM conformed_mart_merchant_daily
