SELECT merchant_id, merchant_name, category AS merchant_category, country AS merchant_country,
       tier AS merchant_tier, commission_pct, joined_date AS joined_on
FROM raw_merchants
