"""SCD Type 2 merchant and product history, and point-in-time valuation of sales and carts."""
