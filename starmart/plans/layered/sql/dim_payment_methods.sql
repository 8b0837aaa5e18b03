-- uses: listed_methods
SELECT md5(coalesce(payment_method, '_null_')) AS payment_method_sk, payment_method,
       coalesce(label, 'unknown') AS method_label,
       if(is_card, 'card', coalesce(family, 'unknown')) AS method_family, is_card
FROM (SELECT DISTINCT payment_method, starts_with(payment_method, 'card') AND payment_method <> 'card' AS is_card
      FROM raw_transactions)
LEFT JOIN listed_methods ON code = payment_method
