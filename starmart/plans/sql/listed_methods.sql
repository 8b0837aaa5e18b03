SELECT *
FROM (VALUES (1, 'card_visa', 'Visa', 'card'),
             (2, 'card_mastercard', 'Mastercard', 'card'),
             (3, 'card_amex', 'Amex', 'card'),
             (4, 'paynow', 'PayNow', 'bank'),
             (5, 'grabpay', 'GrabPay', 'wallet'),
             (6, 'bank_transfer', 'Bank transfer', 'bank')) AS methods(method_key, code, label, family)
