SELECT DISTINCT * FROM shop_sales WHERE invoice_original_amount > 0 AND transaction_datetime IS NOT NULL
