-- uses: purchases
SELECT sales_id, lag(sales_id) OVER alike AS previous_sales_id, member_id, shop_id, transaction_datetime,
       invoice_original_amount
FROM purchases
WHERE member_id IS NOT NULL AND shop_id IS NOT NULL
WINDOW alike AS (PARTITION BY member_id, shop_id, invoice_original_amount ORDER BY transaction_datetime, sales_id)
QUALIFY transaction_datetime <= lag(transaction_datetime) OVER alike + INTERVAL 600 SECOND
