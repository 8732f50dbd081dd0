-- uses: mall_purchases
SELECT mall_id, member_id, sales_id AS first_sales_id, shop_id AS first_shop_id, transaction_datetime AS first_time,
       max(transaction_datetime) OVER buyer AS last_time
FROM mall_purchases
WHERE member_id IS NOT NULL
WINDOW buyer AS (PARTITION BY mall_id, member_id)
QUALIFY row_number() OVER (buyer ORDER BY transaction_datetime, sales_id) = 1
