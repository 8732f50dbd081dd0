-- uses: counted_week_sales, coupon_redemptions
SELECT sales_id, shop_id, member_id, mall_name, transaction_datetime, invoice_original_amount, sales_settlement_amount
FROM counted_week_sales SEMI JOIN coupon_redemptions ON sales_id = redeem_sales_id
WHERE sales_settlement_amount = 0
