SELECT DISTINCT sales_id, shop_id, member_id, transaction_datetime, invoice_original_amount, sales_settlement_amount,
       posted_datetime, remark
FROM shop_sales
