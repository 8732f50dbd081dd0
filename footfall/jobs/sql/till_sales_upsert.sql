-- uses: till_file_ingest
WITH latest AS (
  SELECT sales_id, shop_id, member_id, transaction_datetime, invoice_original_amount, sales_settlement_amount
  FROM till_file_ingest JOIN till_lines USING (line_id)
  WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY received_datetime DESC, line_id DESC) = 1
)
SELECT *, if(sales_id IN (SELECT sales_id FROM shop_sales), 'updated', 'inserted') AS origin FROM latest
UNION
SELECT sales_id, shop_id, member_id, transaction_datetime, invoice_original_amount, sales_settlement_amount, 'kept'
FROM shop_sales ANTI JOIN latest USING (sales_id)
