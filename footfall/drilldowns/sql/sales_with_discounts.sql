-- uses: sale_rows
SELECT *, CAST(transaction_datetime AS DATE) - CAST((dayofweek(transaction_datetime) + 1) % 7 AS INT) AS week_start,
       CAST(CAST(invoice_original_amount AS DECIMAL(19,4)) - sales_settlement_amount AS DECIMAL(19,4)) AS discount
FROM sale_rows
