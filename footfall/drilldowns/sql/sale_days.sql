-- uses: invoiced_sales
SELECT CAST(transaction_datetime AS DATE) AS day FROM invoiced_sales WHERE transaction_datetime IS NOT NULL
