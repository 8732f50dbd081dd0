-- uses: invoiced_sales
SELECT * FROM invoiced_sales
WHERE shop_id = 144 AND transaction_datetime >= '2015-12-07' AND transaction_datetime < '2015-12-12'
