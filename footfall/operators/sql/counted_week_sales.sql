-- uses: counted_sales
SELECT * FROM counted_sales WHERE transaction_datetime >= '2016-02-06' AND transaction_datetime < '2016-02-13'
