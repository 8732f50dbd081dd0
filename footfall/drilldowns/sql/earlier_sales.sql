-- uses: sale_rows
SELECT * FROM sale_rows WHERE transaction_datetime < '2016-02-06'
