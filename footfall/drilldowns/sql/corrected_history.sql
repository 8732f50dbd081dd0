-- uses: unfrozen_sales, readmitted_sales
SELECT * FROM unfrozen_sales WHERE transaction_datetime < '2016-02-13' UNION SELECT * FROM readmitted_sales
