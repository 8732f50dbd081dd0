-- uses: sales_report
SELECT * FROM sales_report
