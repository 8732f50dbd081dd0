-- uses: counted_week_sales
SELECT mall_id, avg(coalesce(sales_settlement_amount, 0)) AS avg_transaction_amount
FROM counted_week_sales
GROUP BY ALL
