-- uses: counted_week_sales
SELECT mall_id, CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS total_purchase,
       count(*) AS n_transaction
FROM counted_week_sales
GROUP BY ALL
