-- uses: counted_sales
SELECT CAST(transaction_datetime AS DATE) - CAST((dayofweek(transaction_datetime) + 1) % 7 AS INT) AS week_start,
       coalesce(mall_name, '0') AS mall_name, count(DISTINCT member_id) AS n_uniq_member,
       CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS total_purchase, count(*) AS n_transaction
FROM counted_sales
WHERE transaction_datetime IS NOT NULL
GROUP BY 1, 2
