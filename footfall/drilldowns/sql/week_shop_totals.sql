-- uses: unfrozen_sales
SELECT shop_id, count(DISTINCT member_id) AS unique_purchaser,
       CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS amount, count(*) AS transactions
FROM unfrozen_sales
WHERE shop_id IS NOT NULL AND transaction_datetime >= '2016-02-06' AND transaction_datetime < '2016-02-13'
GROUP BY ALL
