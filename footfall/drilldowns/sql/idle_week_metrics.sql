-- uses: unfrozen_sales, readmitted_sales
WITH ranged AS (
  SELECT 'last' AS range, *
  FROM (FROM unfrozen_sales WHERE transaction_datetime < '2016-04-02' UNION FROM readmitted_sales)
  UNION ALL
  SELECT 'current', * FROM unfrozen_sales
  WHERE transaction_datetime >= '2016-04-02' AND transaction_datetime < '2016-04-09'
  UNION ALL
  SELECT 'cum', *
  FROM (FROM unfrozen_sales WHERE transaction_datetime < '2016-04-09' UNION FROM readmitted_sales)
)
SELECT shop_id,
       count(DISTINCT member_id) FILTER (range = 'last') AS last_unique_purchaser,
       count(DISTINCT member_id) FILTER (range = 'current') AS current_unique_purchaser,
       count(DISTINCT member_id) FILTER (range = 'cum') AS cum_unique_purchaser,
       CAST(coalesce(sum(sales_settlement_amount) FILTER (range = 'last'), 0) AS DECIMAL(28,4)) AS last_amount,
       CAST(coalesce(sum(sales_settlement_amount) FILTER (range = 'current'), 0) AS DECIMAL(28,4)) AS current_amount,
       CAST(coalesce(sum(sales_settlement_amount) FILTER (range = 'cum'), 0) AS DECIMAL(28,4)) AS cum_amount,
       count(*) FILTER (range = 'last') AS last_transactions,
       count(*) FILTER (range = 'current') AS current_transactions,
       count(*) FILTER (range = 'cum') AS cum_transactions
FROM ranged
WHERE shop_id IS NOT NULL
GROUP BY ALL
