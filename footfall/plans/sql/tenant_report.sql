-- uses: tenant_directory, unfrozen_sales, readmitted_sales
WITH earlier AS (
  SELECT shop_id, count(DISTINCT member_id) AS buyers, sum(sales_settlement_amount) AS amount, count(*) AS n
  FROM (FROM unfrozen_sales WHERE transaction_datetime < '2016-02-06' UNION FROM readmitted_sales)
  GROUP BY ALL
), during AS (
  SELECT shop_id, count(DISTINCT member_id) AS buyers, sum(sales_settlement_amount) AS amount, count(*) AS n
  FROM unfrozen_sales WHERE transaction_datetime >= '2016-02-06' AND transaction_datetime < '2016-02-13'
  GROUP BY ALL
), to_date AS (
  SELECT shop_id, count(DISTINCT member_id) AS buyers, sum(sales_settlement_amount) AS amount, count(*) AS n
  FROM (FROM unfrozen_sales WHERE transaction_datetime < '2016-02-13' UNION FROM readmitted_sales)
  GROUP BY ALL
)
SELECT coalesce(mall_name, '0') AS mall_name, coalesce(shop_code, '0') AS shop_code, shop_id,
       coalesce(shop_name, '0') AS shop_name, coalesce(contract_type, '0') AS contract_type,
       coalesce(category_sc, '0') AS category_sc,
       coalesce(earlier.buyers, 0) AS last_unique_purchaser,
       coalesce(during.buyers, 0) AS current_unique_purchaser,
       coalesce(to_date.buyers, 0) AS cum_unique_purchaser, '' AS filler1,
       CAST(coalesce(earlier.amount, 0) AS DECIMAL(28,4)) AS last_amount,
       CAST(coalesce(during.amount, 0) AS DECIMAL(28,4)) AS current_amount,
       CAST(coalesce(to_date.amount, 0) AS DECIMAL(28,4)) AS cum_amount, '' AS filler2,
       coalesce(earlier.n, 0) AS last_transactions,
       coalesce(during.n, 0) AS current_transactions,
       coalesce(to_date.n, 0) AS cum_transactions, '' AS filler3,
       coalesce(CAST(earlier.amount AS DOUBLE) / earlier.n, 0) AS last_avg_amount,
       coalesce(CAST(to_date.amount AS DOUBLE) / to_date.n, 0) AS cum_avg_amount,
       '2016-02-01' AS current_month_start, '2016-02-13' AS current_month_end,
       '2016-02-06' AS current_week_start, '2016-02-13' AS current_week_end,
       '2016-01-01' AS last_month_start, '2016-02-01' AS last_month_end
FROM tenant_directory
LEFT JOIN earlier USING (shop_id) LEFT JOIN during USING (shop_id) LEFT JOIN to_date USING (shop_id)
