-- uses: unfrozen_sales, readmitted_sales, report_weeks
WITH history AS (
  SELECT *, transaction_datetime AS counts_from FROM unfrozen_sales
  UNION
  SELECT *, TIMESTAMP '-infinity' FROM readmitted_sales
), to_date AS (
  SELECT period_end, shop_id,
         count(DISTINCT member_id) FILTER (counts_from < period_start) AS last_unique_purchaser,
         count(DISTINCT member_id) AS cum_unique_purchaser,
         CAST(coalesce(sum(sales_settlement_amount) FILTER (counts_from < period_start), 0) AS DECIMAL(28,4))
           AS last_amount,
         CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS cum_amount,
         count(*) FILTER (counts_from < period_start) AS last_transactions, count(*) AS cum_transactions
  FROM history JOIN report_weeks ON counts_from < period_end
  WHERE shop_id IS NOT NULL
  GROUP BY ALL
), during AS (
  SELECT period_end, shop_id, count(DISTINCT member_id) AS buyers, sum(sales_settlement_amount) AS amount, count(*) AS n
  FROM unfrozen_sales JOIN report_weeks ON transaction_datetime >= period_start AND transaction_datetime < period_end
  GROUP BY ALL
)
SELECT period_end, shop_id,
       last_unique_purchaser, coalesce(buyers, 0) AS current_unique_purchaser, cum_unique_purchaser,
       last_amount, CAST(coalesce(amount, 0) AS DECIMAL(28,4)) AS current_amount, cum_amount,
       last_transactions, coalesce(n, 0) AS current_transactions, cum_transactions
FROM to_date LEFT JOIN during USING (period_end, shop_id)
