-- uses: counted_sales, unfrozen_grants
WITH runs (run_date, period_end) AS (
  VALUES (DATE '2016-02-14', DATE '2016-02-13'), (DATE '2016-02-21', DATE '2016-02-20'),
         (DATE '2016-04-10', DATE '2016-04-09')
), history AS (
  SELECT * REPLACE (coalesce(mall_name, '0') AS mall_name), transaction_datetime >= period_end - 7 AS in_period
  FROM counted_sales JOIN runs ON transaction_datetime < period_end
), spend AS (
  SELECT period_end, mall_name, count(DISTINCT member_id) FILTER (in_period) AS n_uniq_member,
         CAST(coalesce(sum(sales_settlement_amount) FILTER (in_period), 0) AS DECIMAL(28,4)) AS total_purchase,
         count(*) FILTER (in_period) AS n_transaction, count(DISTINCT member_id) AS cum_unique_purchaser
  FROM history GROUP BY ALL
), points AS (
  SELECT period_end, mall_name, sum(point) AS points
  FROM history JOIN unfrozen_grants USING (sales_id)
  WHERE in_period AND created_datetime >= period_end - 7 AND created_datetime < period_end
  GROUP BY ALL
)
SELECT run_date, period_end, mall_name, n_uniq_member, total_purchase, n_transaction,
       coalesce(CAST(total_purchase AS DOUBLE) / nullif(n_transaction, 0), 0) AS avg_transaction_amount,
       CAST(coalesce(points, 0) AS BIGINT) AS total_point_issue, cum_unique_purchaser
FROM spend LEFT JOIN points USING (period_end, mall_name) JOIN runs USING (period_end)
WHERE period_end IN (SELECT period_end FROM history WHERE in_period)
