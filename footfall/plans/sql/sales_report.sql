-- uses: counted_sales, unfrozen_grants
WITH history AS (
  SELECT * REPLACE (coalesce(mall_name, '0') AS mall_name)
  FROM counted_sales WHERE transaction_datetime < '2016-02-13'
), period AS (
  SELECT * FROM history WHERE transaction_datetime >= '2016-02-06'
), spend AS (
  SELECT mall_name, count(DISTINCT member_id) AS buyers, sum(sales_settlement_amount) AS amount, count(*) AS n
  FROM period GROUP BY ALL
), points AS (
  SELECT mall_name, sum(point) AS points
  FROM period JOIN unfrozen_grants USING (sales_id)
  WHERE created_datetime >= '2016-02-06' AND created_datetime < '2016-02-13'
  GROUP BY ALL
), lifetime AS (
  SELECT mall_name, count(DISTINCT member_id) AS cum_unique_purchaser FROM history GROUP BY ALL
)
SELECT mall_name, coalesce(buyers, 0) AS n_uniq_member,
       CAST(coalesce(amount, 0) AS DECIMAL(28,4)) AS total_purchase, coalesce(n, 0) AS n_transaction,
       coalesce(CAST(amount AS DOUBLE) / n, 0) AS avg_transaction_amount,
       CAST(coalesce(points, 0) AS BIGINT) AS total_point_issue, cum_unique_purchaser
FROM lifetime LEFT JOIN spend USING (mall_name) LEFT JOIN points USING (mall_name)
WHERE EXISTS (SELECT 1 FROM period)
