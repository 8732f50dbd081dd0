-- uses: purchases
WITH weekly AS (
  SELECT *, CAST(transaction_datetime AS DATE) - CAST((dayofweek(transaction_datetime) + 1) % 7 AS INT) AS week_start,
         posted_datetime >= week_start + 7 AS late
  FROM purchases WHERE shop_id IS NOT NULL
)
SELECT week_start, shop_id, count(*) AS n_purchases, count(*) FILTER (late) AS n_late,
       CAST(coalesce(sum(sales_settlement_amount) FILTER (late), 0) AS DECIMAL(28,4)) AS late_amount,
       CAST(max(CAST(posted_datetime AS DATE) - CAST(transaction_datetime AS DATE)) FILTER (late) AS INT)
         AS max_delay_days
FROM weekly
GROUP BY week_start, shop_id
HAVING bool_or(late)
