-- uses: mall_purchases
WITH paused AS (
  SELECT *, transaction_datetime >= lag(transaction_datetime) OVER trail + INTERVAL 120 MINUTE AS after_pause
  FROM mall_purchases WHERE member_id IS NOT NULL
  WINDOW trail AS (PARTITION BY member_id, mall_id ORDER BY transaction_datetime)
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY member_id, mall_id ORDER BY transaction_datetime) AS visit
  FROM paused
)
SELECT member_id, mall_id, min(transaction_datetime) AS visit_start, max(transaction_datetime) AS visit_end,
       count(*) AS n_purchases, CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS amount,
       count(DISTINCT shop_id) AS n_shops
FROM numbered
GROUP BY member_id, mall_id, visit
