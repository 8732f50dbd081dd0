-- uses: purchases
WITH days AS (
  SELECT DATE '2015-01-03' + CAST(7 * range AS INT) AS day FROM range(62)
), standing AS (
  SELECT day, member_id,
         (max((changed_datetime, change_id, CASE WHEN change_type <> 'D' THEN status END))
            FILTER (changed_datetime < day))[3] AS status
  FROM days, member_changes GROUP BY ALL
  UNION ALL
  SELECT day, member_id, status FROM days, members WHERE member_id NOT IN (SELECT member_id FROM member_changes)
), known AS (
  SELECT day, sales_id, shop_id, transaction_datetime >= day - 7 AS in_week, sales_settlement_amount AS paid,
         coalesce(status, 0) = 0 AS counted
  FROM purchases JOIN days ON transaction_datetime < day AND coalesce(posted_datetime < day, true)
  LEFT JOIN standing USING (day, member_id)
  WHERE shop_id IS NOT NULL
), moved AS (
  SELECT day AS period_end, shop_id, sum(paid) FILTER (was) AS opening_amount,
         sum(paid) FILTER (counted AND was IS NULL AND in_week) AS week_amount,
         sum(paid) FILTER (counted AND was IS NULL AND NOT in_week) AS late_amount,
         sum(paid) FILTER (counted AND NOT was) AS released_amount,
         sum(paid) FILTER (was AND NOT counted) AS frozen_amount, sum(paid) FILTER (counted) AS closing_amount
  FROM (SELECT *, lag(counted) OVER (PARTITION BY sales_id ORDER BY day) AS was FROM known)
  WHERE day > '2015-01-03'
  GROUP BY ALL
)
SELECT period_end, shop_id, CAST(coalesce(COLUMNS('_amount$'), 0) AS DECIMAL(28,4)) FROM moved
