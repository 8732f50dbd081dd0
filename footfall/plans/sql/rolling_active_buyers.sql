-- uses: unfrozen_mall_purchases
WITH visits AS (
  SELECT DISTINCT mall_id, member_id, CAST(transaction_datetime AS DATE) AS day
  FROM unfrozen_mall_purchases WHERE member_id IS NOT NULL
), days AS (
  SELECT mall_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS mydate
  FROM visits GROUP BY mall_id
)
SELECT days.mall_id, mydate, count(DISTINCT member_id) FILTER (day = mydate) AS buyers_1d,
       count(DISTINCT member_id) FILTER (day > mydate - 7) AS buyers_7d, count(DISTINCT member_id) AS buyers_28d
FROM days LEFT JOIN visits ON visits.mall_id = days.mall_id AND day > mydate - 28 AND day <= mydate
GROUP BY ALL
