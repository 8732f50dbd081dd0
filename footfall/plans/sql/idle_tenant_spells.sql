-- uses: purchases, active_links
WITH days AS (
  SELECT shop_id, CAST(unnest(generate_series(DATE '2015-01-03', DATE '2016-02-12', INTERVAL 1 DAY)) AS DATE) AS day
  FROM shops SEMI JOIN active_links USING (shop_id)
  WHERE shop_id NOT IN (49, 58, 160, 161)
), idle AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY shop_id ORDER BY day) AS INT) AS spell
  FROM days ANTI JOIN (SELECT shop_id, CAST(transaction_datetime AS DATE) AS day FROM purchases) USING (shop_id, day)
)
SELECT shop_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS n_days,
       max(day) = '2016-02-12' AS ongoing
FROM idle
GROUP BY shop_id, spell
HAVING count(*) >= 14
