-- uses: purchases
WITH counts AS (
  SELECT shop_id, CAST(transaction_datetime AS DATE) AS sale_date, count(*) AS n
  FROM purchases WHERE shop_id IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT * FROM counts QUALIFY n >= 5 AND sale_date >= min(sale_date) OVER (PARTITION BY shop_id) + 28
), sums AS (
  SELECT j.shop_id, j.sale_date, j.n, coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares
  FROM judged j
  LEFT JOIN counts b ON b.shop_id = j.shop_id AND b.sale_date >= j.sale_date - 28 AND b.sale_date < j.sale_date
  GROUP BY ALL
)
SELECT shop_id, sale_date, n AS n_purchases, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM sums
WHERE 28 * n - total > 4 * sqrt(28 * squares - total * total)
