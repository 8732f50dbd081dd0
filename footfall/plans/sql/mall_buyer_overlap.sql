-- uses: unfrozen_mall_purchases
WITH buyers AS (
  SELECT mall_id, member_id, min(transaction_datetime) AS since
  FROM unfrozen_mall_purchases WHERE member_id IS NOT NULL AND transaction_datetime < '2016-02-13' GROUP BY ALL
), sizes AS (
  SELECT mall_id, count(*) AS n FROM buyers GROUP BY ALL
), common AS (
  SELECT a.mall_id AS first_mall, b.mall_id AS second_mall, a.since < b.since AS first_at_a
  FROM buyers a JOIN buyers b USING (member_id)
)
SELECT a.mall_id AS mall_a, b.mall_id AS mall_b, a.n AS buyers_a, b.n AS buyers_b, count(first_at_a) AS n_common,
       count(first_at_a) / (a.n + b.n - count(first_at_a)) AS jaccard, count(*) FILTER (first_at_a) AS n_first_at_a
FROM sizes a JOIN sizes b ON a.mall_id < b.mall_id
LEFT JOIN common ON first_mall = a.mall_id AND second_mall = b.mall_id
GROUP BY 1, 2, 3, 4
