-- uses: unfrozen_purchases
WITH buyers AS (
  SELECT *, count(*) OVER (PARTITION BY shop_id) AS n
  FROM (SELECT DISTINCT shop_id, member_id FROM unfrozen_purchases)
  WHERE shop_id IS NOT NULL AND member_id IS NOT NULL
)
SELECT a.shop_id AS shop_a, b.shop_id AS shop_b, count(*) AS n_common, a.n AS buyers_a, b.n AS buyers_b,
       count(*) * (SELECT count(DISTINCT member_id) FROM buyers) / (a.n * b.n) AS lift
FROM buyers a JOIN buyers b ON a.member_id = b.member_id AND a.shop_id < b.shop_id
GROUP BY a.shop_id, b.shop_id, a.n, b.n
HAVING count(*) >= 3
