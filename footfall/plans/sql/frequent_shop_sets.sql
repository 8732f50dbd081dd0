-- uses: purchases
WITH RECURSIVE visits AS (
  SELECT DISTINCT member_id, CAST(transaction_datetime AS DATE) AS day, shop_id
  FROM purchases WHERE member_id IS NOT NULL AND shop_id IS NOT NULL
), baskets AS (
  SELECT count(DISTINCT (member_id, day)) AS n FROM visits
), subsets (member_id, day, last_shop, shop_ids, n_shops) AS (
  SELECT member_id, day, shop_id, CAST(shop_id AS VARCHAR), 1 FROM visits
  UNION ALL
  SELECT member_id, day, shop_id, shop_ids || ',' || shop_id, n_shops + 1
  FROM subsets JOIN visits USING (member_id, day)
  WHERE shop_id > last_shop
  QUALIFY count(*) OVER (PARTITION BY shop_ids, shop_id) >= greatest(3, (SELECT n / 5000 FROM baskets))
)
SELECT shop_ids, n_shops, count(*) AS n_baskets, count(*) / (SELECT n FROM baskets) AS support
FROM subsets
WHERE n_shops > 1
GROUP BY shop_ids, n_shops
