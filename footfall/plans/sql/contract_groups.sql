-- uses: unfrozen_purchases, active_links
WITH RECURSIVE links AS (
  SELECT DISTINCT contract_id, shop_id FROM active_links SEMI JOIN shops USING (shop_id)
), reachable (shop_id, other) AS (
  SELECT shop_id, shop_id FROM shops
  UNION
  SELECT r.shop_id, b.shop_id FROM reachable r JOIN links a ON a.shop_id = r.other JOIN links b USING (contract_id)
), grouped AS (
  SELECT shop_id, min(other) AS group_id, count(*) AS group_shops FROM reachable GROUP BY ALL
), trade AS (
  SELECT group_id, count(DISTINCT member_id) AS group_buyers,
         CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS group_amount
  FROM grouped LEFT JOIN unfrozen_purchases USING (shop_id)
  GROUP BY ALL
)
SELECT shop_id, group_id, group_shops, group_buyers, group_amount FROM grouped JOIN trade USING (group_id)
