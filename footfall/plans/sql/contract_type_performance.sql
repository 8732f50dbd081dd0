-- uses: unfrozen_purchases, active_links
WITH held AS (
  SELECT *, count(*) OVER (PARTITION BY shop_id) AS n_types
  FROM (SELECT DISTINCT shop_id, contract_type FROM active_links WHERE contract_type IS NOT NULL)
)
SELECT contract_type, count(DISTINCT shop_id) AS n_shops, count(DISTINCT member_id) AS n_buyers,
       CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS amount,
       coalesce(fsum(CAST(sales_settlement_amount AS DOUBLE) / n_types), 0) AS shared_amount
FROM held LEFT JOIN (FROM unfrozen_purchases WHERE transaction_datetime < '2016-02-13') USING (shop_id)
GROUP BY ALL
