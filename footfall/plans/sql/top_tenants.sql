-- uses: counted_sales
WITH amounts AS (
  SELECT transaction_datetime >= '2016-02-06' AS this_week, mall_id, shop_id,
         CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS amount
  FROM counted_sales
  WHERE transaction_datetime >= '2016-01-30' AND transaction_datetime < '2016-02-13'
  GROUP BY ALL
), placed AS (
  SELECT *, CAST(row_number() OVER (mall ORDER BY amount DESC, shop_id) AS INT) AS place,
         CAST(amount AS DOUBLE) / nullif(sum(amount) OVER mall, 0) AS mall_share
  FROM amounts
  WINDOW mall AS (PARTITION BY this_week, mall_id)
)
SELECT p.mall_id, p.place, p.shop_id, p.amount, p.mall_share, earlier.place AS previous_place
FROM placed p LEFT JOIN (FROM placed WHERE NOT this_week) earlier USING (shop_id)
WHERE p.this_week AND p.place <= 10
