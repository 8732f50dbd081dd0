-- uses: unfrozen_mall_purchases
WITH by_shop AS (
  SELECT mall_id, shop_id,
         sum(coalesce(sales_settlement_amount, 0))
           FILTER (transaction_datetime >= '2016-01-02' AND transaction_datetime < '2016-02-13') AS this_year,
         sum(coalesce(sales_settlement_amount, 0))
           FILTER (transaction_datetime >= '2015-01-03' AND transaction_datetime < '2015-02-14') AS last_year
  FROM unfrozen_mall_purchases
  GROUP BY ALL
), by_mall AS (
  SELECT mall_id, count(this_year + last_year) AS n_same_shops,
         CAST(coalesce(sum(this_year) FILTER (last_year IS NOT NULL), 0) AS DECIMAL(28,4)) AS same_amount,
         CAST(coalesce(sum(last_year) FILTER (this_year IS NOT NULL), 0) AS DECIMAL(28,4)) AS same_amount_before,
         CAST(coalesce(sum(this_year) FILTER (last_year IS NULL), 0) AS DECIMAL(28,4)) AS opened_amount,
         CAST(coalesce(sum(last_year) FILTER (this_year IS NULL), 0) AS DECIMAL(28,4)) AS closed_amount
  FROM by_shop
  WHERE this_year IS NOT NULL OR last_year IS NOT NULL
  GROUP BY ALL
)
SELECT mall_id, n_same_shops, same_amount, same_amount_before,
       CAST(same_amount - same_amount_before AS DOUBLE) / nullif(same_amount_before, 0) AS growth,
       opened_amount, closed_amount
FROM by_mall
