-- uses: unfrozen_mall_purchases
WITH weekly AS (
  SELECT *, CAST(transaction_datetime AS DATE) - CAST((dayofweek(transaction_datetime) + 1) % 7 AS INT) AS week_start
  FROM unfrozen_mall_purchases
), flagged AS (
  SELECT *, EXISTS (
    SELECT 1 FROM coupons
    WHERE redeem_sales_id = sales_id AND CAST(coupon_redeem_datetime AS DATE) BETWEEN week_start AND week_start + 6
  ) AS couponed
  FROM weekly
)
SELECT week_start, mall_id, count(*) AS n_purchases, count(*) FILTER (couponed) AS n_couponed,
       count(*) FILTER (couponed AND sales_settlement_amount = 0) AS n_fully_couponed,
       CAST(coalesce(sum(sales_settlement_amount) FILTER (couponed), 0) AS DECIMAL(28,4)) AS couponed_amount,
       CAST(coalesce(sum(sales_settlement_amount) FILTER (NOT couponed), 0) AS DECIMAL(28,4)) AS other_amount
FROM flagged
GROUP BY ALL
