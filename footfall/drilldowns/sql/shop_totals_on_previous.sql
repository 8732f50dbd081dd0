-- uses: week_shop_totals, unfrozen_sales
SELECT *
FROM week_shop_totals
FULL JOIN (
  SELECT shop_id, count(DISTINCT member_id) AS previous_unique_purchaser,
         CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS previous_amount,
         count(*) AS previous_transactions
  FROM unfrozen_sales
  WHERE shop_id IS NOT NULL AND transaction_datetime >= '2016-01-30' AND transaction_datetime < '2016-02-06'
  GROUP BY ALL
) USING (shop_id)
