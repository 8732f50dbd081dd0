-- uses: sales_with_malls, block_list
WITH by_shop AS (
  SELECT mall_id, shop_id, count(*) FILTER (invoice_original_amount < 0) AS n_refunds,
         coalesce(sum(sales_settlement_amount) FILTER (invoice_original_amount > 0), 0) AS sold,
         coalesce(sum(sales_settlement_amount) FILTER (invoice_original_amount < 0), 0) AS refunded
  FROM sales_with_malls ANTI JOIN block_list USING (member_id)
  WHERE transaction_datetime >= '2015-01-03' AND transaction_datetime < '2016-03-05'
  GROUP BY ALL
)
SELECT mall_id, shop_id, n_refunds, CAST(sold AS DECIMAL(28,4)) AS reported_amount,
       CAST(sold + refunded AS DECIMAL(28,4)) AS net_amount,
       CAST(-refunded AS DOUBLE) / nullif(sold, 0) AS overstated_share
FROM by_shop
WHERE n_refunds > 0
