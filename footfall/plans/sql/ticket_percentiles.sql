-- uses: mall_purchases
WITH tickets AS (
  SELECT mall_id, count(*) AS n, list(sales_settlement_amount ORDER BY sales_settlement_amount) AS amounts
  FROM mall_purchases WHERE sales_settlement_amount IS NOT NULL GROUP BY ALL
)
SELECT mall_id, n AS n_purchases, amounts[(50 * n + 99) // 100] AS p50, amounts[(90 * n + 99) // 100] AS p90,
       amounts[(99 * n + 99) // 100] AS p99, amounts[n] AS max_amount
FROM tickets
