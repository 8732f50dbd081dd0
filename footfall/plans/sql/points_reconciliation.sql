-- uses: block_list
WITH grants AS (
  SELECT *, CAST(created_datetime AS DATE) - CAST((dayofweek(created_datetime) + 1) % 7 AS INT) AS week_start
  FROM point_issues
)
SELECT week_start,
       CASE WHEN created_datetime IS NULL THEN 'no_time'
            WHEN s.sales_id IS NULL THEN 'no_sale'
            WHEN coalesce(invoice_original_amount, 0) <= 0 OR malls.mall_id IS NULL
                 OR s.shop_id IN (49, 58, 160, 161) THEN 'sale_excluded'
            WHEN s.member_id IN (FROM block_list) OR g.member_id IN (FROM block_list) THEN 'frozen'
            WHEN CAST(transaction_datetime AS DATE) BETWEEN week_start AND week_start + 6 THEN 'reported'
            ELSE 'other_week' END AS outcome,
       count(*) AS n_grants, CAST(coalesce(sum(point), 0) AS BIGINT) AS points
FROM grants g
LEFT JOIN (SELECT DISTINCT * FROM shop_sales) s ON s.sales_id = g.sales_id
LEFT JOIN shops ON shops.shop_id = s.shop_id
LEFT JOIN malls ON malls.mall_id = shops.mall_id
GROUP BY 1, 2
