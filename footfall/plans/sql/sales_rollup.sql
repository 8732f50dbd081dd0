-- uses: counted_week_sales
SELECT CASE grouping(mall_id, category_id)
         WHEN 0 THEN 'mall_category' WHEN 1 THEN 'mall' WHEN 2 THEN 'category' ELSE 'all' END AS level,
       mall_id, category_id, count(DISTINCT member_id) AS n_buyers,
       CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS amount, count(*) AS n_transaction
FROM counted_week_sales
GROUP BY CUBE (mall_id, category_id)
HAVING count(*) > 0
