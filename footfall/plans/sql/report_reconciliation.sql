-- uses: counted_week_sales, active_links, tenant_directory
WITH by_shop AS (
  SELECT shop_id, is_mall, category_id, CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28,4)) AS amount,
         (SELECT count(*) FROM tenant_directory d WHERE d.shop_id = s.shop_id) AS tenant_rows
  FROM counted_week_sales s
  GROUP BY shop_id, is_mall, category_id
)
SELECT shop_id, amount AS mall_report_amount, tenant_rows,
       CAST(amount * tenant_rows AS DECIMAL(28,4)) AS tenant_report_amount,
       CASE WHEN is_mall IS DISTINCT FROM 1 THEN 'not_a_mall'
            WHEN NOT EXISTS (FROM shop_categories c WHERE c.category_id = s.category_id) THEN 'no_category'
            WHEN shop_id NOT IN (SELECT shop_id FROM active_links) THEN 'no_contract'
            WHEN tenant_rows > 1 THEN 'several_contracts'
            ELSE 'agrees' END AS reason
FROM by_shop s
