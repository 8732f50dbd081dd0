-- uses: tenant_directory
WITH tenants AS (SELECT DISTINCT shop_id, mall_name, icu_sort_key(mall_name, 'zh') AS reading FROM tenant_directory)
SELECT shop_id, mall_name,
       CAST(dense_rank() OVER (ORDER BY reading NULLS LAST, mall_name) AS INT) AS mall_rank,
       CAST(row_number() OVER (ORDER BY reading NULLS LAST, mall_name, shop_id) AS INT) AS line_no
FROM tenants
ORDER BY line_no
