-- uses: tenant_directory, week_shop_totals
SELECT * FROM tenant_directory LEFT JOIN week_shop_totals USING (shop_id)
