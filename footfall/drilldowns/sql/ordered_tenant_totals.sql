-- uses: tenant_totals
SELECT * FROM tenant_totals ORDER BY mall_name NULLS LAST, shop_id, contract_type NULLS LAST
