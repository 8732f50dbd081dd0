-- uses: tenant_totals
SELECT coalesce(mall_name, '0') AS mall_name, coalesce(shop_code, '0') AS shop_code, shop_id,
       coalesce(shop_name, '0') AS shop_name, coalesce(contract_type, '0') AS contract_type,
       coalesce(category_sc, '0') AS category_sc, coalesce(unique_purchaser, 0) AS unique_purchaser,
       coalesce(amount, 0) AS amount, coalesce(transactions, 0) AS transactions
FROM tenant_totals
