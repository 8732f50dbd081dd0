SELECT contract_id, shop_id, contract_type
FROM contract_shops JOIN contracts USING (contract_id)
WHERE status = 0 AND shop_id IS NOT NULL
