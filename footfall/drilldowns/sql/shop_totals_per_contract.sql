-- uses: week_shop_totals, active_links
SELECT shop_id, contract_id, contract_type, unique_purchaser, amount, transactions
FROM active_links JOIN week_shop_totals USING (shop_id)
