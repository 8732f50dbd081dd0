-- uses: week_shop_totals
SELECT shop_id, malls.name_sc AS mall_name, shop_categories.name_sc AS category_sc,
       unique_purchaser, amount, transactions
FROM week_shop_totals JOIN shops USING (shop_id) JOIN malls USING (mall_id) JOIN shop_categories USING (category_id)
