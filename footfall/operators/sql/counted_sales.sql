-- uses: unfrozen_sales
SELECT s.*, mall_id, category_id, is_mall, malls.name_sc AS mall_name
FROM unfrozen_sales s JOIN shops USING (shop_id) JOIN malls USING (mall_id)
WHERE shop_id NOT IN (49, 58, 160, 161)
