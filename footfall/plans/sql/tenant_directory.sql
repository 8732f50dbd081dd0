-- uses: active_links
SELECT malls.name_sc AS mall_name, shop_code, shop_id, shops.name_sc AS shop_name,
       CASE contract_type WHEN 0 THEN '积分' WHEN 1 THEN '优惠券' WHEN 2 THEN '折扣' WHEN 3 THEN '礼品'
            WHEN 4 THEN '非合作' ELSE CAST(contract_type AS VARCHAR) END AS contract_type,
       shop_categories.name_sc AS category_sc
FROM active_links JOIN shops USING (shop_id) JOIN malls USING (mall_id) JOIN shop_categories USING (category_id)
WHERE is_mall = 1 AND shop_id NOT IN (49, 58, 160, 161)
