-- uses: real_shop_sales
SELECT s.*, mall_id, malls.name_sc AS mall_name
FROM real_shop_sales s JOIN shops USING (shop_id) JOIN malls USING (mall_id)
