-- uses: purchases
SELECT p.*, mall_id FROM purchases p JOIN shops USING (shop_id) JOIN malls USING (mall_id)
