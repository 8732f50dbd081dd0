-- uses: sale_rows
SELECT * FROM sale_rows WHERE shop_id NOT IN (49, 58, 160, 161)
