-- uses: mall_purchases, block_list
SELECT * FROM mall_purchases ANTI JOIN block_list USING (member_id)
