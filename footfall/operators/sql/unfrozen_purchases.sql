-- uses: purchases, block_list
SELECT * FROM purchases ANTI JOIN block_list USING (member_id)
