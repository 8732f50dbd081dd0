-- uses: corrected_sales, block_list
SELECT * FROM corrected_sales SEMI JOIN block_list USING (member_id)
